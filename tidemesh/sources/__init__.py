"""Table schemas, readers, writers and the conversion of raw mesh arrays."""

from tidemesh.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
