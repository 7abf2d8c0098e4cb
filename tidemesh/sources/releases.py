"""Replace several tables together by one commit.

A release is a new folder with one sub-folder per table.  It counts from the moment an
empty file with its name appears under ``_releases``; readers take the last such name.
Until then they see the tables of the release before, so a stop between two writes
harms nothing, and an unfinished folder is never read.  Earlier releases stay where they
are for readers that still use them; whoever owns the storage may remove them.  One
writer at a time is expected; of two that finish together the later name counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemesh.sources.sinks import hadoop_path

_MARKS = "_releases"


def last_release(spark: SparkSession, root: str) -> str | None:
    """Name of the release in force under ``root``; None before the first."""
    path, files = hadoop_path(spark, f"{root}/{_MARKS}")
    if not files.exists(path):
        return None
    return max((status.getPath().getName() for status in files.listStatus(path)), default=None)


def read_released(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """A table of the release in force; raises if there is none."""
    name = last_release(spark, root)
    if name is None:
        raise FileNotFoundError(f"no tables have been released under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{name}/{table}")


class Release:
    """A release under construction: write its tables, then commit."""

    def __init__(self, spark: SparkSession, root: str):
        last = last_release(spark, root)
        number = int(last.split("-")[0]) + 1 if last else 1
        self.spark, self.root = spark, root
        self.name = f"{number:010d}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write one table and return it as stored."""
        path = f"{self.root}/{self.name}/{table}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        """Put all tables written so far in force at once."""
        path, files = hadoop_path(self.spark, f"{self.root}/{_MARKS}/{self.name}")
        files.create(path, False).close()
