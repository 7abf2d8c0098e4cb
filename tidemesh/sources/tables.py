"""Fixed schemas of the input and loaded tables, and their readers.

Every read names its schema, so a file with a drifted schema fails loudly
instead of being inferred differently, and Parquet column pruning and filter
pushdown work from the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT_XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT_XY)
POINT_GEOM = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "mesh_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("mesh_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "mesh_catalog": T.StructType(
        [
            T.StructField("mesh_id", T.LongType()),
            T.StructField("mesh_name", T.StringType()),
            T.StructField("srid", T.IntegerType()),
            T.StructField("time_variables", T.ArrayType(T.StringType())),
            T.StructField("source_file", T.StringType()),
            T.StructField("delivered_at", T.TimestampType()),
        ]
    ),
    "mesh_nodes": T.StructType(
        [
            T.StructField("mesh_id", T.LongType()),
            T.StructField("node_id", T.IntegerType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
        ]
    ),
    "mesh_faces": T.StructType(
        [
            T.StructField("mesh_id", T.LongType()),
            T.StructField("face_id", T.IntegerType()),
            T.StructField("node_a", T.IntegerType()),
            T.StructField("node_b", T.IntegerType()),
            T.StructField("node_c", T.IntegerType()),
        ]
    ),
    "coord_chunks": T.StructType(
        [
            T.StructField("chunk_id", T.LongType()),
            T.StructField("mesh_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("variables", T.ArrayType(T.StringType())),
            T.StructField("chunk_offset", T.LongType()),
            T.StructField("node_lon", T.ArrayType(T.DoubleType())),
            T.StructField("node_lat", T.ArrayType(T.DoubleType())),
        ]
    ),
    "face_chunks": T.StructType(
        [
            T.StructField("chunk_id", T.LongType()),
            T.StructField("mesh_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("chunk_offset", T.LongType()),
            T.StructField("face_nodes", T.ArrayType(T.ArrayType(T.DoubleType()))),
        ]
    ),
    "hindcast_values": T.StructType(
        [
            T.StructField("mesh_id", T.LongType()),
            T.StructField("node_id", T.IntegerType()),
            T.StructField("time_utc", T.TimestampType()),
            T.StructField("hs", T.DoubleType()),
            T.StructField("tp", T.DoubleType()),
            T.StructField("dp", T.DoubleType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    "bench_runs": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("config", T.StringType()),
            T.StructField("range_name", T.StringType()),
            T.StructField("method", T.StringType()),
            T.StructField("n_nodes", T.IntegerType()),
            T.StructField("exec_ms", T.DoubleType()),
            T.StructField("run_at", T.TimestampType()),
        ]
    ),
    "query_boxes": T.StructType(
        [
            T.StructField("box_id", T.LongType()),
            T.StructField("mesh_id", T.LongType()),
            T.StructField("range_name", T.StringType()),
            T.StructField("xmin", T.DoubleType()),
            T.StructField("ymin", T.DoubleType()),
            T.StructField("xmax", T.DoubleType()),
            T.StructField("ymax", T.DoubleType()),
        ]
    ),
    "query_areas": T.StructType(
        [
            T.StructField("area_id", T.LongType()),
            T.StructField("mesh_id", T.LongType()),
            T.StructField("area_name", T.StringType()),
            T.StructField("ring", RING),
        ]
    ),
    "query_points": T.StructType(
        [
            T.StructField("point_id", T.LongType()),
            T.StructField("mesh_id", T.LongType()),
            T.StructField("point_name", T.StringType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("radius_km", T.DoubleType()),
        ]
    ),
}

# Loaded tables written by the load jobs.
LOADED_NODES = T.StructType(
    [
        T.StructField("mesh_id", T.LongType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("geom", POINT_GEOM),
    ]
)
LOADED_FACES = T.StructType(
    [
        T.StructField("mesh_id", T.LongType()),
        T.StructField("face_id", T.IntegerType()),
        T.StructField("node_a", T.IntegerType()),
        T.StructField("node_b", T.IntegerType()),
        T.StructField("node_c", T.IntegerType()),
        T.StructField("ring", RING),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)
TIME_AXIS = T.StructType(
    [T.StructField("time_id", T.IntegerType()), T.StructField("time_utc", T.TimestampType())]
)
MEASUREMENTS = T.StructType(
    [
        T.StructField("range_name", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("n_nodes", T.IntegerType()),
        T.StructField("exec_ms", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
