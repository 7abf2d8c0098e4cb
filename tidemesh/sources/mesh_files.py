"""Scanning a folder of binary mesh files, decoded on the executors.

Each file arrives whole through Spark's ``binaryFile`` source; a decoder
turns its bytes into named arrays, and the scan emits them as chunk rows
with the 0-based ``chunk_offset`` of their first element, so positions -
and the 1-based ids derived from them - survive any distribution of the
chunks over tasks.  The default decoder reads NumPy ``.npz`` archives;
MATLAB v7.3 files are HDF5 and are decoded with ``h5py`` when it is
installed.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemesh.sources.chunks import FACES_VAR, LAT_VAR, LON_VAR

Decoder = Callable[[bytes], dict[str, np.ndarray]]

#: Nodes that leave a task in one batch.
NODE_BATCH = 65_536

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("variables", T.ArrayType(T.StringType())),
        T.StructField("kind", T.StringType()),
        T.StructField("chunk_offset", T.LongType()),
        T.StructField("node_lon", T.ArrayType(T.DoubleType())),
        T.StructField("node_lat", T.ArrayType(T.DoubleType())),
        T.StructField("face_nodes", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)


def npz_decoder(content: bytes) -> dict[str, np.ndarray]:
    """Arrays of a NumPy ``.npz`` archive by name."""
    with np.load(io.BytesIO(content), allow_pickle=False) as z:
        return {k: np.asarray(z[k]) for k in z.files}


def readable_npz(content: bytes) -> dict[str, np.ndarray]:
    """Arrays of an ``.npz`` archive; none if it is damaged."""
    try:
        return npz_decoder(content)
    except Exception:  # damaged bytes can make a decoder raise anything
        return {}


def mat_decoder(content: bytes) -> dict[str, np.ndarray]:
    """Arrays of a MATLAB v7.3 (HDF5) file; needs ``h5py``."""
    try:
        import h5py
    except ImportError as exc:
        raise RuntimeError("decoding MATLAB v7.3 files needs the h5py package") from exc
    out = {}
    with h5py.File(io.BytesIO(content), "r") as f:
        for name in (LON_VAR, LAT_VAR, FACES_VAR):
            if name in f:
                out[name] = np.asarray(f[name])
    return out


def _chunks_of(path: str, arrays: dict[str, np.ndarray], node_chunk: int, face_chunk: int):
    names = sorted(arrays)
    lon = arrays.get(LON_VAR)
    lat = arrays.get(LAT_VAR)
    lon = None if lon is None else np.asarray(lon, dtype=np.float64).ravel()
    lat = None if lat is None else np.asarray(lat, dtype=np.float64).ravel()
    if lon is not None:
        for start in range(0, lon.size, node_chunk):
            lat_part = None if lat is None else lat[start : start + node_chunk].tolist()
            yield (path, names, "coords", start, lon[start : start + node_chunk].tolist(), lat_part, None)
    faces = arrays.get(FACES_VAR)
    if faces is not None:
        faces = np.asarray(faces, dtype=np.float64)
        for start in range(0, faces.shape[0], face_chunk):
            block = [row.tolist() for row in faces[start : start + face_chunk]]
            yield (path, names, "faces", start, None, None, block)


def scan_mesh_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.npz",
    decoder: Decoder = npz_decoder,
    node_chunk: int = 256,
    face_chunk: int = 512,
) -> DataFrame:
    """Decode every matching file under ``folder`` into coordinate and face chunks.

    Files are read in parallel, one task per file split.  A damaged file
    stops the scan.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(F.col("path").alias("file_name"), "content")
    )
    return decoded_chunks(files, decoder, node_chunk, face_chunk)


def decoded_chunks(
    files: DataFrame, decoder: Decoder = npz_decoder, node_chunk: int = 256, face_chunk: int = 512
) -> DataFrame:
    """Arrays of whole files (file_name, content and any id columns) as chunk rows.

    Each file is decoded once, inside its task, and leaves it before the next
    is decoded.  Id columns come first in the result.
    """
    ids = [f for f in files.schema.fields if f.name not in ("file_name", "content")]
    names = [f.name for f in ids]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = [f.name for f in SCAN_SCHEMA.fields]
        for pdf in batches:
            for at, (path, content) in enumerate(zip(pdf["file_name"], pdf["content"])):
                rows = _chunks_of(path, decoder(bytes(content)), node_chunk, face_chunk)
                out = pd.DataFrame(rows, columns=cols)
                for place, name in enumerate(names):
                    out.insert(place, name, pdf[name].iloc[at])
                yield out

    return files.select(*names, "file_name", "content").mapInPandas(decode, T.StructType(ids + SCAN_SCHEMA.fields))


def _node_arrays(content: bytes | None, decoder: Decoder) -> tuple[str | None, np.ndarray, np.ndarray]:
    """Why a file is rejected, if it is, and its flat lon and lat as doubles."""
    none = np.zeros(0)
    if content is None:
        return "no content", none, none
    try:
        arrays = decoder(content)
        missing = [name for name in (LON_VAR, LAT_VAR, FACES_VAR) if name not in arrays]
        if missing:
            return f"lacks {', '.join(missing)}", none, none
        lon, lat = (np.asarray(arrays[name], np.float64).ravel() for name in (LON_VAR, LAT_VAR))
    except Exception as exc:  # damaged bytes can make a decoder raise anything
        return f"unreadable: {type(exc).__name__}", none, none
    if lon.size != lat.size:
        return f"{lon.size} longitudes, {lat.size} latitudes", none, none
    return None, lon, lat


def file_nodes(files: DataFrame, decoder: Decoder = npz_decoder) -> DataFrame:
    """Positional nodes of whole mesh files: file_id, mesh_id, problem, node_id, lon, lat.

    An accepted file gives one row per array element, with a null ``problem``.
    A file that is damaged, lacks a variable or has arrays of different
    lengths gives a single row that says so and has no node.
    """
    names = ["file_id", "mesh_id", "problem", "node_id", "lon", "lat"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, mesh_id, content in zip(*batch.columns):
                ids = [file_id.as_py(), mesh_id.as_py()]
                problem, lon, lat = _node_arrays(content.as_py(), decoder)
                if problem:
                    row = zip([*ids, problem, None, None, None], schema.types)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in row], names)
                for start in range(0, lon.size, NODE_BATCH):
                    part = slice(start, start + NODE_BATCH)
                    n = lon[part].size
                    yield pa.RecordBatch.from_arrays(
                        [
                            *[pa.array([v] * n, pa.int64()) for v in ids],
                            pa.nulls(n, pa.string()),
                            pa.array(np.arange(start + 1, start + n + 1, dtype=np.int32)),
                            pa.array(lon[part]),
                            pa.array(lat[part]),
                        ],
                        names,
                    )

    types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(names, types)))
    return files.select("file_id", "mesh_id", "content").mapInArrow(
        decode, "file_id bigint, mesh_id bigint, problem string, node_id int, lon double, lat double"
    )


def coordinate_chunks(scan: DataFrame, mesh_id: F.Column) -> DataFrame:
    """Scan rows of kind 'coords' in the layout of the raw coordinate chunks."""
    return scan.where(F.col("kind") == "coords").select(
        mesh_id.cast("long").alias("mesh_id"),
        "file_name",
        "variables",
        "chunk_offset",
        "node_lon",
        "node_lat",
    )


def connectivity_chunks(scan: DataFrame, mesh_id: F.Column) -> DataFrame:
    """Scan rows of kind 'faces' in the layout of the raw face chunks."""
    return scan.where(F.col("kind") == "faces").select(
        mesh_id.cast("long").alias("mesh_id"), "file_name", "chunk_offset", "face_nodes"
    )
