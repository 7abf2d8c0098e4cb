"""Deal documents into shards of near-equal bytes by a histogram sort.

Documents are ordered by a key that keeps equal texts together.  The borders
between shards are found without sorting or sampling: each round counts the
exact bytes and rows between candidate keys over all partitions, and only the
stretches that hold a border still out of tolerance are probed more finely.
With the borders known, so are the rows before each stretch, and one exchange
puts every document into its place.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemesh.session import work_root

KEY_BITS = 63
#: First bits of a key, which equal texts share.
TEXT_BITS = 32
_FIRST, _NEXT = 12, 8  # bits by which the first and each later round refine

#: How much further than the tolerance a border may move so as not to cut a group of equal texts.
GROUP = 10

#: Equal texts share the upper 32 bits; the lower 31 tell their documents apart.
SORT_KEY = (
    "shiftleft(shiftrightunsigned(xxhash64(coalesce(text, '')), 32), 31)"
    " | shiftrightunsigned(xxhash64(doc_id), 33)"
)


class Border(NamedTuple):
    """A key with what lies below it."""

    key: int
    size: int
    rows: int


def find_borders(keys: DataFrame, targets: list[int], tolerance: float) -> list[Border]:
    """The keys below which about each target's number of bytes lies.

    ``keys``: key (0 to 2**63 - 1), size.  A border misses its target by more
    than ``tolerance`` bytes only where a single key holds them, or where it moves to
    the end of a group of equal texts that is no more than GROUP times as far.
    """
    done: list[Border] = []
    open_at: dict[int, tuple[int, int, list[int]]] = {0: (0, 0, targets)}
    level = 0
    while open_at:
        finer = min(level + (_NEXT if level else _FIRST), KEY_BITS if level >= TEXT_BITS else TEXT_BITS)
        room = tolerance * (GROUP if finer == TEXT_BITS else 1)
        probed = keys.where(F.expr(f"shiftrightunsigned(key, {KEY_BITS - level})").isin(*open_at)) if level else keys
        counts = (
            probed.groupBy(F.expr(f"shiftrightunsigned(key, {KEY_BITS - finer})").alias("cell"))
            .agg(F.sum("size"), F.count("*"))
            .collect()
        )
        below: dict[int, list] = {}
        for cell, size, rows in sorted(counts):
            below.setdefault(cell >> (finer - level), []).append((cell, size, rows))
        still: dict[int, tuple[int, int, list[int]]] = {}
        for parent, (size, rows, wanted) in open_at.items():
            edges = [Border(parent << (finer - level), size, rows)]
            for cell, more, count in below.get(parent, []):
                edges[-1] = edges[-1]._replace(key=cell)
                edges.append(Border(cell + 1, edges[-1].size + more, edges[-1].rows + count))
            for target in wanted:
                right = min(max(bisect_left([e.size for e in edges], target), 1), len(edges) - 1)
                left = max(right - 1, 0)
                near = min(edges[left], edges[right], key=lambda e: abs(e.size - target))
                if abs(near.size - target) <= room or finer == KEY_BITS:
                    done.append(near._replace(key=near.key << (KEY_BITS - finer)))
                else:
                    at = edges[left]
                    still.setdefault(at.key, (at.size, at.rows, []))[2].append(target)
        open_at, level = still, finer
    return sorted(done)


def _stretch(borders: list[Border]) -> str:
    """SQL for the number of borders at or below a row's key.

    The key's first bits lead to the borders that share them; only those are compared.
    """
    shift = KEY_BITS - _FIRST
    keys = [min(b.key, 2**KEY_BITS - 1) for b in borders]
    before = [bisect_left(keys, cell << shift) for cell in range((1 << _FIRST) + 1)]
    base = f"from_json('{json.dumps(before)}', 'array<int>')"
    cell = f"cast(shiftrightunsigned(_key, {shift}) as int)"
    near = f"slice(from_json('{json.dumps(keys)}', 'array<bigint>'), {base}[{cell}] + 1, {base}[{cell} + 1] - {base}[{cell}])"
    return f"{base}[{cell}] + size(filter({near}, b -> b <= _key))"


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """The documents with size, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8 (null text: 8).  Shards 0 to
    ``shards`` - 1 hold equal shares of all sizes, each border within
    ``tolerance`` of a share or one document; ``slot`` counts from 0 in each
    shard without gaps.  Equal texts stay together unless they take up more than
    about 2 * GROUP * ``tolerance`` of a shard.  Existing columns of those names are replaced.  Rows that
    agree in doc_id and text cannot be told apart and share a shard.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.withColumn("size", F.expr("cast(coalesce(octet_length(text), 0) + 8 as bigint)"))
    keys = docs.select(F.expr(SORT_KEY).alias("key"), "size").checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0
    # Several stretches make up a shard, so that no task has to sort a whole one.
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    share = total / (shards * parts)
    borders = find_borders(keys, [round(k * share) for k in range(1, shards * parts)], tolerance * total / shards)
    rows_before = [0, *(b.rows for b in borders)]
    skipped = [rows - rows_before[k - k % parts] for k, rows in enumerate(rows_before)]
    order = Window.partitionBy("_stretch").orderBy("_key", "doc_id")
    return (
        docs.withColumn("_key", F.expr(SORT_KEY))
        .withColumn("_stretch", F.expr(_stretch(borders)))
        .withColumn("shard", F.expr(f"cast(_stretch div {parts} as int)"))
        .withColumn("_before", F.expr(f"from_json('{json.dumps(skipped)}', 'array<bigint>')[_stretch]"))
        .withColumn("slot", F.col("_before") + F.row_number().over(order) - 1)
        .drop("_key", "_stretch", "_before")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Place of every document: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return shard_documents(docs.select("doc_id", "text"), shards).select(
        "doc_id",
        "size",
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
