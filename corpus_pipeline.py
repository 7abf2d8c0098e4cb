"""Prepare a corpus for training: the stages from raw documents to shards.

Each stage takes (spark, docs, data_dir) and returns the documents it leaves;
``run`` writes every stage's result as Parquet and reads it back for the next.

All columns of the documents come through unchanged, whatever their names.  Null and
letterless texts go in the first stage; of repeated rows one stays in the second,
and the mix may repeat it.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.llm import jaccard, language, leaks, mixing, shards
from tidemesh.session import new_folder

SHARDS = 24


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a leading language.

    In a table that names no languages, every document with a letter stays.
    """
    return language.with_known_language(docs, language.fit_language_model(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies."""
    return jaccard.without_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))


def apart(docs: DataFrame) -> DataFrame:
    """The documents with private names for all columns but doc_id, text and source.

    Operators add columns of their own; this keeps them from replacing the documents'.
    """
    return docs.select(*[F.col(f"`{c}`").alias(private_name(docs, c)) for c in docs.columns])


def private_name(docs: DataFrame, column: str) -> str:
    return column if column in ("doc_id", "text", "source") else f"_own_{docs.columns.index(column)}"


def with_names(docs: DataFrame, result: DataFrame) -> list[Column]:
    """The documents' own columns of an operator's result, under their own names."""
    return [result[private_name(docs, c)].alias(c) for c in docs.columns]


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and skip documents so that sources meet their target weights."""
    mixed = mixing.mix_sources(apart(docs)).where("copies > 0")
    mixed = mixed.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select(*with_names(docs, mixed))


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into shards of near-equal bytes: adds shard and slot.

    Columns of the documents that have these names are replaced.
    """
    docs = docs.drop("shard", "slot")
    dealt = shards.shard_documents(apart(docs), SHARDS)
    return dealt.select(*with_names(docs, dealt), "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = new_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
