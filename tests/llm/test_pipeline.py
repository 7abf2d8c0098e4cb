"""The corpus pipeline on documents with clashing columns, without languages, and without rows."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, target string, size int, copy string, _rank int"


def test_pipeline_keeps_the_documents_own_columns(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(rng.randint(20, 60))) for _ in range(40)]
    item = " ".join(f"item{k}" for k in range(12))
    texts = [*texts, texts[3], f"{texts[4]} {item}", None, "", "12 34"]
    rows = [(k, t, None, "ab"[k % 2], f"t{k}", -k, f"c{k}", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "abcde")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "shard", "slot"]
    kept = [tuple(r)[:8] for r in got.collect()]
    assert set(kept) <= set(rows) and {r[0] for r in kept} <= set(range(40))
    assert len(kept) > 40 and max(kept.count(r) for r in kept) <= 2


def test_pipeline_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
