"""Score document quality by attention over passages.

A document is a bag of passages of which only some may show whether it is good.
Every passage is encoded from its letter pairs and its repetition; gated
attention, learned from document labels alone, weighs the passages, and the
weighted sum of their encodings gives the document's score.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.llm import words

#: Words in a passage.
PASSAGE = 100
#: Hashed letter pairs counted in each passage.
PAIRS = 256
#: Most labelled documents that the model learns from.
SAMPLE_DOCS = 3000
_ENCODED, _GATES = 24, 12

Model = dict[str, np.ndarray]


def encode_passages(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of every passage, and each document's first passage; no document is without one."""
    split = words.split_words(data, at)
    count = np.diff(split.first)
    many = np.maximum(-(-count // PASSAGE), 1)
    bound = np.concatenate([[0], np.cumsum(many)])
    doc = np.repeat(np.arange(len(count)), count)
    passage = bound[doc] + (np.arange(len(doc)) - split.first[doc]) // PASSAGE
    size = np.bincount(passage, minlength=bound[-1])
    out = np.zeros((bound[-1], PAIRS + 3), np.float32)
    if len(doc):
        # A pair lies within one document, in the passage of the word that it is in or
        # follows; blanks before a document's first word count to its first passage.
        at_byte = np.arange(len(data) - 1)
        owner = np.searchsorted(at, at_byte, "right") - 1
        inside = at[owner + 1] > at_byte + 1
        at_byte, owner = at_byte[inside], owner[inside]
        word = np.searchsorted(split.starts, at_byte, "right") - 1
        place = np.where(word >= split.first[owner], passage[word], bound[owner])
        pair = (data[at_byte].astype(np.uint32) << 8 | data[at_byte + 1]) * np.uint32(2654435761) >> np.uint32(24)
        counts = np.bincount(place * PAIRS + pair, minlength=bound[-1] * PAIRS).reshape(-1, PAIRS)
        out[:, :PAIRS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        order = np.lexsort((split.hashes, passage))
        new = np.ones(len(order), bool)
        new[1:] = (split.hashes[order][1:] != split.hashes[order][:-1]) | (np.diff(passage[order]) != 0)
        out[:, PAIRS] = np.bincount(passage[order], new, minlength=bound[-1]) / np.maximum(size, 1)
        length = np.bincount(passage, split.ends - split.starts, minlength=bound[-1])
        out[:, PAIRS + 1] = length / np.maximum(size, 1) / 10
    out[:, PAIRS + 2] = size / PASSAGE
    return out, bound


def _forward(inputs: np.ndarray, bound: np.ndarray, m: Model) -> dict[str, np.ndarray]:
    """Encodings, attention and score, with what the gradient needs."""
    first, many = bound[:-1], np.diff(bound)
    coded = np.tanh(inputs @ m["code"] + m["code0"])
    seen, gate = np.tanh(coded @ m["see"]), 1 / (1 + np.exp(-coded @ m["gate"]))
    call = (seen * gate) @ m["call"]
    call = np.exp(call - np.repeat(np.maximum.reduceat(call, first), many))
    weight = call / np.repeat(np.add.reduceat(call, first), many)
    whole = np.add.reduceat(weight[:, None] * coded, first, axis=0)
    score = 1 / (1 + np.exp(-(whole @ m["judge"] + m["judge0"])))
    return {"coded": coded, "seen": seen, "gate": gate, "weight": weight, "whole": whole, "score": score}


def train(inputs: np.ndarray, bound: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.01) -> Model:
    """Fit encoder, attention and judge together to document labels (0 or 1) by Adam."""
    rng, many = np.random.default_rng(7), np.diff(bound)
    m: Model = {
        "code": rng.normal(0, 0.3, (inputs.shape[1], _ENCODED)),
        "code0": np.zeros(_ENCODED),
        "see": rng.normal(0, 0.3, (_ENCODED, _GATES)),
        "gate": rng.normal(0, 0.3, (_ENCODED, _GATES)),
        "call": rng.normal(0, 0.3, _GATES),
        "judge": rng.normal(0, 0.3, _ENCODED),
        "judge0": np.zeros(1),
    }
    mean, square = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = _forward(inputs, bound, m)
        miss = (f["score"] - labels) / len(labels)
        to_whole = np.repeat(miss[:, None] * m["judge"], many, axis=0)
        gain = (to_whole * f["coded"]).sum(axis=1)
        shared = np.repeat(np.add.reduceat(f["weight"] * gain, bound[:-1]), many)
        to_call = (f["weight"] * (gain - shared))[:, None]
        to_seen = to_call * m["call"] * f["gate"] * (1 - f["seen"] ** 2)
        to_gate = to_call * m["call"] * f["seen"] * f["gate"] * (1 - f["gate"])
        to_coded = f["weight"][:, None] * to_whole + to_seen @ m["see"].T + to_gate @ m["gate"].T
        to_coded *= 1 - f["coded"] ** 2
        slope = {
            "code": inputs.T @ to_coded,
            "code0": to_coded.sum(axis=0),
            "see": f["coded"].T @ to_seen,
            "gate": f["coded"].T @ to_gate,
            "call": (f["seen"] * f["gate"] * to_call).sum(axis=0),
            "judge": f["whole"].T @ miss,
            "judge0": miss.sum(keepdims=True),
        }
        for k, g in slope.items():
            g = g + 1e-5 * m[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            m[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in m.items()}


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    """Score of every text of a batch; null counts as empty."""
    out = np.zeros(len(column))
    for row, end, data, at in words.pieces(column):
        out[row:end] = _forward(*encode_passages(data, at), model)["score"]
    # Sums of single-precision numbers differ in their last digits with a batch's size.
    return np.round(out, 4)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn from labelled documents: docs (doc_id, text) and labels (doc_id, quality 0 or 1).

    At most ``sample_docs`` labels, the first by a hash of doc_id, are used; this
    bounds what is sent to the tasks and held by the driver.
    """
    marks = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    some = marks.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "quality")
    table = sample.limit(2 * sample_docs).toArrow().combine_chunks()
    if not len(table):
        inputs, bound = encode_passages(np.zeros(0, np.uint8), np.zeros(2, np.int64))
        return train(inputs, bound, np.array([0.5]), steps=1)
    data, at = words.text_bytes(table["text"].combine_chunks())
    return train(*encode_passages(data, at), table["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Quality of every document: doc_id, score (0 to 1), predicted (1 from 0.5 on).

    One row per input row; null and empty texts are scored as one empty passage.
    Only the text enters the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the documents table: doc_id, held_out, score, predicted.

    A third of the documents, told by a checksum of doc_id, is held out of training.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    model = fit_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
