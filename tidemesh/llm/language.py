"""Language of documents from a word-labelling conditional random field.

Every word gets scores from its affixes, its letter n-grams and a lexicon, and
learned transitions say how readily a text switches language from one word to
the next.  Forward-backward gives each word's probabilities; a document's
language is the one expected for most of its words.  Training sequences are
spliced from runs of different documents, so that switches are seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemesh.llm import words

#: Rows of each hashed feature table.
BUCKETS = 1 << 15
#: Most distinct texts of each language that the model learns from.
SAMPLE_DOCS = 150
#: Words that forward-backward takes in sequence; blocks of them run side by side.
BLOCK = 96
#: Language of texts without letters.
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Model(NamedTuple):
    """Weights: one column or row per language."""

    languages: list[str]
    grams: np.ndarray  # per letter trigram
    affixes: np.ndarray  # per beginning and ending of up to three bytes
    lexicon: np.ndarray  # per word
    switch: np.ndarray  # from language to language


class Features(NamedTuple):
    """Feature rows of some words."""

    grams: np.ndarray  # per byte of the words, one word after the other
    first: np.ndarray  # per word its first entry in grams
    affixes: np.ndarray  # beginning and ending per word
    lexicon: np.ndarray


def _bucket(code: np.ndarray) -> np.ndarray:
    return (code.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def word_features(data: np.ndarray, split: words.Words) -> Features:
    """Affix, n-gram and lexicon features of every word; trigrams see the word's borders."""
    starts, ends = split.starts, split.ends
    low = np.concatenate([_LOWER[data], np.zeros(3, np.uint32)])
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.repeat(starts - first, sizes) + np.arange(sizes.sum())
    own = low[at]
    before, after = np.roll(own, 1), np.roll(own, -1)
    before[first], after[first + sizes - 1] = 0, 0
    short = np.minimum(sizes, 3)
    head = low[starts] | (low[starts + 1] * (short > 1)) << 8 | (low[starts + 2] * (short > 2)) << 16
    tail = low[ends - 1] | (low[ends - 2] * (short > 1)) << 8 | (low[ends - 3] * (short > 2)) << 16
    return Features(
        _bucket(before | own << 8 | after << 16),
        first,
        _bucket(np.stack([head | 1 << 24, tail | 2 << 24])),
        (split.hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64),
    )


def distinct_features(data: np.ndarray, split: words.Words) -> tuple[Features, np.ndarray]:
    """Features of every distinct word, and for each word of the text its place among them."""
    _, one, place = np.unique(split.hashes, return_index=True, return_inverse=True)
    distinct = words.Words(split.hashes[one], split.starts[one], split.ends[one], split.first)
    return word_features(data, distinct), place


def word_scores(features: Features, model: Model) -> np.ndarray:
    """Score of every language for every word."""
    grams = np.add.reduceat(model.grams[features.grams], features.first, axis=0)
    return grams + model.affixes[features.affixes].sum(axis=0) + model.lexicon[features.lexicon]


def forward_backward(scores: np.ndarray, fresh: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of every word's language, and expected switches between languages.

    ``fresh`` marks words that begin a sequence.  The words are cut into blocks;
    products of transition matrices carry the state across each, so that all
    blocks advance together and the result is that of one pass in order.
    """
    n, labels = scores.shape
    blocks = -(-n // BLOCK)
    pad = blocks * BLOCK - n
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    # Step, language, block: sums over languages then run along whole rows of blocks.
    emit = np.concatenate([emit, np.ones((pad, labels))]).reshape(blocks, BLOCK, labels).transpose(1, 2, 0).copy()
    begin = np.concatenate([fresh, np.ones(pad, bool)]).reshape(blocks, BLOCK).T.copy()
    move = np.exp(switch)

    carry = np.repeat(np.eye(labels)[:, :, None], blocks, axis=2)  # to language, from language, block
    weight = np.zeros((labels, blocks))  # columns are scaled one by one; their logarithms keep the balance
    for t in range(BLOCK):
        moved = (move.T @ carry.reshape(labels, -1)).reshape(carry.shape)
        carry = np.where(begin[t], carry.sum(axis=0), moved) * emit[t][:, None]
        total = carry.sum(axis=0)
        carry /= total
        weight += np.log(total)
    carry = (carry * np.exp(weight - weight.max(axis=0))).transpose(2, 0, 1).copy()
    left, right = np.ones((blocks, labels)), np.ones((blocks, labels))
    for k in range(1, blocks):
        state = carry[k - 1] @ left[k - 1]
        left[k] = state / state.sum()
        state = right[blocks - k] @ carry[blocks - k]
        right[blocks - k - 1] = state / state.sum()
    forward = np.empty_like(emit)
    state = left = left.T.copy()
    for t in range(BLOCK):
        state = np.where(begin[t], state.sum(axis=0), move.T @ state) * emit[t]
        state /= state.sum(axis=0)
        forward[t] = state
    chances, pairs = np.empty_like(emit), np.zeros((labels, labels))
    state = right.T.copy()
    for t in range(BLOCK - 1, -1, -1):
        both = forward[t] * state
        chances[t] = both / both.sum(axis=0)
        heard = emit[t] * state
        heard /= heard.sum(axis=0)
        came = forward[t - 1] if t else left
        steps = ((move.T @ came) * heard).sum(axis=0)
        pairs += move * ((came * (~begin[t] / steps)) @ heard.T)
        state = np.where(begin[t], heard.sum(axis=0), move @ heard)
    return chances.transpose(2, 0, 1).reshape(-1, labels)[:n], pairs


def train(texts: pa.Array, langs: list[str], steps: int = 40, run: int = 25, rate: float = 0.3) -> Model:
    """Fit the field to labelled texts by gradient steps on its likelihood.

    Each text is cut into runs of about ``run`` words; runs of all texts are
    shuffled into one sequence, in which languages take turns.
    """
    languages = sorted(set(langs))
    label_of = np.array([languages.index(x) for x in langs])
    data, at = words.text_bytes(texts)
    split = words.split_words(data, at)
    doc = np.searchsorted(split.first, np.arange(len(split.hashes)), "right") - 1
    part = doc * (1 << 32) + (np.arange(len(doc)) - split.first[doc]) // run
    _, part = np.unique(part, return_inverse=True)
    turn = np.random.default_rng(3).permutation(part.max(initial=0) + 1)
    order = np.argsort(turn[part], kind="stable")
    split = words.Words(split.hashes[order], split.starts[order], split.ends[order], split.first)
    truth = label_of[doc[order]]
    features, place = distinct_features(data, split)
    labels, n = len(languages), len(truth)
    fresh = np.zeros(n, bool)
    fresh[:1] = True
    known = np.eye(labels)[truth]
    seen = np.zeros((labels, labels))
    np.add.at(seen, (truth[:-1], truth[1:]), 1)
    of_gram = np.repeat(np.arange(len(features.first)), np.diff(np.append(features.first, len(features.grams))))
    model = Model(languages, *(np.zeros((BUCKETS, labels)) for _ in range(3)), np.zeros((labels, labels)))
    speed = [np.full_like(x, 1e-8) for x in model[1:]]

    def spread(rows: np.ndarray, errors: np.ndarray, size: int = BUCKETS) -> np.ndarray:
        return np.stack([np.bincount(rows, errors[:, k], size) for k in range(labels)], axis=1)

    for _ in range(steps if labels > 1 else 0):
        chances, pairs = forward_backward(word_scores(features, model)[place], fresh, model.switch)
        miss = spread(place, (known - chances) / n, len(features.first))
        slopes = [
            spread(features.grams, miss[of_gram]),
            spread(features.affixes[0], miss) + spread(features.affixes[1], miss),
            spread(features.lexicon, miss),
            (seen - pairs) / n,
        ]
        for weights, slope, past in zip(model[1:], slopes, speed, strict=True):
            slope -= 1e-7 * weights
            past += slope * slope
            weights += rate * slope / np.sqrt(past)
    return Model(languages, *(x.astype(np.float32) for x in model[1:4]), model.switch)


def fit_language_model(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn from a sample of the labelled documents: text, lang.

    The first ``sample_docs`` distinct texts of each language by hash, so copies
    neither crowd out other texts nor other languages.
    """
    docs = docs.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    counts = dict(docs.select("lang", "hash").distinct().groupBy("lang").count().collect())
    if not counts:
        return Model([], *(np.zeros((BUCKETS, 0), np.float32) for _ in range(3)), np.zeros((0, 0)))
    # About twice as many are drawn, so that enough are there to take the first of.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (2 * sample_docs + 50) / n))])
    chance = F.pmod("hash", F.lit(1 << 40)) / (1 << 40)
    drawn = docs.where(chance < share[F.col("lang")]).dropDuplicates(["lang", "hash"])
    first = Window.partitionBy("lang").orderBy(chance, "hash")
    sample = drawn.withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_docs)
    table = sample.select("text", "lang").toArrow().combine_chunks()
    return train(table["text"].combine_chunks(), table["lang"].to_pylist())


def label_batch(column: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """Language and its share of the words for every text of a batch."""
    names, scores = [], np.zeros(len(column))
    for row, end, data, at in words.pieces(column):
        split = words.split_words(data, at)
        votes = np.zeros((end - row, len(model.languages)))
        if len(split.hashes) and model.languages:
            fresh = np.zeros(len(split.hashes) + 1, bool)
            fresh[split.first[:-1]] = True
            features, place = distinct_features(data, split)
            chances, _ = forward_backward(word_scores(features, model)[place], fresh[:-1], model.switch)
            letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
            chances *= (letters[split.ends] > letters[split.starts])[:, None]
            votes = np.diff(np.concatenate([np.zeros((1, votes.shape[1])), np.cumsum(chances, axis=0)])[split.first], axis=0)
        plain = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])
        for k in range(end - row):
            total = votes[k].sum() if model.languages else 0
            spelled = plain[at[k + 1]] > plain[at[k]] or any(map(str.isalpha, column[row + k].as_py() or ""))
            if total > 0 and spelled:
                names.append(model.languages[int(votes[k].argmax())])
                scores[row + k] = votes[k].max() / total
            else:
                names.append(UNKNOWN)
    return names, np.clip(scores, 0, 1)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Language of every document: doc_id, lang_pred, score (share of its words, 0 to 1).

    One row per input row.  Null texts and texts without a letter are `und`, with
    score 0.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = label_batch(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: Model, least: float = 0.3) -> DataFrame:
    """The documents of which one language takes at least the share ``least``, with all columns.

    Null texts and texts without a letter go.  Where the model has learned no language,
    every text with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = label_batch(batch.column(column), shared.value)
            yield batch.filter(pa.array((scores >= least) & (np.array(names, object) != UNKNOWN), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the documents table: doc_id, held_out, lang_pred, score.

    A fifth of the documents, told by a checksum of doc_id, is held out of training.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
