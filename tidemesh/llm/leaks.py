"""Find benchmark items, whole or slightly edited, inside documents.

A match is a run of a document's words within a given edit distance, counted in
words, of an item.  The search narrows in three steps:

1. An item with few edits keeps some words in a row.  Only places where a text shares
   such a run with an item are looked at; with the default limit none is passed over.
2. The CGK random walk embeds the item and a window of the text of the item's size,
   outwards from the shared run: it copies the current word and moves on by a coin that
   step and word decide, so equal words bring two walks back in step and edit distance
   turns into Hamming distance.  Bit sampling compares a few random places of the
   embeddings, repeated over several walks until a pair at the limit is kept with the
   target recall.  Its places lie within a few edits of the run, however long the item.
3. Survivors are verified by their exact edit distance.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.llm import words

#: Walks, samples from each, and places that one sample compares.
WALKS, SAMPLES, PLACES = 8, 8, 2
#: Characters of items held by each task at a time; more items take more passes.
BLOCK_CHARS = 20_000_000
#: Windows embedded at a time.
BATCH_WINDOWS = 8192
#: Words compared at a time when edit distances are counted.
BATCH_WORDS = 1 << 21

_RUN = 3
_END = np.uint64(1)  # stands for "past the end" in windows and items alike


class Items(NamedTuple):
    """Items ready for the search."""

    ids: list
    size: np.ndarray  # words
    limit: np.ndarray  # edits allowed
    hashes: np.ndarray  # the words of all items, one after another
    first: np.ndarray  # by item: its first word
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by width: hash, item, place
    reach: int  # words to each side of a shared run that the samples come from


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    out = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for k in range(1, width):
        out = words.mix(out) + hashes[k : k + len(out)]
    return out


def embed(table: np.ndarray, walk: int, steps: int) -> np.ndarray:
    """CGK embedding of each row of word hashes: steps x rows."""
    coins = np.random.default_rng(walk).integers(1, 2**63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    flat, row = table.ravel(), np.arange(len(table)) * table.shape[1]
    last = row + table.shape[1] - 1
    out = np.empty((steps, len(table)), np.uint64)
    for step in range(steps):
        out[step] = flat[row]
        row = np.minimum(row + (out[step] * coins[step] >> np.uint64(63)).astype(np.int64), last)
    return out


def prepare_items(ids: list, texts: pa.Array, max_edits: float) -> Items:
    """Hash, embed and index the items; those without words are left out."""
    found = []
    for row, end, data, at in words.pieces(texts):
        split = words.split_words(data, at)
        found += [
            (ids[row + k], split.hashes[split.first[k] : split.first[k + 1]])
            for k in range(end - row)
            if split.first[k + 1] > split.first[k]
        ]
    size = np.array([len(h) for _, h in found], np.int64)
    limit = np.floor(max_edits * size).astype(np.int64)
    runs: dict[int, list] = {}
    for k, (_, h) in enumerate(found):
        width = min(_RUN, -(-(len(h) - int(limit[k])) // (int(limit[k]) + 1)))
        own = _runs(h, width)
        runs.setdefault(width, []).append((own, np.full(len(own), k), np.arange(len(own))))
    index = {}
    for width, parts in runs.items():
        run, item, place = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(run, kind="stable")
        index[width] = run[order], item[order], place[order]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)])
    # Two edits lie this far apart on average in a match at the limit.
    reach = min(max(math.ceil(2 / max(max_edits, 0.01)), 4), 40)
    return Items([i for i, _ in found], size, limit, hashes, np.cumsum(size) - size, index, reach)


def edit_distance(texts: np.ndarray, items: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Fewest edits that turn some run of each text row into its item row's first words."""
    columns = np.arange(texts.shape[1] + 1)
    row, best = np.zeros((len(texts), len(columns)), np.int64), size.copy()
    for k in range(int(size.max(initial=0))):
        step = np.empty_like(row)
        step[:, 0] = k + 1
        step[:, 1:] = np.minimum(row[:, :-1] + (texts != items[:, k : k + 1]), row[:, 1:] + 1)
        row = np.minimum.accumulate(step - columns, axis=1) + columns
        done = size == k + 1
        best[done] = row[done].min(axis=1)
    return best


def find_items(split: words.Words, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches in some documents: document, item and edits, each pair once."""
    h, first = split.hashes, split.first
    hits, which, places = ([np.zeros(0, np.int64)] for _ in range(3))
    for width, (run, item, place) in items.runs.items():
        own = _runs(h, width)
        low = np.searchsorted(run, own)
        hit = np.flatnonzero(run[np.minimum(low, len(run) - 1)] == own)
        low, high = low[hit], np.searchsorted(run, own[hit], "right")
        many = high - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        hits.append(np.repeat(hit, many))
        which.append(item[entry])
        places.append(place[entry])
    hit, item, place = (np.concatenate(x) for x in (hits, which, places))
    doc = np.searchsorted(first, hit, "right") - 1
    # Runs in line with each other speak for the same window.
    _, one = np.unique(np.stack([hit - place, item, doc]), axis=1, return_index=True)
    kept = [one[a : a + BATCH_WINDOWS] for a in range(0, len(one), BATCH_WINDOWS)]
    kept = [k[_alike(h, first, doc[k], hit[k], item[k], place[k], items)] for k in kept]
    one = np.concatenate([np.zeros(0, np.int64), *kept])
    return _verify(h, first, doc[one], (hit - place)[one], item[one], items)


def _window(h: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Word hashes at some places of each row, with the end mark outside its bounds."""
    return np.where((at >= low[:, None]) & (at < high[:, None]), h[np.clip(at, 0, len(h) - 1)], _END)


def _alike(h, first, doc, hit, item, place, items: Items) -> np.ndarray:
    """Bit sampling: which windows resemble their item on either side of the shared run."""
    steps = np.arange(items.reach + 1)
    begin, size = items.first[item], items.size[item]
    start = hit - place
    low, high = np.maximum(first[doc], start), np.minimum(first[doc + 1], start + size)
    kept = np.zeros(len(hit), bool)
    for way in (steps, -1 - steps):
        ours = _window(h, low, high, hit[:, None] + way)
        theirs = _window(items.hashes, begin, begin + size, (begin + place)[:, None] + way)
        for walk in range(WALKS):
            same = embed(ours, walk, 2 * items.reach) == embed(theirs, walk, 2 * items.reach)
            # The run itself is known to agree; places behind it tell more.
            behind = 2 * _RUN if way[0] == 0 else 0
            draws = np.random.default_rng(walk).integers(behind, 2 * items.reach, (SAMPLES, PLACES))
            kept |= same[draws].all(axis=1).any(axis=0)
    return kept


def _verify(h, first, doc, start, item, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact edit distance of the windows near `start`: document, item and edits of those within the limit."""
    # One window, wide enough for all of them, stands for starts that differ by less than the limit.
    room = items.limit[item]
    _, one = np.unique(np.stack([start // (room + 1), item, doc]), axis=1, return_index=True)
    one = one[np.argsort(items.size[item[one]], kind="stable")]
    found = [[np.zeros(0, np.int64)] * 3]
    while len(one):
        wide = items.size[item[one]] + 4 * items.limit[item[one]]
        many = max(int(np.searchsorted(wide * np.arange(1, len(one) + 1), BATCH_WORDS, "right")), 1)
        now, one = one[:many], one[many:]
        which, size, room = item[now], items.size[item[now]], items.limit[item[now]]
        texts = _window(h, first[doc[now]], first[doc[now] + 1], (start[now] - 2 * room)[:, None] + np.arange(wide[many - 1]))
        begin = items.first[which]
        own = _window(items.hashes, begin, begin + size, begin[:, None] + np.arange(size.max()))
        edits = edit_distance(texts, own, size)
        good = edits <= room
        found.append([doc[now][good], which[good], edits[good]])
    doc, item, edits = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((edits, item, doc))
    doc, item, edits = doc[order], item[order], edits[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
    return doc[new], item[new], edits[new]


def item_blocks(items: DataFrame, max_edits: float, block_chars: int = BLOCK_CHARS) -> Iterator[Items]:
    """The items in blocks of bounded size, each ready to be sent to the tasks."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        table = part.select("item_id", "text").toArrow().combine_chunks()
        if len(table):
            prepared = prepare_items(table["item_id"].to_pylist(), table["text"].combine_chunks(), max_edits)
            if prepared.ids:
                yield prepared


def leaked_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Every item found in a document: doc_id, item_id, item_words, edits.

    ``docs``: doc_id, text; ``items``: item_id, text; other columns are ignored.
    ``max_edits`` is the share of an item's words that may be added, dropped or
    changed.  Case (A-Z) and the kind and number of blanks do not count.  Null
    and empty texts match nothing; repeated rows each give their own matches.
    """

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                for row, _, data, at in words.pieces(batch.column(1)):
                    doc, item, edits = find_items(words.split_words(data, at), block)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(doc + row)),
                            pa.array([block.ids[i] for i in item], pa.int64()),
                            pa.array(block.size[item]),
                            pa.array(edits),
                        ],
                        ["doc_id", "item_id", "item_words", "edits"],
                    )

        return run

    spark, schema = docs.sparkSession, "doc_id bigint, item_id bigint, item_words bigint, edits bigint"
    found = [
        docs.select("doc_id", "text").mapInArrow(search(spark.sparkContext.broadcast(block)), schema)
        for block in item_blocks(items, max_edits)
    ]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, least_words: int = 5) -> DataFrame:
    """The documents in which no item is found, with all their columns.

    Items of fewer than ``least_words`` words are left out, since ordinary texts hold them.
    """
    items = items.where(F.size(F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")) >= least_words)

    def search(shared, column):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for row, _, data, at in words.pieces(batch.column(column)):
                    clean[find_items(words.split_words(data, at), shared.value)[0] + row] = False
                yield batch.filter(pa.array(clean))

        return run

    for block in item_blocks(items, max_edits):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.mapInArrow(search(shared, docs.columns.index("text")), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return leaked_items(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
