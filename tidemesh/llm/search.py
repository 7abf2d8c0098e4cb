"""Rank documents for many queries at once, sharing the work that queries have in common.

Queries are sets of terms.  Terms are put in order of how many queries hold them, and
queries that begin alike share a path in a tree: every node is a term set that all
queries below it contain.  A document's partial score for a node is worked out once,
as its parent's plus that of the node's own terms, and serves every query below.

The first pass keeps, for each document, only how often it holds the queries' terms;
term statistics come from there.  The second pass scores documents in blocks and keeps
the best of each task for every query.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemesh.llm import words
from tidemesh.session import work_root

#: Characters of queries held by each task at a time; more queries take more passes.
BLOCK_CHARS = 20_000_000
#: Partial scores held at a time: nodes or terms times documents.
CELLS = 4_000_000
#: Groups in which a query's candidates are ranked before the last ranking.
GROUPS = 64

_TERM = np.zeros(256, bool)
_TERM[0x30:0x3A] = _TERM[0x41:0x5B] = _TERM[0x61:0x7B] = _TERM[0x80:] = True


class Plan(NamedTuple):
    """The tree of shared term sets of some queries."""

    ids: list  # of the queries
    terms: np.ndarray  # hashes, sorted
    own: np.ndarray  # places of the nodes' own terms in `terms`, node by node
    first: np.ndarray  # by node: its first own term
    parent: np.ndarray  # by node, -1 at the top
    levels: list[np.ndarray]  # nodes below the top, from their depth 1 on
    last: np.ndarray  # by query: the node that holds all its terms


def text_terms(data: np.ndarray, at: np.ndarray) -> words.Words:
    """Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z."""
    return words.split_words(data, at, _TERM[data])


def share_terms(queries: dict) -> Plan:
    """Arrange the term sets (query id: hashes) in a tree; queries without terms are left out.

    A node holds as many terms as all queries passing through it agree on.
    """
    queries = {k: q for k, q in queries.items() if q}
    held = Counter(t for q in queries.values() for t in q)
    terms = np.array(sorted(held), np.uint64)
    place = {t: k for k, t in enumerate(sorted(held))}
    order = {k: sorted(q, key=lambda t: (-held[t], t)) for k, q in queries.items()}
    own: list[list[int]] = []
    parent: list[int] = []
    last = dict.fromkeys(queries, -1)
    # Groups of queries that agree on their first `done` terms, under the node of those.
    open_groups = [(sorted(queries, key=lambda k: order[k]), 0, -1)] if queries else []
    while open_groups:
        group, done, above = open_groups.pop()
        by_term: dict[int, list] = {}
        for k in group:
            if len(order[k]) > done:
                by_term.setdefault(order[k][done], []).append(k)
        for part in by_term.values():
            low, high = order[part[0]], order[part[-1]]  # the sorted group's ends agree on what all agree on
            end = done + len(os.path.commonprefix([low[done:], high[done:]]))
            parent.append(above)
            own.append([place[t] for t in low[done:end]])
            for k in part:
                last[k] = len(own) - 1
            if len(part) > 1:
                open_groups.append((part, end, len(own) - 1))
    up = np.array(parent, np.int64)
    depth = np.zeros(len(up), np.int64)
    for node, above in enumerate(parent):  # parents come before their children
        depth[node] = depth[above] + 1 if above >= 0 else 0
    levels = [np.flatnonzero(depth == d) for d in range(1, int(depth.max(initial=0)) + 1)]
    first = np.cumsum([0, *map(len, own)])[:-1].astype(np.int64)
    flat = np.array([t for part in own for t in part], np.int64)
    return Plan(list(queries), terms, flat, first, up, levels, np.array([last[k] for k in queries], np.int64))


def plan_scores(plan: Plan, gains: np.ndarray) -> np.ndarray:
    """Scores (queries x documents) from what each term adds to each document (terms x documents)."""
    partial = np.add.reduceat(gains[plan.own], plan.first, axis=0)
    for nodes in plan.levels:
        partial[nodes] += partial[plan.parent[nodes]]
    return partial[plan.last]


def query_blocks(queries: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Plan]:
    """The queries in blocks of bounded size; rows with the same query_id make up one query."""
    total = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).select("query_id", "text")
        table, sets = part.toArrow().combine_chunks(), {}
        if not len(table):
            continue
        ids = table["query_id"].to_pylist()
        for row, end, data, at in words.pieces(table["text"].combine_chunks()):
            found = text_terms(data, at)
            for k in range(end - row):
                terms = found.hashes[found.first[k] : found.first[k + 1]].tolist()
                sets.setdefault(ids[row + k], set()).update(terms)
        plan = share_terms(sets)
        if plan.ids:
            yield plan


def count_terms(docs: DataFrame, plan: Plan) -> DataFrame:
    """Per document with a term: doc_id, n (terms with repeats), and place and times of the queries' terms."""
    shared = docs.sparkSession.sparkContext.broadcast(plan.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for row, _, data, at in words.pieces(batch.column(1)):
                found = text_terms(data, at)
                n = np.diff(found.first)
                place = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
                hit = terms[place] == found.hashes
                doc = np.repeat(np.arange(len(n)), n)[hit]
                pair, times = np.unique(doc * len(terms) + place[hit], return_counts=True)
                kept = np.flatnonzero(n)
                bound = np.searchsorted(pair, np.append(kept, len(n)) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bound, pa.array(v.astype(np.int32))) for v in (pair % len(terms), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(kept + row)), pa.array(n[kept]), *lists], ["doc_id", "n", "place", "times"]
                )

    schema = "doc_id bigint, n bigint, place array<int>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _better(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Places of the best `top` entries of every query: highest score, then least document."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    rank = np.arange(len(order)) - np.searchsorted(query, query)
    return order[rank < top]


def best_of_task(counted: DataFrame, plan: Plan, weights: np.ndarray, docs: int, length: int, top: int) -> DataFrame:
    """The best documents of each task for every query: query (place in the plan), doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast((plan, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        best = [np.zeros(0, np.int64) for _ in range(3)]  # query, score, document
        least = np.ones(len(plan.ids), np.int64)  # scores below do not enter
        step = max(CELLS // max(len(plan.terms), len(plan.first)), 1)
        for batch in batches:
            # A null doc_id ranks behind all others of the same score.
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            damp = 100 - 50 + 50 * batch.column(1).to_numpy() * docs // length
            bound = batch.column(2).offsets.to_numpy()
            place, times = (batch.column(k).values.to_numpy() for k in (2, 3))
            for a in range(0, len(batch), step):
                b = min(a + step, len(batch))
                doc = np.repeat(np.arange(b - a), np.diff(bound[a : b + 1]))
                term, tf = place[bound[a] : bound[b]], times[bound[a] : bound[b]].astype(np.int64)
                gains = np.zeros((len(plan.terms), b - a), np.int64)
                gains[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * damp[a:b][doc]))
                scores = plan_scores(plan, gains)
                query, doc = np.nonzero(scores >= least[:, None])
                best = [np.concatenate(x) for x in zip(best, (query, scores[query, doc], ids[a:b][doc]), strict=True)]
                kept = _better(*best, top)
                best = [x[kept] for x in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        query, score, doc = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(doc, mask=doc == _NO_ID), pa.array(score)], ["query", "doc_id", "score"]
        )

    return counted.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


_NO_ID = np.iinfo(np.int64).max


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The best documents for every query: query_id, rank (from 1), doc_id, score.

    ``docs``: doc_id, text; ``queries``: query_id, text; other columns are ignored.
    At most ``top`` documents a query, only those with a score above 0, equal scores
    by ascending doc_id.  Rare terms weigh more, repeats add less and less, and
    long documents count less.  Texts that are null or without terms rank nowhere;
    repeated documents each take a rank.
    """
    spark = docs.sparkSession
    work_root(spark)
    found = []
    for plan in query_blocks(queries):
        counted = count_terms(docs, plan).checkpoint()
        n_docs, length = counted.agg(F.count("*"), F.sum("n")).first()
        holding = counted.select(F.explode("place").alias("place")).groupBy("place").count().collect()
        weights = np.zeros(len(plan.terms), np.int64)
        for place, df in holding:
            weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        rows = best_of_task(counted, plan, weights, n_docs, length or 1, top)
        best = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
        for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))], ["query"]):
            rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(plan.ids)), "query bigint, query_id bigint")
        found.append(rows.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame(
        [], "query_id bigint, rank int, doc_id bigint, score bigint")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item: item_id, rank, doc_id, score."""
    docs, items = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    ranked = rank_documents(docs, items.withColumnRenamed("item_id", "query_id"))
    return ranked.withColumnRenamed("query_id", "item_id")
