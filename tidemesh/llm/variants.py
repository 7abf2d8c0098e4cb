"""Group spelling variants: words one edit apart, led to their frequent form.

Words are spread over a trie that is a table of edges.  A search state is a word, a
position in it, a node and the edits so far.  Level by level, all states are joined
with the edges that leave their nodes: a state without an edit may take a foreign
letter or skip one of its own, one with an edit must match.  States that reach the end
of another word with one edit are its neighbours.

Of two words one edit apart, either the first or the second half agrees.  The trie
therefore holds every word forwards and backwards, and edits begin only behind the
half that must match, where few edges leave a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemesh.llm import words as text_words
from tidemesh.session import new_folder, work_root

#: Longer words are compared by the hashes of all their shortenings, not level by level.
LONG_WORD = 48
#: How many times as frequent a form must be as its variant.
LEAD = 10


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to A-Z, a-z or the letters from U+00C0 to U+00FF (lead byte 0xC3)."""
    low = data | 0x20
    lead = data == 0xC3
    ink = (low >= ord("a")) & (low <= ord("z")) & (data < 0x80) | lead
    ink[1:] |= lead[:-1]
    return ink


def count_words(docs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Words of all texts, A-Z lower-cased, with their occurrences: word, n.

    Words are runs of Latin letters of at least ``min_chars`` letters; rarer ones than
    ``min_count`` are left out.  Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in text_words.pieces(batch.column(0)):
                found = text_words.split_words(data, at, letter_bytes(data))
                begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                hashes, starts, ends = (x[begun[found.ends] - begun[found.starts] >= min_chars] for x in found[:3])
                _, some, many = np.unique(hashes, return_index=True, return_counts=True)
                size = ends[some] - starts[some]
                offsets = np.concatenate([[0], np.cumsum(size)])
                place = np.repeat(starts[some] - offsets[:-1], size) + np.arange(offsets[-1])
                low = data[place] | np.where((data[place] >= ord("A")) & (data[place] <= ord("Z")), 0x20, 0).astype(np.uint8)
                names = pa.StringArray.from_buffers(len(some), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(low))
                yield pa.RecordBatch.from_arrays([names, pa.array(many)], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs among words of at most LONG_WORD letters, each one way at least once: word, n, near, near_n."""
    spark = words.sparkSession
    folder = new_folder(spark, "spelling")
    # A path is a word with a mark for its direction; its first `free` characters must match.
    size = F.length("word")
    half = F.floor(size / 2)
    paths = words.select("n", F.explode(F.array(
        F.struct(F.concat(F.lit(">"), "word").alias("path"), (half + 1).alias("free")),
        F.struct(F.concat(F.lit("<"), F.reverse("word")).alias("path"), (size - half + 1).alias("free")),
    )).alias("p")).select("n", "p.*", F.length("p.path").alias("size"))
    paths.write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    low, high = paths.agg(F.min("free"), F.max("size")).first()
    if low is None:
        return spark.createDataFrame([], "word string, n bigint, near string, near_n bigint")
    # The edge without a letter ends a word and carries its occurrences.
    edges = paths.select("path", "n", "size", F.explode(F.sequence(F.lit(low), "size")).alias("depth")).select(
        "depth", F.expr("left(path, depth)").alias("node"), F.expr("substr(path, depth + 1, 1)").alias("letter"),
        F.expr("if(depth = size, n, 0)").alias("near_n"),
    )
    edges = edges.groupBy("depth", "node", "letter").agg(F.max("near_n").alias("near_n"))
    edges.repartitionByRange("depth", "node").write.partitionBy("depth").parquet(f"{folder}/edges")
    edges = spark.read.schema("node string, letter string, near_n bigint, depth int").parquet(f"{folder}/edges")

    columns = ["path", "n", "position", "node", "edits"]
    carried = None
    for depth in range(low, high + 1):
        own = paths.where((F.col("free") <= depth) & (F.col("size") >= depth)).withColumn("node", F.expr(f"left(path, {depth})"))
        own = own.where(F.col("size") > depth).withColumn("position", F.lit(depth)).withColumn("edits", F.lit(0))
        # In a run of equal letters only the last is skipped; the others give the same word.
        skipping = own.where(f"substr(path, {depth + 1}, 1) <> substr(path, {depth + 2}, 1)").withColumn(
            "position", F.lit(depth + 1)).withColumn("edits", F.lit(1))
        states = own.select(*columns).unionByName(skipping.select(*columns))
        if carried is not None:
            states = states.unionByName(carried)
        wanted = F.expr("substr(path, position + 1, 1)")
        # Exchanged letters are found from the lesser word alone.
        moves = F.when(F.col("edits") == 1, F.col("letter") == wanted).otherwise(F.col("letter") > wanted)
        stepped = states.join(edges.where(F.col("depth") == depth).drop("depth"), "node").where(moves)
        stepped.select(
            "path", "n", (F.col("position") + 1).alias("position"), F.concat("node", "letter").alias("node"),
            F.lit(1).alias("edits"), F.when(F.col("letter") == "", F.col("near_n")).alias("near_n"),
        ).write.parquet(f"{folder}/states/depth={depth}")
        carried = spark.read.parquet(f"{folder}/states/depth={depth}").where("near_n is null").select(*columns)
    ended = spark.read.parquet(f"{folder}/states").where("near_n is not null")

    def word(path: str) -> F.Column:
        return F.expr(f"if(left({path}, 1) = '>', substr({path}, 2), reverse(substr({path}, 2)))")

    return ended.select(word("path").alias("word"), "n", word("node").alias("near"), "near_n")


def shortened_hashes(word: str) -> tuple[int, np.ndarray]:
    """Hash of a word, and of what is left of it without each of its letters."""
    codes = text_words.mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64))
    up, down = text_words.powers(len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)])])
    return int(sums[-1].view(np.int64)), (sums[:-1] + (sums[-1] - sums[1:]) * down[1]).view(np.int64)


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs with a word of more than LONG_WORD letters, each one way: word, n, near, near_n.

    Two words are an exchange apart if they are equal without the same letter, and a
    letter apart if the longer one without it is the shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own, shorter = shortened_hashes(word)
                cut = np.arange(len(shorter) if len(word) > LONG_WORD else 0)
                nothing = [None] * len(cut)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(cut) + 1, own)),
                        pa.array(np.append(cut, -1)),
                        pa.array(np.append(shorter[cut], own)),
                        pa.array([*nothing, word], pa.string()),
                        pa.array([*nothing, n], pa.int64()),
                    ],
                    ["own", "cut", "rest", "word", "n"],
                )

    long = words.where(F.length("word") >= LONG_WORD).select("word", "n")
    rests = long.mapInArrow(run, "own bigint, cut bigint, rest bigint, word string, n bigint").checkpoint()
    named = rests.where("cut = -1")
    both = rests.where("cut >= 0").select(F.col("own").alias("other"), "rest", F.col("cut").alias("at"))
    exchanged = both.join(rests, "rest").where("at = cut and other < own").select("other", "own")
    dropped = both.join(named, "rest").select("other", "own")
    return (
        exchanged.unionByName(dropped).distinct()
        .join(named.select("own", "word", "n"), "own")
        .join(named.select(F.col("own").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")), "other")
        .where("levenshtein(word, near, 1) = 1")
        .select("word", "n", "near", "near_n")
    )


def near_words(words: DataFrame) -> DataFrame:
    """Every two words exactly one inserted, deleted or replaced letter apart, both ways: word, near, near_n.

    ``words``: distinct words and their occurrences n.
    """
    work_root(words.sparkSession)
    pairs = _trie_neighbours(words.where(F.length("word") <= LONG_WORD)).unionByName(_long_neighbours(words))
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: word, root.  ``forms``: word, form.

    Every round doubles the steps taken; forms grow more frequent, so there is no circle.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()


def spelling_groups(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """Each word's frequent form: word, form, root, n, n_near, form_n.

    ``words``: distinct words and their occurrences n.  A word's form is its most
    frequent neighbour (ties: the first in code-point order) if that is at least
    ``lead`` times as frequent, else null.  ``root`` is the last of the forms that
    follow from a word, the word itself if there is none; ``n_near`` counts neighbours.
    """
    words = words.select("word", "n")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    leads = -F.col("best.n") >= lead * F.col("n")
    told = words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(told.where("form is not null"))
    return told.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
