"""Compare versions of a document by invertible Bloom lookup sketches.

A sketch is a small table of cells in three rows.  Every piece's digest is added to
one cell of each row: a count, the XOR of the digests and the XOR of their check
values.  Subtracting two sketches cancels what the versions share.  A cell left with a
single digest gives it away; taking that digest out of the other rows frees further
ones, until all differing digests are recovered.  Fingerprints are such sketches; where
two of them differ in more pieces than their cells can tell apart, larger sketches of
the same pieces are made and compared instead.

While sketches are peeled their cells are rows of a DataFrame, so adding, subtracting
and peeling are grouped sums that stay in the partition of their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemesh.session import work_root

#: Cells in each of the three rows of a fingerprint.
WIDTH = 8
#: Rows of a sketch in the order in which single digests are taken from them; the larger
#: sketches are sparse, so that fewer turns do.
PEELED, PEELED_LARGE = (0, 1, 2, 0, 1, 2), (0, 1, 2, 0)
#: Runs without a blank that are longer, as in scripts without blanks, are words of several parts.
LONG_WORD = 40
#: Parts end after a sign, a character that stands for a word or syllable, or a digit before a letter.
_PART_END = (
    r"(?<=[^\p{L}\p{M}\p{N}])|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
    r"|(?<=\p{N})(?=\p{L})"
)
_FOUND = 3  # the row that holds recovered digests
_KEYS = ["row", "other", "width", "line", "place"]
#: One in so many words ends a piece: among a text's first words, up to the second bound, and beyond.
RARITY, BOUNDS = (2, 8, 64), (16, 160)



def cut_pieces(text: Column) -> Column:
    """The pieces of a text, each ending with its line or with a word chosen by its checksum.

    The text alone decides, so equal texts are cut alike; an insertion changes only the
    pieces it touches, wherever it stands.  Pieces are short where a text begins, so that
    short texts have several and long ones not too many.
    """

    def closed(word: Column, chosen: Column) -> Column:
        ends = (word != "") & (F.crc32(word.cast("binary")).bitwiseAND(chosen) == 0)
        return F.when(ends, F.concat(word, F.lit("\n"))).otherwise(word)

    def closed_within(word: Column, place: Column) -> Column:
        near, far, beyond = (F.lit(n - 1).cast("bigint") for n in RARITY)
        chosen = F.when(place < BOUNDS[0], near).when(place < BOUNDS[1], far).otherwise(beyond)
        parts = F.array_join(F.transform(F.split(word, _PART_END), lambda part: closed(part, far)), "")
        return F.when(F.length(word) > LONG_WORD, parts).otherwise(closed(word, chosen))

    pieces = F.split(F.array_join(F.transform(F.split(text, " "), closed_within), " "), "\n")
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")


def piece_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's pieces; null counts as empty."""
    return F.array_distinct(F.transform(cut_pieces(F.coalesce(text, F.lit(""))), lambda p: F.xxhash64(p)))


def _fixed_place(key: Column, line: int) -> Column:
    """Cell of a digest in one row of a fingerprint."""
    return F.shiftrightunsigned(key, 12 * line).bitwiseAND(F.lit(WIDTH - 1)).cast("bigint")


def sketch(digests: Column) -> Column:
    """The cells of a fingerprint, row by row: n, key (XOR of digests) and check."""
    zero = F.lit(0).cast("bigint")

    def cell(line: int, place: int) -> Column:
        own = F.filter(digests, lambda key: _fixed_place(key, line) == place)
        return F.transform(F.array(own), lambda keys: F.struct(
            F.size(keys).cast("bigint").alias("n"),
            F.aggregate(keys, zero, lambda a, k: a.bitwiseXOR(k)).alias("key"),
            F.aggregate(keys, zero, lambda a, k: a.bitwiseXOR(F.xxhash64(k))).alias("check"),
        ))[0]

    return F.array(*[cell(line, place) for line in range(3) for place in range(WIDTH)])


def sketch_text(cells: Column) -> Column:
    """A fingerprint's cells as text: count, digest and check of each in hexadecimal."""
    return F.array_join(
        F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), "-"
    )


def _place(line: int | Column, attempt: int) -> Column:
    """Cell of a digest in one row of a sketch: that of fingerprints in attempt 0, then anew each time."""
    if attempt == 0:
        return _fixed_place(F.col("key"), line)
    line = F.lit(line) if isinstance(line, int) else line
    return F.pmod(F.xxhash64("key", line, F.lit(attempt)), F.col("width"))


def _summed(cells: DataFrame) -> DataFrame:
    """Cells added up by place; empty ones are dropped."""
    return (
        cells.groupBy(*_KEYS)
        .agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
        .where("n <> 0 or key <> 0 or check <> 0")
    )


def _peel(cells: DataFrame, line: int, attempt: int) -> DataFrame:
    """Recover the digests that are alone in a cell of one row and take them out of the others."""
    def cell(line_: Column, place: Column, n: Column, key: Column, check: Column) -> Column:
        return F.struct(
            line_.cast("int").alias("line"), place.cast("bigint").alias("place"), n.cast("bigint").alias("n"),
            key.alias("key"), check.alias("check"),
        )

    same = cell(*(F.col(c) for c in ("line", "place", "n", "key", "check")))
    found = cell(F.lit(_FOUND), *(F.col(c) for c in ("key", "n", "key", "check")))
    taken = [cell(F.lit(k), _place(k, attempt), -F.col("n"), F.col("key"), F.col("check")) for k in range(3) if k != line]
    single = (F.col("line") == line) & (F.abs("n") == 1) & (F.xxhash64("key") == F.col("check"))
    moved = F.explode(F.when(single, F.array(found, *taken)).otherwise(F.array(same))).alias("c")
    return _summed(cells.select("row", "other", "width", moved).select("row", "other", "width", "c.*"))


def _peeled(cells: DataFrame, attempt: int) -> DataFrame:
    """Digests recovered from subtracted sketches: row, other, left_only, right_only, and whether some stay hidden."""
    cells = _summed(cells)
    for line in PEELED_LARGE if attempt else PEELED:
        cells = _peel(cells, line, attempt)
    found = F.col("line") == _FOUND
    return cells.groupBy("row", "other").agg(
        F.collect_list(F.when(found & (F.col("n") > 0), F.col("key"))).alias("left_only"),
        F.collect_list(F.when(found & (F.col("n") < 0), F.col("key"))).alias("right_only"),
        F.max(~found).alias("hidden"),
    ).checkpoint()


def differing_digests(pairs: DataFrame) -> DataFrame:
    """The digests that only one side of a pair has: row, other, left_only, right_only.

    ``pairs``: row, other, left, right (arrays of distinct digests), left_cells and
    right_cells (their fingerprints).  Pairs without a difference give no row.  The
    fingerprints are subtracted first.  Pairs with hidden digests get sketches with four
    cells in each row for every digest, and eight times as many in each further attempt.
    """
    left_over = F.zip_with("left_cells", "right_cells", lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")
    ))
    full = F.struct(F.lit(2).cast("bigint").alias("n"), *[F.lit(0).cast("bigint").alias(c) for c in ("key", "check")])
    # Where no cell holds a single digest there is nothing to begin with: one full cell says so.
    begins = F.exists("cells", lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))
    same = F.forall("cells", lambda c: (c["n"] == 0) & (c["key"] == 0))
    cells = (
        pairs.select("row", "other", left_over.alias("cells"))
        .select("row", "other", F.posexplode(F.when(begins | same, F.col("cells")).otherwise(F.array(full))).alias("at", "cell"))
        .select(
            "row", "other", F.lit(WIDTH).cast("bigint").alias("width"), F.expr(f"cast(at div {WIDTH} as int)").alias("line"),
            F.expr(f"cast(at % {WIDTH} as bigint)").alias("place"), "cell.*",
        )
    )
    done, attempt = None, 0
    while True:
        counts = _peeled(cells, attempt)
        part = counts.where("not hidden").drop("hidden")
        done = part if done is None else done.unionByName(part)
        failed = counts.where("hidden").select("row", "other")
        if failed.isEmpty():
            return done
        pairs, attempt = pairs.join(failed, ["row", "other"], "left_semi"), attempt + 1
        size = F.greatest(F.size("left") + F.size("right"), F.lit(8))
        sides = F.explode(F.array(
            F.struct(F.lit(1).alias("n"), F.col("left").alias("keys")),
            F.struct(F.lit(-1).alias("n"), F.col("right").alias("keys")),
        )).alias("side")
        cells = (
            pairs.select("row", "other", (size * 4 * 8 ** (attempt - 1)).cast("bigint").alias("width"), sides)
            .select("row", "other", "width", F.col("side.n").cast("bigint").alias("n"), F.explode("side.keys").alias("key"))
            .withColumn("check", F.xxhash64("key"))
            .select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("line"))
            .withColumn("place", _place(F.col("line"), attempt))
        )


def compare_versions(versions: DataFrame, others: dict[str, str]) -> DataFrame:
    """Fingerprint texts and tell how much each resembles other texts of its row.

    ``versions``: text, the columns that ``others`` names, and further columns, which
    are kept.  Adds fingerprint and, for every entry ``name: column`` of ``others``,
    name_fingerprint and near_name: the share of both texts' pieces that they have in
    common, found by subtracting the fingerprints; 1 for two texts without pieces.
    Null texts count as empty; repeated rows each give a row.
    """
    work_root(versions.sparkSession)
    texts = {"text": "text", **others}
    kept = [c for c in versions.columns if c not in texts.values()]
    digests = [piece_digests(F.col(column)).alias(f"_digests_{name}") for name, column in texts.items()]
    rows = versions.select(F.monotonically_increasing_id().alias("_row"), *kept, *digests).checkpoint()
    cells = [sketch(F.col(f"_digests_{name}")).alias(f"_cells_{name}") for name in texts]
    pairs = rows.select("_row", *[f"_digests_{name}" for name in texts]).repartition("_row").select("*", *cells).select(
        F.col("_row").alias("row"),
        F.explode(F.array(*[
            F.struct(
                F.lit(k).alias("other"), F.col("_digests_text").alias("left"), F.col(f"_digests_{name}").alias("right"),
                F.col("_cells_text").alias("left_cells"), F.col(f"_cells_{name}").alias("right_cells"),
            )
            for k, name in enumerate(others)
        ])).alias("pair"),
    ).select("row", "pair.*")
    differing = F.size("left_only") + F.size("right_only")
    counts = differing_digests(pairs).groupBy(F.col("row").alias("_row")).agg(
        *[F.sum(F.when(F.col("other") == k, differing)).alias(f"_differing_{name}") for k, name in enumerate(others)]
    )

    def near(name: str) -> Column:
        both = F.col(f"_size_{name}")
        return F.when(both == 0, 1.0).otherwise(1 - F.coalesce(f"_differing_{name}", F.lit(0)) / both)

    # Sizes and fingerprints are taken before the join, which then need not move digests.
    sizes = [(F.size("_digests_text") + F.size(f"_digests_{name}")).alias(f"_size_{name}") for name in others]
    prints = [
        sketch_text(sketch(F.col(f"_digests_{name}"))).alias("fingerprint" if name == "text" else f"{name}_fingerprint")
        for name in texts
    ]
    return rows.select("_row", *kept, *prints, *sizes).join(counts, "_row", "left").select(
        *kept, "fingerprint", *[f"{name}_fingerprint" for name in others], *[near(name).alias(f"near_{name}") for name in others]
    )
