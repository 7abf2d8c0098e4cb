"""Mix sources to target amounts of words by entropy balancing.

Every source has a target number of words.  Among all ways to repeat or skip
its documents that meet the target, with at most ``copies`` of each, the mix
takes the one that strays least from treating all alike (greatest entropy).
Its rates are ``copies * sigmoid(tilt * size)``; the tilt solves a convex dual
problem in one unknown per source, by Newton steps whose sums run over all
documents at once.  Rates depend on source and size only, so the sums are taken
over counts of documents by size.  Systematic rounding turns rates into whole
copies, and a few last copies are moved to come closest to the target.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemesh.session import work_root

#: Words stand between runs of the six ASCII blanks.
BLANKS = r"[\\x20\\x09-\\x0D]+"
#: Standard weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Relative distance from the target at which Newton's steps end.
TOLERANCE = 1e-6
#: Cells into which documents of one source and size are dealt for counting.
CELLS = 64
_UNIT = 1 << 20  # rates are rounded to this fraction before they are summed up


def word_count(column: str) -> str:
    """SQL for the number of words in a text; null has none."""
    return f"cast(coalesce(size(array_remove(split({column}, '{BLANKS}'), '')), 0) as bigint)"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, copies: int) -> DataFrame:
    """Target words of each source: source, source_size, target.

    ``sizes``: source, source_size.  Sources in code-point order, null last, take
    the weights in turn and share ``share`` times all words by weight.  A target
    stops at ``copies`` times its source; the excess is shared again by weight
    until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(copies))
    # Filled in order of room by weight: a source is full if the water level passes its room.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    rows = rows.withColumn("level", level).withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
    last = F.min(F.when(F.col("open"), F.col("level"))).over(all_rows)
    first = F.min_by("level", F.when(F.col("open"), F.col("most") / F.col("weight"))).over(all_rows)
    water = F.when(last.isNotNull(), first)
    return rows.select(
        "source", "source_size", F.least("most", F.coalesce(water * F.col("weight"), "most")).alias("target")
    )


def balanced_rates(classes: DataFrame, targets: DataFrame, copies: int) -> DataFrame:
    """Rate of every class of documents: source, size, n, rate.

    ``classes``: source, size, n (documents); ``targets``: source, source_size,
    target.  Newton's method on the dual, kept inside a shrinking bracket.
    """
    same = F.col("c.source").eqNullSafe(F.col("t.source"))
    unit = classes.where("size > 0").groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale")
    )
    tilts = (
        targets.alias("t")
        .join(unit.alias("c"), same)
        .select("t.source", "target", "scale", F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
                (F.col("target") / (F.col("source_size") * float(copies))).alias("part"))
        .withColumn("full", F.col("part") >= 1 - 1e-9)
        .withColumn("tilt", F.when(F.col("full") | (F.col("part") <= 0), 0.0).otherwise(F.ln(F.col("part") / (1 - F.col("part")))))
        .select("source", "target", "scale", "full", "tilt", "low", "high")
        .checkpoint()
    )
    sigmoid = F.expr("1 / (1 + exp(-tilt * size / scale))")
    while True:
        sums = (
            classes.alias("c").join(tilts.alias("t"), same)
            .select("t.*", F.col("c.size").alias("size"), F.col("c.n").alias("n"))
            .withColumn("s", sigmoid)
            .groupBy("source", "target", "scale", "full", "tilt", "low", "high")
            .agg(
                (F.sum(F.expr("n * size * s")) * copies - F.col("target")).alias("over"),
                (F.sum(F.expr("n * size * s * (1 - s) * size / scale")) * copies).alias("slope"),
            )
            .withColumn("settled", F.col("full") | (F.abs("over") <= F.col("target") * TOLERANCE))
            .withColumn("low", F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("step", F.expr("tilt - over / nullif(slope, 0)"))
            .withColumn("inside", F.expr("step > coalesce(low, -1e300) and step < coalesce(high, 1e300) and abs(step - tilt) < 4 + 2 * abs(tilt)"))
            .withColumn(
                "next",
                F.expr(
                    "case when settled then tilt when inside then step when low is null then high - 4 - abs(high)"
                    " when high is null then low + 4 + abs(low) else (low + high) / 2 end"
                ),
            )
            .withColumn("settled", F.expr("settled or next = tilt"))
            .checkpoint()
        )
        tilts = sums.select("source", "target", "scale", "full", F.col("next").alias("tilt"), "low", "high")
        if sums.where("not settled").isEmpty():
            break
    joined = classes.alias("c").join(tilts.alias("t"), same, "left").select("c.source", "c.size", "c.n", "full", "tilt", "scale")
    rate = F.when(F.col("full"), F.lit(float(copies))).otherwise(sigmoid * copies)
    return joined.select("source", "size", "n", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def whole_copies(rates: DataFrame, targets: DataFrame, copies: int, moves: int = 4) -> DataFrame:
    """Copies taken of every class: source, size, n, taken (documents, repeats counted).

    Rates summed up in order of size are rounded, so the words of a source miss
    its target by less than its longest document.  Each further move adds or drops
    the one document that brings a source closest to its target.
    """
    order = Window.partitionBy("source").orderBy("size")
    summed = F.sum(F.expr(f"cast(round(rate * {_UNIT}) as bigint) * n"))
    up_to = F.floor(summed.over(order.rowsBetween(Window.unboundedPreceding, 0)) / _UNIT + 0.5)
    taken = rates.withColumn("up_to", up_to).select(
        "source", "size", "n", (F.col("up_to") - F.coalesce(F.lag("up_to").over(order), F.lit(0))).cast("bigint").alias("taken")
    ).checkpoint()
    same = F.col("c.source").eqNullSafe(F.col("m.source"))
    for _ in range(moves):
        left = taken.groupBy("source").agg(F.sum(F.expr("size * taken")).alias("words")).alias("c").join(
            targets.alias("m"), same).select("c.source", (F.col("target") - F.col("words")).alias("left"))
        able = taken.alias("c").join(left.alias("m"), same).select("c.*", "left").where(
            f"size > 0 and abs(abs(left) - size) < abs(left) and if(left > 0, taken < n * {copies}, taken > 0)"
        )
        move = able.groupBy("source").agg(
            F.min_by(F.struct("size", F.signum("left").cast("bigint").alias("by")), F.struct(F.expr("abs(abs(left) - size)"), "size")).alias("move")
        )
        taken = taken.alias("c").join(move.alias("m"), same & (F.col("c.size") == F.col("m.move.size")), "left").select(
            "c.source", "c.size", "c.n", (F.col("c.taken") + F.coalesce("m.move.by", F.lit(0))).alias("taken")
        ).checkpoint()
    return taken


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, copies: int = 2
) -> DataFrame:
    """The documents with size, source_size, target and copies.

    ``size`` is the number of words (null text: 0), ``source_size`` and ``target``
    are the source's words before and after, ``copies`` says how often the mix
    takes the document (0 to ``copies``).  Null sources form one source, last in
    order.  Existing columns of those names are replaced.  Which of several
    documents of one source and size get a further copy depends on a hash of
    doc_id and text, so reruns agree.
    """
    work_root(docs.sparkSession)
    mark = F.xxhash64("doc_id", "text")
    docs = docs.withColumn("size", F.expr(word_count("text"))).withColumn("_mark", mark).withColumn(
        "_cell", F.pmod("_mark", F.lit(CELLS)))
    cells = docs.groupBy("source", "size", "_cell").agg(F.count("*").alias("n")).checkpoint()
    classes = cells.groupBy("source", "size").agg(F.sum("n").alias("n")).checkpoint()
    sizes = classes.groupBy("source").agg(F.sum(F.expr("size * n")).alias("source_size"))
    targets = source_targets(sizes, weights, share, copies).checkpoint()
    taken = whole_copies(balanced_rates(classes, targets, copies), targets, copies)
    named = taken.alias("c").join(targets.alias("m"), F.col("c.source").eqNullSafe(F.col("m.source"))).select(
        "c.*", "source_size", "target")
    within = Window.partitionBy("source", "size").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("_before", F.coalesce(F.sum("n").over(within), F.lit(0))).drop("n").alias("c").join(
        named.alias("m"), F.col("c.source").eqNullSafe(F.col("m.source")) & (F.col("c.size") == F.col("m.size"))
    ).select(
        F.col("c.source").alias("_source"), F.col("c.size").alias("_size"), F.col("_cell").alias("_in"), "_before",
        F.expr("taken div n").alias("_each"), F.expr("taken % n").alias("_more"), "source_size", "target",
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "_cell").orderBy("_mark", "doc_id"))
    return (
        docs.drop("source_size", "target", "copies")
        .withColumn("_rank", rank)
        .join(placed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_cell") == F.col("_in")))
        .withColumn("copies", (F.col("_each") + (F.col("_before") + F.col("_rank") <= F.col("_more")).cast("int")).cast("int"))
        .drop("_mark", "_cell", "_rank", "_source", "_size", "_in", "_before", "_each", "_more")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document: doc_id, size, source_size, target, taken."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return mix_sources(docs.select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", F.expr("size * copies").alias("taken")
    )
