"""Exact medians per group without gathering a group's values in one task.

``percentile`` (and ``median``) merge every distinct value of a group in
the task that finishes the group, so a group holding a large share of a
table has to fit in that one task.  Here the median is found in two
passes whose work stays spread over the cluster:

1. a mergeable quantile summary per group (``percentile_approx``, combined
   map-side like any partial aggregate) gives the group's count and a
   narrow value band that holds the median;
2. every row is tagged below, inside or above its group's band, and rows
   are counted per (group, tag, value inside the band) with a combining
   aggregation, so rows outside the band collapse to one count per group
   and task.  A running sum over that short list gives every band value
   its rank range, and the middle ranks pick the median.

The band holds about ``2 * margin`` of a group's rows, so the only
per-group sort is over a thin slice.  Should a summary ever miss its error
bound (the middle ranks fall outside the band), those groups alone are
answered with ``percentile`` over their own rows, so the result is exact
in every case.  Both per-group tables are small (one row per group); each
is written once to the shared work folder, which cuts the lineage and lets
the next pass and the final join read it without recomputing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemesh.session import new_folder

_N, _BOUNDS, _LO, _HI, _V = "_q_n", "_q_bounds", "_q_lo", "_q_hi", "_q_v"
_PART, _BV, _C, _END, _START = "_q_part", "_q_bv", "_q_c", "_q_end", "_q_start"
_A, _Z, _OK, _MED = "_q_a", "_q_z", "_q_ok", "_q_med"


def _key_aliases(keys: list[str]) -> list[str]:
    return [f"_q_k{i}" for i in range(len(keys))]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; ``right`` keeps aliased key columns."""
    aliases = _key_aliases(keys)
    cond = [left[k].eqNullSafe(right[a]) for k, a in zip(keys, aliases)]
    joined = left.join(right, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*aliases)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a small per-group table once to the shared work folder; read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _aliased_keys(df: DataFrame, keys: list[str], *rest: str) -> DataFrame:
    return df.select(*[F.col(k).alias(a) for k, a in zip(keys, _key_aliases(keys))], *rest)


def group_medians(
    df: DataFrame,
    keys: list[str],
    value: str,
    *,
    median_alias: str = "median",
    count_alias: str | None = None,
    aggs: tuple[Column, ...] = (),
    accuracy: int = 10_000,
    margin: float | None = None,
) -> DataFrame:
    """One row per group of ``keys``: the continuous median of ``value``.

    The median averages the two middle values of an even count, as
    ``percentile(value, 0.5)`` does; null values are left out, and a group
    whose values are all null gets a null median.  Null keys form groups of
    their own.  ``count_alias`` adds the count of non-null values; ``aggs``
    are further aggregate columns computed in the first pass.  ``margin``
    is the share of rank on each side of the middle that the band covers
    (default ``4 / accuracy``, four times the summary's error bound).
    """
    if margin is None:
        margin = 4.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
    x = F.col(value).cast("double")

    sketch = _written(
        df.groupBy(*keys).agg(
            F.count(x).alias(_N),
            F.percentile_approx(x, [lo_p, hi_p], accuracy).alias(_BOUNDS),
            *aggs,
        ),
        "median_sketch",
    )
    rows = df.select(*keys, x.alias(_V)).where(F.col(_V).isNotNull())
    found = _band_medians(rows, sketch, keys)
    out = _null_safe_join(sketch, _aliased_keys(found, keys, _MED), keys, "left")
    extra = [c for c in sketch.columns if c not in keys and c not in (_N, _BOUNDS)]
    cols = [*keys]
    if count_alias:
        cols.append(F.col(_N).alias(count_alias))
    cols.append(F.col(_MED).alias(median_alias))
    return out.select(*cols, *extra)


def _band_medians(rows: DataFrame, sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Median per group from the value bands of ``sketch`` (one row per group)."""
    bounds = _aliased_keys(
        sketch.where(F.col(_N) > 0),
        keys,
        _N,
        F.col(_BOUNDS)[0].alias(_LO),
        F.col(_BOUNDS)[1].alias(_HI),
    )
    # The bounds table has one row per group; adaptive execution broadcasts
    # it when its measured size allows and splits skewed partitions if not.
    tagged = _null_safe_join(rows, bounds, keys)
    part = F.when(F.col(_V) < F.col(_LO), 0).when(F.col(_V) > F.col(_HI), 2).otherwise(1)
    counted = tagged.groupBy(
        *keys, _N, part.alias(_PART), F.when(part == 1, F.col(_V)).alias(_BV)
    ).agg(F.count(F.lit(1)).alias(_C))

    upto = Window.partitionBy(*keys).orderBy(_PART, _BV).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn(_END, F.sum(_C).over(upto)).withColumn(_START, F.col(_END) - F.col(_C) + 1)
    # 1-based ranks of the two middle values (equal when the count is odd).
    k1 = F.floor((F.col(_N) - 1) / 2) + 1
    k2 = F.floor(F.col(_N) / 2) + 1
    has1 = (F.col(_START) <= k1) & (k1 <= F.col(_END))
    has2 = (F.col(_START) <= k2) & (k2 <= F.col(_END))
    inside = F.col(_PART) == 1
    picked = _written(
        ranked.where(has1 | has2)
        .groupBy(*keys)
        .agg(
            F.max(F.when(has1 & inside, F.col(_BV))).alias(_A),
            F.max(F.when(has2 & inside, F.col(_BV))).alias(_Z),
            F.min(inside).alias(_OK),
            F.first(_N).alias(_N),
        ),
        "median_picked",
    )
    odd = F.col(_N) % 2 == 1
    found = picked.where(F.col(_OK)).select(
        *keys, F.when(odd, F.col(_A)).otherwise(F.col(_A) * 0.5 + F.col(_Z) * 0.5).alias(_MED)
    )
    missed = picked.where(~F.col(_OK))
    if not missed.isEmpty():
        redo = (
            _null_safe_join(rows, _aliased_keys(missed, keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(F.percentile(F.col(_V), 0.5).alias(_MED))
        )
        found = found.unionByName(redo)
    return found

