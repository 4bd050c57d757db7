"""Aggregating operators.

All of them aggregate in a single pass and let Spark split the work into a
map-side partial aggregate and a final merge, so a hot key (one origin with a
large share of the rows) is pre-combined inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unmatched_rows(dim: DataFrame, dim_key: str, facts: DataFrame, fact_key: str) -> DataFrame:
    """Rows of ``dim`` whose ``dim_key`` equals no non-NULL ``fact_key`` of ``facts``.

    Written as an anti-join against the distinct fact keys: the keys are
    pre-aggregated map-side, and a NULL dimension key is kept because it
    matches nothing (unlike ``NOT IN``, whose NULL rule drops everything).
    """
    keys = facts.select(F.col(fact_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return dim.join(keys, dim[dim_key] == keys["__key"], "left_anti")


def pooled_role_mean(df: DataFrame, roles: Sequence[tuple[str, str]], key_name: str,
                     value_name: str) -> DataFrame:
    """Mean of values an entity gets in several roles, pooled over all roles.

    ``roles`` pairs a key column with a value column; each input row gives one
    observation per pair.  Rows are unpivoted with ``inline`` so the table is
    scanned once.  Observations with a NULL key are dropped; a key whose
    values are all NULL keeps a NULL mean.
    """
    obs = F.inline(
        F.array(*[F.struct(F.col(k).alias("k"), F.col(v).cast("double").alias("v")) for k, v in roles])
    )
    return (
        df.select(obs)
        .where(F.col("k").isNotNull())
        .groupBy(F.col("k").alias(key_name))
        .agg(F.avg("v").alias(value_name))
    )


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                      by: Sequence[str] = (), count_name: str | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` (optionally per group).

    Spark's ``percentile`` keeps a value -> frequency map per group, merged
    across tasks, so memory grows with distinct values, not rows: delays and
    distances are integer minutes and miles, a few thousand distinct values.
    """
    pct = F.percentile(F.col(value), list(probs))
    aggs: list[Column] = [pct.alias("__p")]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    out = [F.col(b) for b in by]
    if count_name:
        out.append(F.col(count_name))
    out += [F.col("__p")[i].alias(n) for i, n in enumerate(names)]
    return grouped.select(*out)


def group_mean_line(df: DataFrame, x: str, y: str, by: Sequence[str] = (), min_x: float | None = 0,
                    missing: str = "zero") -> DataFrame:
    """Least-squares line through the group means of ``y`` at each distinct ``x``.

    One point per distinct non-NULL ``x`` (at least ``min_x``), with the mean of
    the non-NULL ``y`` values at that ``x``; points are unweighted.  With
    ``missing="zero"`` a point whose mean is NULL still counts in N, sum x and
    sum x^2 and adds nothing to sum y and sum xy; with ``missing="drop"`` such
    points are left out.  Returns ``intercept`` and ``slope`` (per group when
    ``by`` is given); both are NULL when no point has a mean, or when the
    denominator is 0 (fewer than two distinct x).

    Two aggregations: the first groups by ``x`` (bounded by the number of
    distinct delays), the second reduces the points to five sums.
    """
    if missing not in ("zero", "drop"):
        raise ValueError("missing must be 'zero' or 'drop'")
    # Rows outside the filter keep their group alive as a point with a NULL x
    # that the sums skip, so every group present gets a row without a join.
    keep = F.col(x).isNotNull()
    if min_x is not None:
        keep = keep & (F.col(x) >= min_x)
    rows = df if by else df.where(keep)
    points = rows.groupBy(*by, F.when(keep, F.col(x)).alias("__x")).agg(
        F.avg(F.when(keep, F.col(y))).alias("__y")
    )
    point = F.col("__x").isNotNull()
    if missing == "drop":
        point = point & F.col("__y").isNotNull()
    px = F.when(point, F.col("__x").cast("double"))
    py = F.when(point, F.col("__y"))
    sums = [
        F.count(px).cast("double").alias("n"),
        F.sum(px).alias("sx"),
        F.sum(px * px).alias("sxx"),
        F.coalesce(F.sum(py), F.lit(0.0)).alias("sy"),
        F.coalesce(F.sum(px * py), F.lit(0.0)).alias("sxy"),
        F.count(py).alias("ny"),
    ]
    agg = points.groupBy(*by).agg(*sums) if by else points.agg(*sums)
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    ok = (F.col("ny") > 0) & (den != 0)
    slope = F.when(ok, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    intercept = F.when(ok, (F.col("sy") - slope * F.col("sx")) / F.col("n"))
    return agg.select(*by, intercept.alias("intercept"), slope.alias("slope"))
