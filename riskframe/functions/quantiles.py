"""Exact quantiles over long tables, computed from value counts.

Spark's ``percentile`` keeps every distinct value of a group in one buffer.
Here values are first counted per (group, value) with a map-side combine,
then ranked with the range-partitioned running total, and the values at the
wanted ranks are picked with a hash join against a lookup table that holds
one row per group, quantile and rank (bounded by groups x quantiles x 2).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ranking import running_totals
from riskframe.session import materialize

_ONE = "__one"


def _with_key(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ONE, F.lit(0)), [_ONE]


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows (``cnt``) per group and distinct non-null value, as a double; written once, as several steps read them."""
    values = df.select(*group_cols, F.col(value_col).cast("double").alias(value_col)).where(F.col(value_col).isNotNull())
    return materialize(values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt")))


def ranked_value_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """The value counts with ``cum``, the rows of the group up to and including the value."""
    return running_totals(counts, group_cols, [F.col(value_col)], {"cum": F.col("cnt")})


def values_at_ranks(ranked: DataFrame, lookup: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Attach to each lookup row (group, ..., r) the value whose rank span holds ``r``.

    ``lookup`` is small by construction (a few rows per group), so it is broadcast.
    """
    others = [c for c in lookup.columns if c not in group_cols]
    look = lookup.select(*[F.col(g).alias(f"__k_{g}") for g in group_cols], *others)
    vals = ranked.select(*group_cols, F.col(value_col).alias("__value"), "cnt", "cum")
    cond = [F.col(g).eqNullSafe(F.col(f"__k_{g}")) for g in group_cols]
    cond.append(F.col("cum") - F.col("cnt") < F.col("r"))
    cond.append(F.col("r") <= F.col("cum"))
    joined = vals.join(F.broadcast(look), cond, "inner")
    return joined.select(*group_cols, *others, "__value")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Linear-interpolated quantiles (h = (n-1)p) per group, one column per entry of ``probs``.

    Returns one row per group that has at least one non-null value, with the
    group columns, ``n`` and the quantile columns.  ``counts`` are the value
    counts of ``df``, if they are known.
    """
    counts, keys = _with_key(counts or value_counts(df, group_cols, value_col), group_cols)
    ranked = ranked_value_counts(counts, keys, value_col)
    sizes = ranked.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    spec = F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    h = (F.col("n") - 1) * F.col("t.p")
    targets = sizes.select(*keys, "n", F.explode(spec).alias("t")).select(
        *keys,
        "n",
        F.col("t.q").alias("q"),
        (F.floor(h) + 1).cast("long").alias("lo"),
        (h - F.floor(h)).alias("frac"),
    )
    lookup = targets.select(
        *keys,
        "q",
        "frac",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("which"), F.col("lo").alias("r")),
                F.struct(F.lit(1).alias("which"), F.least(F.col("lo") + 1, F.col("n")).alias("r")),
            )
        ).alias("x"),
    ).select(*keys, "q", "frac", "x.which", "x.r")
    hits = values_at_ranks(ranked, lookup, keys, value_col)
    picked = hits.groupBy(*keys, "q").agg(
        F.first(F.col("frac")).alias("frac"),
        F.max(F.when(F.col("which") == 0, F.col("__value"))).alias("x_lo"),
        F.max(F.when(F.col("which") == 1, F.col("__value"))).alias("x_hi"),
    ).withColumn("value", F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo")))
    wide = picked.groupBy(*keys).pivot("q", list(probs)).agg(F.first("value"))
    out = sizes.join(wide, keys, "left")
    if not group_cols:
        out = out.drop(_ONE)
    return out


def values_at_rank_exprs(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_exprs: Mapping[str, Column],
) -> DataFrame:
    """Values at ranks given as expressions of ``n`` (the group's non-null count).

    Returns one row per group and entry of ``rank_exprs`` with columns
    group..., ``name``, ``n``, ``r`` and ``value``.  Ranks outside 1..n give no row.
    """
    counts, keys = _with_key(value_counts(df, group_cols, value_col), group_cols)
    ranked = ranked_value_counts(counts, keys, value_col)
    sizes = ranked.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    spec = F.array(*[F.struct(F.lit(k).alias("name"), e.cast("long").alias("r")) for k, e in rank_exprs.items()])
    lookup = sizes.select(*keys, "n", F.explode(spec).alias("t")).select(*keys, "n", "t.name", "t.r")
    hits = values_at_ranks(ranked, lookup, keys, value_col).withColumnRenamed("__value", "value")
    if not group_cols:
        hits = hits.drop(_ONE)
    return hits
