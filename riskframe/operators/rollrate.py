"""Delinquency roll rates: how often a 30-day count rolls into a 60-day one, and 60 into 90.

Each application contributes pairs of adjacent days-past-due counts; the
pairs of a window (6 or 12 months) are pooled and tabulated.  Pairs are
built with one ``explode``, so all windows and segments share one scan and
one aggregation; the from-by-to grid is an equi-join of the seen levels
within each window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Adjacent (from, to) column pairs of each window.
WINDOW_PAIRS = {
    "6m": [("dpd30_6m", "dpd60_6m"), ("dpd60_6m", "dpd90_6m")],
    "12m": [("dpd30_12m", "dpd60_12m"), ("dpd60_12m", "dpd90_12m")],
}
SEGMENT_COLUMNS = ["age_band", "income_band", "profession"]


def transition_pairs(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """(window, from_count, to_count) rows, one per adjacent pair, pairs with a null skipped."""
    items = [
        F.struct(F.lit(w).alias("window"), F.col(a).cast("int").alias("from_count"), F.col(b).cast("int").alias("to_count"))
        for w, pairs in WINDOW_PAIRS.items()
        for a, b in pairs
    ]
    return (
        df.select(*extra, F.explode(F.array(*items)).alias("p"))
        .select(*extra, "p.window", "p.from_count", "p.to_count")
        .where(F.col("from_count").isNotNull() & F.col("to_count").isNotNull())
    )


def tabulate(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts over the full grid of seen from and to levels within ``keys``, with row shares."""
    keys = list(keys)
    counts = pairs.groupBy(*keys, "from_count", "to_count").agg(F.count(F.lit(1)).alias("n"))
    froms = counts.select(*keys, "from_count").distinct()
    tos = counts.select(*[F.col(k).alias(f"__t_{k}") for k in keys], "to_count").distinct()
    grid = froms.join(tos, [F.col(k).eqNullSafe(F.col(f"__t_{k}")) for k in keys], "inner").drop(
        *[f"__t_{k}" for k in keys]
    )
    seen = counts.select(*[F.col(k).alias(f"__c_{k}") for k in keys], F.col("from_count").alias("__cf"),
                         F.col("to_count").alias("__ct"), "n")
    cond = [F.col(k).eqNullSafe(F.col(f"__c_{k}")) for k in keys]
    cond += [F.col("from_count") == F.col("__cf"), F.col("to_count") == F.col("__ct")]
    full = grid.join(seen, cond, "left").select(
        *keys, "from_count", "to_count", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    row_total = F.sum("n").over(Window.partitionBy(*keys, "from_count"))
    return full.withColumn("share", F.col("n") / row_total).withColumn("n", F.col("n").cast("long"))


def roll_rate_matrix(df: DataFrame) -> DataFrame:
    """Pooled transition counts and row shares per window."""
    return tabulate(transition_pairs(df), ["window"]).select("window", "from_count", "to_count", "n", "share")


def roll_rate_wide(long: DataFrame, window: str, cell: str = "share") -> DataFrame:
    """One window's matrix in wide form: a row per from_count, a column per to_count; ``cell`` is share or n."""
    part = long.where(F.col("window") == window)
    return part.groupBy("from_count").pivot("to_count").agg(F.first(cell)).orderBy("from_count")


def segment_roll_rates(df: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """Roll rates within each segment of each segment column (null and blank are segments too)."""
    segments = list(segments or SEGMENT_COLUMNS)
    items = F.array(*[F.struct(F.lit(s).alias("segment_type"), F.col(s).cast("string").alias("segment")) for s in segments])
    seg = df.select(F.explode(items).alias("s"), *[c for pairs in WINDOW_PAIRS.values() for p in pairs for c in p]).select(
        "s.segment_type", "s.segment", *sorted({c for pairs in WINDOW_PAIRS.values() for p in pairs for c in p})
    )
    pairs = transition_pairs(seg, ["segment_type", "segment"])
    return tabulate(pairs, ["segment_type", "segment", "window"]).select(
        "segment_type", "segment", "window", "from_count", "to_count", "n", "share"
    )


def worst_level(d90, d60, d30):
    """3 for any 90-day event, else 2 for a 60-day one, else 1 for a 30-day one, else 0."""
    return F.when(d90 > 0, 3).when(d60 > 0, 2).when(d30 > 0, 1).otherwise(0)


def customer_roll_direction(bureau_first: DataFrame) -> DataFrame:
    """Worse, stable or better: worst level of the last six months against the six before."""
    cols = ["dpd90_6m", "dpd60_6m", "dpd30_6m", "dpd90_12m", "dpd60_12m", "dpd30_12m"]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    recent = worst_level(F.col("dpd90_6m"), F.col("dpd60_6m"), F.col("dpd30_6m"))

    def earlier(days: int):
        return F.greatest(F.col(f"dpd{days}_12m") - F.col(f"dpd{days}_6m"), F.lit(0))

    before = worst_level(earlier(90), earlier(60), earlier(30))
    direction = F.when(recent > before, "worse").when(recent < before, "better").otherwise("stable")
    return bureau_first.select(
        "application_id",
        F.when(~any_null, recent).cast("int").alias("recent_level"),
        F.when(~any_null, before).cast("int").alias("earlier_level"),
        F.when(~any_null, direction).alias("direction"),
    )
