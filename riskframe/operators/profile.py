"""Exploratory profiles of the clean applications: the tables behind the charts.

Every profile stacks the wanted columns into (variable, value) rows with
one ``explode`` and reduces them with a single grouped aggregation, so the
scan is shared by all variables and the shuffle carries only the reduced
counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.quantiles import exact_quantiles, value_counts

#: Default (variable, width) pairs of the exploratory histograms.
HISTOGRAM_WIDTHS = {
    "age": 5, "income": 5, "cc_util_12m": 10, "balance_lakh": 5,
    "months_residence": 12, "months_company": 12, "trades_6m": 1, "trades_12m": 1,
}
QUANTILE_VARIABLES = [
    "age", "income", "dependents", "months_residence", "months_company", "cc_util_12m",
    "cc_util_capped", "outstanding_balance", "balance_lakh", "trades_6m", "trades_12m",
    "inquiries_12m", "total_trades",
]
BOXPLOT_VARIABLES = ["age", "income", "cc_util_12m", "outstanding_balance", "months_residence", "months_company"]
TARGET_RATE_VARIABLES = [
    "gender", "marital_status", "education", "profession", "residence_type", "dependents",
    "age_band", "income_band", "months_residence_band", "months_company_band", "home_loan",
    "auto_loan", "dpd30_6m", "dpd60_6m", "dpd90_6m", "dpd30_12m", "dpd60_12m", "dpd90_12m",
]
DPD_COLUMNS = ["dpd30_6m", "dpd60_6m", "dpd90_6m", "dpd30_12m", "dpd60_12m", "dpd90_12m"]


def stack_as_text(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(variable, level) rows with each value as text: integers in plain decimal, strings untouched."""
    items = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in columns])
    return df.select(*extra, F.explode(items).alias("kv")).select(*extra, "kv.variable", "kv.level")


def stack_numeric(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*extra, F.explode(items).alias("kv")).select(*extra, "kv.variable", "kv.value")


def frequency_columns(df: DataFrame) -> list[str]:
    """Every column except the id, the label, double columns and the balance."""
    skip = {"application_id", "label", "outstanding_balance"}
    return [f.name for f in df.schema.fields if f.name not in skip and not isinstance(f.dataType, T.DoubleType)]


def frequency_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per level of each variable, with the level's share of all rows."""
    columns = list(columns or frequency_columns(df))
    counts = stack_as_text(df, columns).groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("variable"))
    return counts.withColumn("share", F.col("n") / total)


def histogram(df: DataFrame, widths: Mapping[str, float] | None = None) -> DataFrame:
    """Counts per right-closed fixed-width bin centred on multiples of the width, by label."""
    widths = dict(widths or HISTOGRAM_WIDTHS)
    items = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.col(v).cast("double").alias("value"),
                F.lit(float(w)).alias("width"),
            )
            for v, w in widths.items()
        ]
    )
    stacked = df.select("label", F.explode(items).alias("kv")).select("label", "kv.*").where(F.col("value").isNotNull())
    binned = stacked.withColumn(
        "bin_center", (F.ceil(F.col("value") / F.col("width") - 0.5) * F.col("width")).cast("double")
    )
    return binned.groupBy("variable", "bin_center", "label").agg(F.count(F.lit(1)).alias("n"))


def _variables_frame(df: DataFrame, names: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("variable", T.StringType(), False)])
    return df.sparkSession.createDataFrame([(n,) for n in names], schema)


def quantiles(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact linear-interpolated quantiles and IQR per column; all null for an empty column."""
    columns = list(columns or QUANTILE_VARIABLES)
    probs = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    q = exact_quantiles(stack_numeric(df, columns), ["variable"], "value", probs)
    out = _variables_frame(df, columns).join(q, "variable", "left")
    return out.select(
        "variable",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *list(probs),
        (F.col("p75") - F.col("p25")).alias("iqr"),
    )


def boxplot_stats(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column, over all rows and per label."""
    columns = list(columns or BOXPLOT_VARIABLES)
    stacked = stack_numeric(df, columns, ["label"])
    # Every row feeds its label's group and the all-rows group (grp -1).
    both = stacked.select(
        "variable", "value", F.explode(F.array(F.lit(-1), F.col("label"))).alias("grp")
    ).where(F.col("grp").isNotNull())
    out = box_stats(both, ["variable", "grp"], k)
    return out.select("variable", F.when(F.col("grp") >= 0, F.col("grp")).cast("int").alias("label"), *BOX_COLUMNS)


BOX_COLUMNS = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]


def box_stats(rows: DataFrame, keys: Sequence[str], k: float = 1.5) -> DataFrame:
    """Box statistics of the column ``value`` per key, with whiskers at the last values within k box lengths."""
    counts = value_counts(rows, keys, "value")
    q = exact_quantiles(rows, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, counts)
    fences = q.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    # One fence row per key: a small, bounded broadcast.
    tagged = counts.join(F.broadcast(fences.select(*keys, "lo", "hi")), list(keys))
    whiskers = tagged.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi"), F.col("value"))).alias("upper_whisker"),
        F.sum(F.when((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), F.col("cnt")).otherwise(0)).alias("outliers"),
    )
    return fences.join(whiskers, list(keys)).select(*keys, *[F.col(c).cast("long" if c in ("n", "outliers") else "double").alias(c) for c in BOX_COLUMNS])


def target_rate_by_level(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Goods, bads and bad rate within each level of each variable."""
    columns = list(columns or TARGET_RATE_VARIABLES)
    counts = stack_as_text(df, columns, ["label"]).groupBy("variable", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 0).alias("goods"),
        F.count_if(F.col("label") == 1).alias("bads"),
    )
    return counts.select(
        "variable", "level", "n", "goods", "bads",
        (F.col("bads") / F.col("n")).alias("bad_rate"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("variable"))).alias("share"),
    )


def grouped_mean(df: DataFrame, dpd_columns: Sequence[str] | None = None) -> DataFrame:
    """Mean balance and income by delinquency count and label, for each delinquency column."""
    dpd_columns = list(dpd_columns or DPD_COLUMNS)
    items = F.array(*[F.struct(F.lit(c).alias("dpd_column"), F.col(c).cast("int").alias("dpd_count")) for c in dpd_columns])
    stacked = df.select("label", "outstanding_balance", "income", F.explode(items).alias("kv")).select(
        "kv.dpd_column", "kv.dpd_count", "label", "outstanding_balance", "income"
    )
    return stacked.groupBy("dpd_column", "dpd_count", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("outstanding_balance").alias("mean_balance"),
        F.avg("income").alias("mean_income"),
    )


def crosstab(df: DataFrame, a: str = "education", b: str = "residence_type") -> DataFrame:
    """Two-way counts over every pair of seen levels, zero cells included.

    The result itself holds every pair of levels, so the two level tables,
    never the rows, are paired; the counts come from one aggregation.
    """
    kept = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).cast("string").alias("a_level"), F.col(b).cast("string").alias("b_level")
    )
    counts = kept.groupBy("a_level", "b_level").agg(F.count(F.lit(1)).alias("n"))
    grid = kept.select("a_level").distinct().join(kept.select("b_level").distinct())
    return grid.join(counts, ["a_level", "b_level"], "left").select(
        "a_level", "b_level", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlations of every ordered pair, over rows with no null in the set, in one pass."""
    columns = list(columns or DPD_COLUMNS)
    kept = df.dropna(subset=columns).select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, x in enumerate(columns):
        aggs.append(F.var_pop(x).alias(f"var__{i}"))
        for j in range(i + 1, len(columns)):
            aggs.append(F.covar_pop(x, columns[j]).alias(f"cov__{i}__{j}"))
    wide = kept.agg(*aggs)
    cells = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if i == j:
                r: Column = F.when(F.col(f"var__{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.try_divide(F.col(f"cov__{lo}__{hi}"), F.sqrt(F.col(f"var__{i}")) * F.sqrt(F.col(f"var__{j}")))
            cells.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), r.cast("double").alias("r")))
    return wide.select(F.col("__n").cast("long").alias("n"), F.explode(F.array(*cells)).alias("c")).select(
        "c.col_a", "c.col_b", "n", "c.r"
    )
