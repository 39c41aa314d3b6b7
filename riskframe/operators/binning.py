"""Fine classing, weight of evidence and information value.

Each variable is fine-classed into at most ten bins at its distinct deciles
(a bin per level for text), every bin is weighed by its share of bads
against its share of goods, and the information value sums the evidence.

The work is one pass over the rows: the variables are stacked into a long
table and reduced to (variable, value) counts of goods and bads with a
map-side combine.  Everything after that runs on the value counts, whose
size is bounded by the number of distinct values, not by the number of
applications.  Decile cuts are picked with the range-partitioned running
total, so no variable is sorted inside a single task.  Only the cut points
(at most nine per variable) reach the driver, as a fitted table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.joins import bounded_broadcast
from riskframe.functions.quantiles import values_at_ranks
from riskframe.functions.ranking import global_rank, running_totals

#: The applicant and bureau variables that are tested, binned and encoded.
TEXT_VARIABLES = ["gender", "marital_status", "education", "profession", "residence_type"]
APPLICANT_NUMERIC = ["age", "dependents", "income", "months_residence", "months_company"]
BUREAU_VARIABLES = [
    "dpd90_6m", "dpd60_6m", "dpd30_6m", "dpd90_12m", "dpd60_12m", "dpd30_12m",
    "cc_util_12m", "trades_6m", "trades_12m", "pl_trades_6m", "pl_trades_12m",
    "inquiries_6m", "inquiries_12m", "home_loan", "outstanding_balance",
    "total_trades", "auto_loan",
]
#: Variable order of the model input table.
MODEL_VARIABLES = [
    "age", "gender", "marital_status", "dependents", "income", "education", "profession",
    "residence_type", "months_residence", "months_company", *BUREAU_VARIABLES,
]
NUMERIC_VARIABLES = [v for v in MODEL_VARIABLES if v not in TEXT_VARIABLES]
APPLICANT_VARIABLES = MODEL_VARIABLES[:10]

BINS = 10


def stack_variables(
    df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    missing: Mapping[str, Column] | None = None,
    label: str = "label",
) -> DataFrame:
    """Stack variables into (variable, num, txt, is_missing, label) rows.

    ``missing`` optionally marks extra values (sentinels, blanks) that are
    treated like nulls; a missing value has null ``num`` and ``txt``.
    """
    missing = dict(missing or {})
    items = []
    for v in numeric:
        miss = F.col(v).isNull() | F.coalesce(missing.get(v, F.lit(False)), F.lit(False))
        items.append(
            F.struct(
                F.lit(v).alias("variable"),
                F.when(~miss, F.col(v).cast("double")).alias("num"),
                F.lit(None).cast("string").alias("txt"),
                miss.alias("is_missing"),
            )
        )
    for v in text:
        miss = F.col(v).isNull() | F.coalesce(missing.get(v, F.lit(False)), F.lit(False))
        items.append(
            F.struct(
                F.lit(v).alias("variable"),
                F.lit(None).cast("double").alias("num"),
                F.when(~miss, F.col(v).cast("string")).alias("txt"),
                miss.alias("is_missing"),
            )
        )
    return df.select(F.col(label).alias("label"), F.explode(F.array(*items)).alias("kv")).select(
        "kv.variable", "kv.num", "kv.txt", "kv.is_missing", "label"
    )


def value_counts(stacked: DataFrame) -> DataFrame:
    """Rows, goods and bads per (variable, value); the map-side combine bounds the shuffle."""
    return stacked.groupBy("variable", "num", "txt", "is_missing").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("label") == 0).alias("goods"),
        F.count_if(F.col("label") == 1).alias("bads"),
    )


@dataclass
class FineBins:
    """Fitted fine classes: decile cuts of numeric variables and levels of text variables."""

    cuts: dict[str, list[float]] = field(default_factory=dict)
    numeric: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)

    def bin_index(self, variable_col: Column, num_col: Column) -> Column:
        """Index 0..k of the numeric bin: the number of cuts at or below the value."""
        expr = None
        for v in self.numeric:
            cuts = self.cuts.get(v, [])
            idx = F.lit(0)
            for c in cuts:
                idx = idx + (num_col >= F.lit(c)).cast("int")
            expr = F.when(variable_col == v, idx) if expr is None else expr.when(variable_col == v, idx)
        return expr if expr is not None else F.lit(0)

    def edges_frame(self, spark: SparkSession) -> DataFrame:
        """(variable, idx, lower, upper) of every numeric bin, from the fitted cuts."""
        rows = []
        for v in self.numeric:
            cuts = self.cuts.get(v, [])
            bounds = [None, *cuts, None]
            for i in range(len(cuts) + 1):
                rows.append((v, i, bounds[i], bounds[i + 1]))
        schema = T.StructType(
            [
                T.StructField("variable", T.StringType()),
                T.StructField("idx", T.IntegerType()),
                T.StructField("lower", T.DoubleType()),
                T.StructField("upper", T.DoubleType()),
            ]
        )
        return spark.createDataFrame(rows, schema)


def fit_cuts(counts: DataFrame, numeric: Sequence[str], bins: int = BINS) -> FineBins:
    """Decile cuts per numeric variable: the values at ranks ceil(j*n/bins), j = 1..bins-1.

    A variable with exactly two distinct values gets the single cut at the
    larger one, so each value keeps a bin of its own.
    """
    vals = counts.where(~F.col("is_missing") & F.col("num").isNotNull()).select("variable", "num", "cnt")
    ranked = running_totals(vals, ["variable"], [F.col("num")], {"cum": F.col("cnt")})
    sizes = vals.groupBy("variable").agg(
        F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("distinct_values"), F.max("num").alias("vmax")
    )
    spec = F.array(*[F.struct(F.lit(j).alias("j"), F.ceil(F.lit(j) * F.col("n") / bins).alias("r")) for j in range(1, bins)])
    lookup = sizes.select("variable", F.explode(spec).alias("t")).select("variable", "t.j", F.col("t.r").cast("long").alias("r"))
    picked = values_at_ranks(ranked, lookup, ["variable"], "num")
    cut_rows = picked.groupBy("variable").agg(F.array_sort(F.collect_set("__value")).alias("cuts"))
    fitted = cut_rows.join(sizes, "variable").collect()
    out = FineBins(numeric=list(numeric))
    for r in fitted:
        cuts = [float(c) for c in r["cuts"]]
        if r["distinct_values"] == 2:
            cuts = [float(r["vmax"])]
        out.cuts[r["variable"]] = cuts
    return out


def fine_bins(counts: DataFrame, fitted: FineBins) -> DataFrame:
    """Bin table with counts: one row per variable and bin_no, the missing bin last.

    Columns: variable, bin_no, lower, upper, min_value, max_value, level,
    is_null_bin, n, goods, bads.
    """
    spark = counts.sparkSession
    num = counts.where(~F.col("is_missing") & F.col("num").isNotNull()).withColumn(
        "idx", fitted.bin_index(F.col("variable"), F.col("num"))
    )
    num_bins = num.groupBy("variable", "idx").agg(
        F.sum("cnt").alias("n"),
        F.sum("goods").alias("goods"),
        F.sum("bads").alias("bads"),
        F.min("num").alias("min_value"),
        F.max("num").alias("max_value"),
    )
    edges = fitted.edges_frame(spark)
    num_bins = num_bins.join(F.broadcast(edges), ["variable", "idx"], "left").select(
        "variable",
        F.col("idx").cast("long").alias("ord"),
        F.lit(None).cast("string").alias("level"),
        "lower", "upper", "min_value", "max_value",
        F.lit(False).alias("is_null_bin"),
        "n", "goods", "bads",
    )
    txt = counts.where(~F.col("is_missing") & F.col("txt").isNotNull())
    txt_ranked = global_rank(txt, ["variable"], [F.col("txt")], "ord")
    txt_bins = txt_ranked.select(
        "variable",
        "ord",
        F.col("txt").alias("level"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        F.lit(None).cast("double").alias("min_value"),
        F.lit(None).cast("double").alias("max_value"),
        F.lit(False).alias("is_null_bin"),
        F.col("cnt").alias("n"), "goods", "bads",
    )
    miss = counts.where(F.col("is_missing")).groupBy("variable").agg(
        F.sum("cnt").alias("n"), F.sum("goods").alias("goods"), F.sum("bads").alias("bads")
    ).select(
        "variable",
        F.lit(1 << 62).cast("long").alias("ord"),
        F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        F.lit(None).cast("double").alias("min_value"),
        F.lit(None).cast("double").alias("max_value"),
        F.lit(True).alias("is_null_bin"),
        "n", "goods", "bads",
    )
    # Numeric variables have at most ten bins, so numbering them is a small
    # window; text levels are numbered by the distributed rank above.
    order = Window.partitionBy("variable").orderBy("ord")
    value_bins = num_bins.withColumn("bin_no", F.row_number().over(order)).unionByName(
        txt_bins.withColumn("bin_no", F.col("ord"))
    )
    last = value_bins.groupBy("variable").agg(F.max("bin_no").alias("__last"))
    miss_bins = miss.join(last, "variable", "left").withColumn(
        "bin_no", F.coalesce(F.col("__last"), F.lit(0)) + 1
    ).drop("__last")
    out = value_bins.unionByName(miss_bins).drop("ord")
    return out.select(
        "variable",
        F.col("bin_no").cast("int").alias("bin_no"),
        "lower", "upper", "min_value", "max_value", "level", "is_null_bin",
        F.col("n").cast("long").alias("n"),
        F.col("goods").cast("long").alias("goods"),
        F.col("bads").cast("long").alias("bads"),
    )


def woe_expr(goods: Column, bads: Column, total_goods: Column, total_bads: Column) -> tuple[Column, Column]:
    """WOE = ln(b/g) and IV part (b - g) * WOE; both 0 when the bin lacks goods or bads."""
    g = goods / total_goods
    b = bads / total_bads
    ok = (goods > 0) & (bads > 0)
    woe = F.when(ok, F.log(b / g)).otherwise(F.lit(0.0))
    iv = F.when(ok, (b - g) * F.log(b / g)).otherwise(F.lit(0.0))
    return woe, iv


def weigh_bins(bins: DataFrame, group_col: str = "bin_no") -> DataFrame:
    """Add share, woe, iv_part and cum_iv to a bin table with n, goods and bads.

    Totals come from the bins of each variable, which together hold every row.
    """
    per_var = Window.partitionBy("variable")
    total_n = F.sum("n").over(per_var)
    total_g = F.sum("goods").over(per_var)
    total_b = F.sum("bads").over(per_var)
    woe, iv = woe_expr(F.col("goods"), F.col("bads"), total_g, total_b)
    weighed = bins.withColumns({"share": F.col("n") / total_n, "woe": woe, "iv_part": iv})
    run = Window.partitionBy("variable").orderBy(group_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weighed.withColumn("cum_iv", F.sum("iv_part").over(run))


def information_value(woe_table: DataFrame) -> DataFrame:
    """Total IV per variable, ranked 1..k by IV descending, ties by name."""
    iv = woe_table.groupBy("variable").agg(F.sum("iv_part").alias("iv"))
    rank = F.row_number().over(Window.orderBy(F.col("iv").desc(), F.col("variable").asc()))
    return iv.withColumn("rank", rank.cast("int"))


def top_variables(woe_table: DataFrame, iv: DataFrame, first: int = 1, count: int = 6) -> DataFrame:
    """WOE rows of the variables ranked first .. first+count-1 by information value."""
    chosen = iv.where((F.col("rank") >= first) & (F.col("rank") < first + count)).select("variable", "rank")
    return woe_table.join(F.broadcast(chosen), "variable").select(
        "rank", "variable", "bin_no", "n", "goods", "bads", "woe", "cum_iv"
    )


# ---------------------------------------------------------------- coarse classing


def coarse_classing(counts: DataFrame, plan: DataFrame) -> DataFrame:
    """Pool value counts into the analyst's planned groups and weigh the groups.

    Plan rows with a level match text values exactly; rows with a bound match
    numbers with lower <= x < upper (a null bound is open); a row with neither
    holds the nulls.  A value matching no row, or rows of several groups, falls
    in the null group.  The plan is a small fixed table, so it is broadcast.
    """
    p = plan.select(
        F.col("variable").alias("p_variable"),
        F.col("group_no").alias("p_group"),
        F.col("lower").alias("p_lower"),
        F.col("upper").alias("p_upper"),
        F.col("level").alias("p_level"),
    )
    is_level = F.col("p_level").isNotNull()
    is_range = F.col("p_level").isNull() & (F.col("p_lower").isNotNull() | F.col("p_upper").isNotNull())
    is_null_row = F.col("p_level").isNull() & F.col("p_lower").isNull() & F.col("p_upper").isNull()
    value_null = F.col("num").isNull() & F.col("txt").isNull()
    in_range = (
        F.col("num").isNotNull()
        & (F.col("p_lower").isNull() | (F.col("num") >= F.col("p_lower")))
        & (F.col("p_upper").isNull() | (F.col("num") < F.col("p_upper")))
    )
    match = (F.col("variable") == F.col("p_variable")) & (
        (is_level & (F.col("txt") == F.col("p_level")))
        | (is_range & in_range)
        | (is_null_row & value_null)
    )
    planned = counts.join(bounded_broadcast(plan.select("variable").distinct()), "variable", "left_semi")
    keyed = planned.withColumn("__vid", F.monotonically_increasing_id())
    matched = keyed.join(bounded_broadcast(p), match, "left")
    per_value = matched.groupBy("__vid", "variable", "cnt", "goods", "bads").agg(
        F.countDistinct("p_group").alias("groups"), F.max("p_group").alias("g")
    )
    grouped = per_value.select(
        "variable", F.when(F.col("groups") == 1, F.col("g")).alias("group_no"), "cnt", "goods", "bads"
    ).groupBy("variable", "group_no").agg(
        F.sum("cnt").alias("n"), F.sum("goods").alias("goods"), F.sum("bads").alias("bads")
    )
    per_var = Window.partitionBy("variable")
    woe, iv = woe_expr(F.col("goods"), F.col("bads"), F.sum("goods").over(per_var), F.sum("bads").over(per_var))
    out = grouped.withColumns({"woe": woe, "iv_part": iv})
    out = out.withColumn("iv", F.sum("iv_part").over(per_var))
    return out.select(
        "variable",
        F.col("group_no").cast("int").alias("group_no"),
        F.col("n").cast("long").alias("n"),
        F.col("goods").cast("long").alias("goods"),
        F.col("bads").cast("long").alias("bads"),
        "woe", "iv_part", "iv",
    )


def planned_group(value: Column, plan: Sequence[Mapping], text: bool) -> Column:
    """The group that the plan rows of one variable give a value, matched row by row as in ``coarse_classing``.

    ``plan`` holds group_no, lower, upper and level of the analyst's rows for
    this variable.  Null stands for a value of no group or of several.
    """
    kinds = {"group_no": "int", "lower": "double", "upper": "double", "level": "string"}
    rows = [F.struct(*[F.lit(r[c]).cast(kind).alias(c) for c, kind in kinds.items()]) for r in plan]
    if not rows:
        return F.lit(None).cast("int")

    def fits(row: Column) -> Column:
        unbounded = row.lower.isNull() & row.upper.isNull()
        if text:
            known = row.level == value
        else:
            x = value.cast("double")
            inside = (row.lower.isNull() | (x >= row.lower)) & (row.upper.isNull() | (x < row.upper))
            known = row.level.isNull() & ~unbounded & inside
        return F.when(value.isNull(), row.level.isNull() & unbounded).otherwise(F.coalesce(known, F.lit(False)))

    groups = F.array_distinct(F.transform(F.filter(F.array(*rows), fits), lambda row: row.group_no))
    return F.when(F.size(groups) == 1, F.try_element_at(groups, F.lit(1)))


# ---------------------------------------------------------------- placing values of another population


def place_values(counts: DataFrame, table: DataFrame) -> DataFrame:
    """Value counts with the ``bin_no`` of a bin table that was fitted on other rows; null for a value without a bin.

    Numbers beyond the fitted range belong to the outer bins, text joins its
    exact level, and missing values the missing bin, if there is one.
    """
    by_bin = Window.partitionBy("variable").orderBy("bin_no")
    ranges = (
        table.where(~F.col("is_null_bin") & F.col("level").isNull())
        .withColumns({"first": F.lag("bin_no").over(by_bin).isNull(), "last": F.lead("bin_no").over(by_bin).isNull()})
        .select("variable", "bin_no", F.when(~F.col("first"), F.col("lower")).alias("from"), F.when(~F.col("last"), F.col("upper")).alias("to"))
    )
    inside = (F.col("from").isNull() | (F.col("num") >= F.col("from"))) & (F.col("to").isNull() | (F.col("num") < F.col("to")))
    numbers = counts.where("num is not null").alias("c").join(
        F.broadcast(ranges).alias("r"), (F.col("c.variable") == F.col("r.variable")) & inside, "left"
    )
    levels = table.where(F.col("level").isNotNull()).select("variable", F.col("level").alias("txt"), "bin_no")
    missing = table.where("is_null_bin").select("variable", "bin_no")
    return (
        numbers.select("c.*", "bin_no")
        .unionByName(counts.where("txt is not null").join(levels, ["variable", "txt"], "left").select(*counts.columns, "bin_no"))
        .unionByName(counts.where("is_missing").join(missing, "variable", "left").select(*counts.columns, "bin_no"))
    )


# ---------------------------------------------------------------- encoding


@dataclass
class WoeEncoder:
    """A fitted WOE table, applied to application rows.

    The bins of numeric variables, at most ten each, and the missing bins are
    turned into expressions.  Text levels may be many, as every misspelling is
    one, so they stay in a table that is joined to the rows.
    """

    bins: list[dict]
    levels: DataFrame
    numeric: list[str]
    text: list[str]

    @classmethod
    def from_table(cls, woe_table: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> WoeEncoder:
        known = woe_table.where(F.col("level").isNotNull()).select("variable", "level", "woe")
        ranges = woe_table.where(F.col("level").isNull()).select("variable", "bin_no", "upper", "is_null_bin", "woe")
        return cls([r.asDict() for r in ranges.collect()], known, list(numeric), list(text))

    def _ranges(self, variable: str) -> tuple[float, list[dict]]:
        """WOE of missing values (0 if none were fitted) and the numeric bins in order."""
        rows = sorted((r for r in self.bins if r["variable"] == variable), key=lambda r: r["bin_no"])
        missing = next((float(r["woe"]) for r in rows if r["is_null_bin"]), 0.0)
        return missing, [r for r in rows if not r["is_null_bin"]]

    def _numeric(self, variable: str) -> Column:
        missing, rows = self._ranges(variable)
        x = F.col(variable)
        expr = F.when(x.isNull(), F.lit(missing))
        for r in rows[:-1]:
            expr = expr.when(x.cast("double") < F.lit(float(r["upper"])), F.lit(float(r["woe"])))
        return expr.otherwise(F.lit(float(rows[-1]["woe"]) if rows else 0.0))

    def transform(self, df: DataFrame, keep: Sequence[str], variables: Sequence[str] | None = None) -> DataFrame:
        """The ``keep`` columns and woe_ columns of the variables (by default all that ``df`` has), in their order.

        Text levels that were not fitted get 0.
        """
        wanted = [v for v in variables or self.numeric + self.text if v in df.columns]
        out = {v: self._numeric(v) for v in wanted if v in self.numeric}
        rows = df.select(*dict.fromkeys([*keep, *wanted]))
        text = [v for v in wanted if v in self.text]
        levels = bounded_broadcast(self.levels) if text else self.levels
        for v in text:
            own = levels.where(F.col("variable") == v).select(F.col("level").alias(f"__level_{v}"), F.col("woe").alias(f"__woe_{v}"))
            rows = rows.join(own, F.col(v) == F.col(f"__level_{v}"), "left")
            out[v] = F.when(F.col(v).isNull(), F.lit(self._ranges(v)[0])).otherwise(F.coalesce(f"__woe_{v}", F.lit(0.0)))
        return rows.select(*keep, *[out[v].alias(f"woe_{v}") for v in wanted])
