"""Cleaning rules that turn merged applications into the modelling table.

Rules run in a fixed order: invalid sentinels and blanks are dropped first,
missing card utilisation is filled, the utilisation outlier caps are fitted
on the rows present at that point, and only then are rows with missing
trade counts or loan flags dropped.  The caps are a fitted parameter: they
are learned with one aggregation and applied as literals, so the clean
table is a single narrow projection over the merged one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.quantiles import exact_quantiles
from riskframe.session import materialize

#: Sentinel values the application form uses for an invalid age or income.
INVALID_AGE = (0, -3)
INVALID_INCOME = (-0.5, 0.0)
#: Text columns where an exactly empty value marks a blank form field.
BLANK_CHECKED = ["gender", "marital_status", "education", "profession", "residence_type"]

def rules() -> list[tuple[str, Column]]:
    """Quarantine rules in the order they are tried; a row gets the first it fails."""
    return [
        ("bad_age", F.col("age").isin(*INVALID_AGE)),
        ("bad_income", F.col("income").isin(*INVALID_INCOME)),
        *[(f"blank_{c}", F.col(c) == "") for c in BLANK_CHECKED],
        ("null_dependents", F.col("dependents").isNull()),
        ("null_trades_6m", F.col("trades_6m").isNull()),
        ("null_home_loan", F.col("home_loan").isNull()),
    ]

#: Left-closed band edges and labels.
AGE_BANDS = ([25, 61], ["Youth", "Adults", "Seniors"])
INCOME_BANDS = ([16, 31, 45], ["Low", "Middle", "UpperMiddle", "High"])
TENURE_BANDS = ([25, 61], ["under_2y", "2_to_5y", "over_5y"])

UTIL_FILL = 30


def fails(rule: Column) -> Column:
    """A rule's failure flag where a null value passes (SQL would drop it as unknown)."""
    return F.coalesce(rule, F.lit(False))


def first_failed_rule(checks: Sequence[tuple[str, Column]] | None = None) -> Column:
    expr = None
    for name, cond in checks or rules():
        expr = F.when(fails(cond), F.lit(name)) if expr is None else expr.when(fails(cond), F.lit(name))
    return expr


def drop_invalid_values(df: DataFrame) -> DataFrame:
    """Step 1: drop sentinel ages and incomes, blanks in five text columns, and null dependents."""
    keep = F.lit(True)
    for _, cond in rules()[:8]:
        keep = keep & ~fails(cond)
    return df.where(keep)


def band(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bands: labels[i] for edges[i-1] <= x < edges[i]; null stays null."""
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for edge, lab in zip(edges, labels):
        expr = expr.when(col < edge, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


@dataclass(frozen=True)
class Caps:
    """Fitted outlier caps of one column: values below q1 - k*iqr become low, above q3 + k*iqr become high."""

    q1: float
    q3: float
    low: float
    high: float
    k: float = 1.5

    def apply(self, col: Column) -> Column:
        iqr = self.q3 - self.q1
        x = col.cast("double")
        return (
            F.when(x < self.q1 - self.k * iqr, F.lit(self.low))
            .when(x > self.q3 + self.k * iqr, F.lit(self.high))
            .otherwise(x)
        )


def fit_caps(df: DataFrame, columns: Sequence[str], k: float = 1.5, caps: tuple[float, float] = (0.05, 0.95)) -> dict[str, Caps]:
    """Fit IQR-fence caps for several columns with one distributed quantile job.

    Only four numbers per column reach the driver.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.variable", "kv.value")
    q = exact_quantiles(long, ["variable"], "value", {"q1": 0.25, "q3": 0.75, "low": caps[0], "high": caps[1]})
    fitted = {r["variable"]: r for r in q.collect()}
    out = {}
    for c in columns:
        r = fitted.get(c)
        if r is None or r["q1"] is None:
            continue
        out[c] = Caps(float(r["q1"]), float(r["q3"]), float(r["low"]), float(r["high"]), k)
    return out


def cap_column(col: str, caps: Mapping[str, Caps]) -> Column:
    x = F.col(col).cast("double")
    return caps[col].apply(F.col(col)) if col in caps else x


def add_bands(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "age_band": band(F.col("age"), *AGE_BANDS),
            "income_band": band(F.col("income"), *INCOME_BANDS),
            "months_residence_band": band(F.col("months_residence"), *TENURE_BANDS),
            "months_company_band": band(F.col("months_company"), *TENURE_BANDS),
            "balance_lakh": F.col("outstanding_balance") / F.lit(100000.0),
        }
    )


def clean_applications(merged: DataFrame, util_fill: float = UTIL_FILL) -> tuple[DataFrame, Caps | None]:
    """Merged applications to the clean modelling table; also returns the fitted utilisation caps."""
    step1 = drop_invalid_values(merged)
    step2 = step1.withColumn("cc_util_12m", F.coalesce(F.col("cc_util_12m"), F.lit(int(util_fill))))
    caps = fit_caps(step2, ["cc_util_12m"])  # reads only that column and those that the rules look at
    step3 = step2.withColumn("cc_util_capped", cap_column("cc_util_12m", caps))
    step4 = step3.where(F.col("trades_6m").isNotNull() & F.col("home_loan").isNotNull())
    return add_bands(step4), caps.get("cc_util_12m")


def valid_applications(merged: DataFrame, util_fill: float = UTIL_FILL) -> DataFrame:
    """The rows that the clean table keeps, with missing utilisation filled, but without caps and bands."""
    filled = drop_invalid_values(merged).withColumn("cc_util_12m", F.coalesce(F.col("cc_util_12m"), F.lit(int(util_fill))))
    return filled.where(F.col("trades_6m").isNotNull() & F.col("home_loan").isNotNull())


def quarantine(merged: DataFrame, key: str = "application_id") -> DataFrame:
    """Rows the cleaning rules reject, each with the first rule it fails."""
    return merged.select(key, first_failed_rule().alias("rule")).where(F.col("rule").isNotNull())


def drop_report(merged: DataFrame) -> DataFrame:
    """Rows dropped per cleaning rule (first failing rule), for the cleaning log."""
    return quarantine(merged).groupBy("rule").agg(F.count(F.lit(1)).alias("rows_dropped"))


#: Numeric columns that the alternative cleaning policy caps.
POLICY_NUMERIC = [
    "age", "dependents", "income", "months_residence", "months_company",
    "dpd90_6m", "dpd60_6m", "dpd30_6m", "dpd90_12m", "dpd60_12m", "dpd30_12m",
    "cc_util_12m", "trades_6m", "trades_12m", "pl_trades_6m", "pl_trades_12m",
    "inquiries_6m", "inquiries_12m", "home_loan", "outstanding_balance", "total_trades", "auto_loan",
]


def cleaning_policy(merged: DataFrame, key: str = "application_id") -> DataFrame:
    """Alternative cleaning that keeps every labelled row and caps every numeric column."""
    rows = merged.where(F.col("label").isNotNull()).withColumns(
        {
            "education": F.when(F.col("education") == "", F.lit("not captured")).otherwise(F.col("education")),
            "home_loan": F.coalesce(F.col("home_loan"), F.lit(0)),
            "outstanding_balance": F.coalesce(F.col("outstanding_balance"), F.lit(0).cast("long")),
        }
    )
    rows = materialize(rows)
    caps = fit_caps(rows, POLICY_NUMERIC)
    text = ["gender", "marital_status", "education", "profession", "residence_type"]
    return rows.select(key, "label", *text, *[cap_column(c, caps).alias(c) for c in POLICY_NUMERIC])
