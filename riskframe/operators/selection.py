"""Feature tests against the label: Pearson's chi-square and the screening table.

The contingency table of a variable is its (value, label) counts, which the
stacked value counts already hold, so all variables are tested in one plan.
Zero cells are kept because each level carries both its good and bad count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.stats import chi2_upper_tail

ALPHA = 0.05


def chi_square_test(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Chi-square of each variable's unbinned levels against the 0/1 label.

    ``counts`` holds (variable, num, txt, is_missing, cnt, goods, bads); null
    values are skipped, so a variable without any value has no levels and no
    p-value.  Yates' correction applies to 2 x 2 tables only.
    """
    levels = counts.where(~F.col("is_missing")).where(F.col("goods") + F.col("bads") > 0)
    totals = levels.groupBy("variable").agg(
        F.count(F.lit(1)).alias("levels"),
        F.sum(F.col("goods") + F.col("bads")).alias("n"),
        F.sum("goods").alias("G"),
        F.sum("bads").alias("B"),
    ).withColumn("classes", (F.col("G") > 0).cast("int") + (F.col("B") > 0).cast("int"))
    cells = levels.join(F.broadcast(totals), "variable")
    row_n = (F.col("goods") + F.col("bads")).cast("double")
    yates = (F.col("levels") == 2) & (F.col("classes") == 2)

    def cell(observed: str, class_total: str):
        e = row_n * F.col(class_total) / F.col("n")
        dev = F.abs(F.col(observed) - e)
        c = F.when(yates, F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
        return F.when(e > 0, F.pow(dev - c, 2) / e).otherwise(F.lit(0.0))

    contrib = cells.select("variable", (cell("goods", "G") + cell("bads", "B")).alias("x2_part"))
    stat = contrib.groupBy("variable").agg(F.sum("x2_part").alias("x2"))
    tested = totals.join(stat, "variable").withColumn(
        "df", ((F.col("levels") - 1) * (F.col("classes") - 1)).cast("long")
    )
    out = counts.select("variable").distinct().join(tested, "variable", "left").fillna(0, ["levels", "n", "x2", "df"])
    p = chi2_upper_tail(F.col("x2"), F.col("df"))
    return out.select(
        "variable",
        F.col("levels").cast("long").alias("levels"),
        F.col("n").cast("long").alias("n"),
        F.col("x2").cast("double").alias("x2"),
        "df",
        p.alias("p_value"),
    ).withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def feature_screening(chi2: DataFrame, iv: DataFrame) -> DataFrame:
    """Chi-square significance and information value side by side, one row per variable."""
    return chi2.join(iv, "variable", "full").select(
        "variable",
        "x2",
        "df",
        "p_value",
        F.coalesce(F.col("p_value") < ALPHA, F.lit(False)).alias("significant"),
        "iv",
        F.col("rank").alias("iv_rank"),
    )
