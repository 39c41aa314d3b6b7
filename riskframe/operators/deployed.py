"""A scorecard in use: saved with its bins and coefficients, loaded again and applied to new applications."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.binning import NUMERIC_VARIABLES, TEXT_VARIABLES, WoeEncoder
from riskframe.operators.logistic import log_odds, probability
from riskframe.operators.scorecard import PDO


@dataclass(frozen=True)
class Scorecard:
    """``bins``: the fitted WOE table; ``coefficients``: (term, estimate), where a term is the intercept or woe_<variable>."""

    bins: DataFrame
    coefficients: DataFrame

    def save(self, path: str) -> None:
        self.bins.write.parquet(f"{path}/bins")
        self.coefficients.write.parquet(f"{path}/coefficients")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        return cls(spark.read.parquet(f"{path}/bins"), spark.read.parquet(f"{path}/coefficients"))

    def terms(self) -> dict[str, float | None]:
        """Estimate of every term; None for one that the model leaves out."""
        return {r.term: r.estimate for r in self.coefficients.collect()}

    def encode(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns and the woe_ columns of applications that hold the model's variables as loaded."""
        variables = [t.removeprefix("woe_") for t in self.terms() if t != "intercept"]
        lacking = set(variables) - set(rows.columns)
        if lacking:
            raise ValueError(f"the scorecard needs the columns {sorted(lacking)}")
        used = self.bins.where(F.col("variable").isin(variables))
        return WoeEncoder.from_table(used, NUMERIC_VARIABLES, TEXT_VARIABLES).transform(rows, keep, variables)

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns and prob_bad of applications that hold the model's variables as loaded."""
        return self.encode(rows, keep).select(*keep, probability(log_odds(self.terms())).alias("prob_bad"))

    def points_lost(self, rows: DataFrame) -> DataFrame:
        """(application_id, variable, value, points_lost, rank): what each measure costs an application against its best bin.

        An application's points add up to the highest score that the scorecard
        can give minus its own.  The costliest measure has rank 1; ties go by
        name.
        """
        estimates = {t.removeprefix("woe_"): e or 0.0 for t, e in self.terms().items() if t != "intercept"}
        bins = self.bins.where(F.col("variable").isin(list(estimates))).groupBy("variable").agg(F.min("woe").alias("low"), F.max("woe").alias("high"))
        best = {r.variable: min(estimates[r.variable] * r.low, estimates[r.variable] * r.high) for r in bins.collect()}
        measures = [
            F.struct(
                (F.lit(-PDO / math.log(2)) * (F.lit(e) * F.col(f"woe_{v}") - F.lit(best.get(v, 0.0)))).alias("change"),
                F.lit(v).alias("variable"),
                F.col(v).cast("string").alias("value"),
            )
            for v, e in estimates.items()
        ]
        ranked = self.encode(rows, ["application_id", *estimates]).select("application_id", F.posexplode(F.array_sort(F.array(*measures))))
        return ranked.select(
            "application_id", "col.variable", "col.value", F.abs("col.change").alias("points_lost"), (F.col("pos") + 1).alias("rank")
        )
