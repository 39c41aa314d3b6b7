"""Probabilities of default corrected to the default rates observed, by isotonic regression per model run."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.joins import bounded_broadcast
from riskframe.functions.ranking import running_totals
from riskframe.session import materialize

STEP_SCHEMA = "run_id string, from_prob double, to_prob double, n long, bads long"
COLUMNS = ["from_prob", "to_prob", "n", "bads"]


def pooled(steps: Iterable[tuple]) -> list[list]:
    """Neighbouring steps (from_prob, to_prob, n, bads) joined until the default rate rises from each to the next.

    Rates are compared in whole numbers, so equal rates always meet.
    """
    out: list[list] = []
    for start, end, n, bads in steps:
        step = [start, end, int(n), int(bads)]
        while out and out[-1][3] * step[2] >= step[3] * out[-1][2]:
            before = out.pop()
            step = [before[0], step[1], before[2] + step[2], before[3] + step[3]]
        out.append(step)
    return out


def calibration_steps(counts: DataFrame) -> DataFrame:
    """(run_id, step_no, from_prob, to_prob, n, bads, default_rate): the rising default rates closest to the outcomes, by least squares.

    ``counts`` holds bads and goods per run_id and distinct prob_bad.  Ranges
    of probabilities are pooled side by side first, which does not change the
    result.  What is left of a run then meets in one task: a range of n rows
    has no more than about n**(2/3) different rising rates.
    """
    points = counts.select("run_id", "prob_bad", (F.col("bads") + F.col("goods")).alias("n"), "bads").where("n > 0")
    slices = max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranges = points.repartitionByRange(slices, "run_id", "prob_bad").sortWithinPartitions("run_id", "prob_bad")

    def pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, rows in batch.groupby("run_id", sort=False, dropna=False):
                steps = pooled(zip(rows["prob_bad"], rows["prob_bad"], rows["n"], rows["bads"], strict=True))
                yield pd.DataFrame(steps, columns=COLUMNS).assign(run_id=run)

    def pool_run(rows: pd.DataFrame) -> pd.DataFrame:
        steps = pd.DataFrame(pooled(rows.sort_values("from_prob")[COLUMNS].itertuples(index=False)), columns=COLUMNS)
        return steps.assign(run_id=rows["run_id"].iloc[0], step_no=range(1, len(steps) + 1))

    found = ranges.mapInPandas(pool_ranges, STEP_SCHEMA).groupBy("run_id").applyInPandas(pool_run, f"{STEP_SCHEMA}, step_no int")
    return found.select("run_id", "step_no", "from_prob", "to_prob", "n", "bads", (F.col("bads") / F.col("n")).alias("default_rate"))


def calibrate(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """The scored rows with ``calibrated``, the default rate of the last step that starts at or below their prob_bad.

    Probabilities below the first step, which only rows that were not fitted
    can have, get the rate of the first step.
    """
    rows = scored.withColumn("starts", F.lit(0))
    starts = steps.select("run_id", F.col("from_prob").alias("prob_bad"), F.lit(1).alias("starts"))
    placed = running_totals(
        rows.unionByName(starts, allowMissingColumns=True), ["run_id"], [F.col("prob_bad"), -F.col("starts")], {"step_no": F.col("starts")}
    )
    rates = bounded_broadcast(steps.select("run_id", "step_no", F.col("default_rate").alias("calibrated")))
    known = placed.where("starts = 0").withColumn("step_no", F.greatest("step_no", F.lit(1)))
    return known.join(rates, ["run_id", "step_no"], "left").select(*scored.columns, "calibrated")
