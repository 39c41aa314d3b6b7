"""Running totals and ranks that do not funnel a whole group into one task.

A window ``partitionBy(g).orderBy(k)`` sends every row of a group to one
task; one hot group (a model run holding a tenth of all scores, or the good
class holding 96% of applications) then sets the runtime of the whole job.
Here Spark deals the rows into slices by ranges of (group, order) and the
sliced table is written once.  Each slice is totalled, the totals (one row
per slice and group) give each slice its offset, and the running total
inside a slice is a window over that slice only.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.joins import bounded_broadcast
from riskframe.session import materialize

#: Inputs up to this many rows are totalled in one window per group, which gives the same rows sooner.
SINGLE_TASK_ROWS = 1_000_000
#: Rows of a larger input that one task holds on average, however many there are.
ROWS_PER_TASK = 500_000


def task_count(df: DataFrame) -> int:
    """Number of partitions that leaves about ``ROWS_PER_TASK`` rows to each, and keeps every core busy."""
    return max(math.ceil(df.count() / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    sums: Mapping[str, Column],
    num_slices: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` within each group, in ascending ``order_cols`` order.

    ``order_cols`` are plain expressions sorted ascending (negate a number to
    sort it descending) and must order the rows of a group uniquely;
    otherwise tied rows get running values in an arbitrary order.  Rows with a
    null group form a group of their own.  The result keeps every input column
    and adds one column per entry of ``sums``.
    """
    groups = list(group_cols)
    if num_slices is None and df.limit(SINGLE_TASK_ROWS + 1).count() <= SINGLE_TASK_ROWS:
        whole = Window.partitionBy(*groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({name: F.sum(expr).over(whole) for name, expr in sums.items()})
    slices = num_slices or task_count(df)
    orders = [f"__k{i}" for i in range(len(order_cols))]
    values = {f"__v{i}": expr for i, expr in enumerate(sums.values())}
    keyed = df.withColumns({**dict(zip(orders, order_cols, strict=True)), **values})
    sliced = materialize(keyed.repartitionByRange(slices, *groups, *orders).withColumn("__slice", F.spark_partition_id()))

    before = Window.partitionBy(*groups).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("__slice", *groups).agg(*[F.sum(v).alias(v) for v in values])
    offsets = totals.select(
        F.col("__slice").alias("__s"),
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)],
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"__o{v}") for v in values],
    )
    same = F.col("__slice") == F.col("__s")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"__g{i}"))
    within = Window.partitionBy("__slice", *groups).orderBy(*orders).rowsBetween(Window.unboundedPreceding, 0)
    if num_slices is None:  # else Spark deals all slices to a fixed number of tasks
        sliced = sliced.repartition(slices, "__slice", *groups)
    running = sliced.withColumns({f"__r{v}": F.sum(v).over(within) for v in values}).join(bounded_broadcast(offsets), same)
    return running.select(*df.columns, *[(F.col(f"__o{v}") + F.col(f"__r{v}")).alias(name) for v, name in zip(values, sums, strict=True)])


def global_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    num_slices: int | None = None,
) -> DataFrame:
    """Row number 1..n within each group in a unique ascending ``order_cols`` order."""
    return running_totals(df, group_cols, order_cols, {rank_col: F.lit(1).cast("long")}, num_slices)
