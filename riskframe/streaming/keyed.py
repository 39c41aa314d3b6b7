"""Insert-only merges into a keyed table, idempotent per batch.

A target table is a folder of Parquet files partitioned by ``batch_id``.
Batch N inserts the rows whose key is absent from batches before N, so
running batch N again overwrites exactly its own partition with the same
rows: re-runs and restarts change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.quality import first_loaded
from riskframe.session import path_exists

#: Batches with at most this many keys ship their keys to every task (8 bytes each),
#: so the target is scanned once without being shuffled.
BROADCAST_KEYS = 2_000_000


def insert_new_keys(
    batch: DataFrame,
    target: str,
    batch_id: int,
    key: str = "application_id",
    order_col: str = "load_seq",
    columns: Sequence[str] | None = None,
) -> None:
    """Insert each key's first row of ``batch`` unless an earlier batch already holds the key.

    The keys already present are found by scanning the target's key column
    against the batch's keys: broadcast when the batch has at most
    ``BROADCAST_KEYS`` keys (counted first), so the target, which grows with
    every batch, is never shuffled; a larger batch falls back to a shuffled
    anti-join.
    """
    spark = batch.sparkSession
    rows = first_loaded(batch, key, order_col)
    if columns is not None:
        rows = rows.select(*columns)
    firsts = rows.persist()
    try:
        if path_exists(spark, target):
            earlier = spark.read.parquet(target).where(F.col("batch_id") < batch_id).select(key)
            if firsts.count() <= BROADCAST_KEYS:
                earlier = earlier.join(F.broadcast(firsts.select(key)), key, "left_semi")
            rows = firsts.join(earlier, key, "left_anti")
        else:
            rows = firsts
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )
    finally:
        firsts.unpersist()


def read_target(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(target).select(*columns)
