"""Streaming and batch-by-batch jobs over the applicant, bureau and score files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import scorecard as sc
from riskframe.session import path_exists, run_dir
from riskframe.sources.tables import BUREAU_FIELDS, SCHEMAS, read_bureau, stream_table, table_path
from riskframe.streaming.keyed import insert_new_keys, read_target

APPLICANT_OUTPUT = [f.name for f in SCHEMAS["applicants"].fields]
BUREAU_OUTPUT = [n for n, _ in BUREAU_FIELDS]
SCORE_OUTPUT = ["application_id", "prob_bad", "scored_at", "score", "decision"]


def dedup_applicant_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Run the applicant stream until the available files are processed.

    Each micro-batch inserts the first-loaded row of every id not yet in the
    target.  The stream's checkpoint records committed batches; a batch
    that is replayed after a restart overwrites only its own partition.
    """
    stream = stream_table(spark, source, "applicants", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        insert_new_keys(batch, target, batch_id)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def applicant_stream_dedup(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Applicants read as a stream; each id's first-loaded row delivered once.

    ``state_dir`` holds the table and the stream's position; a later call
    with the same folder continues from there.  By default each call starts
    anew.
    """
    out = state_dir or run_dir(spark, "applicant_stream_dedup")
    dedup_applicant_stream(spark, table_path(data_dir, "applicants"), f"{out}/table", f"{out}/checkpoint")
    return read_target(spark, f"{out}/table", APPLICANT_OUTPUT)


def load_seq_batches(source: DataFrame, batches: int) -> list[tuple[int, DataFrame]]:
    """``batches`` consecutive load_seq ranges of equal width covering the source, each with its last load_seq."""
    bounds = source.agg(F.min("load_seq").alias("lo"), F.max("load_seq").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // batches))
    return [
        (min(hi, start + width - 1), source.where(F.col("load_seq").between(start, start + width - 1)))
        for start in range(lo, hi + 1, width)
    ]


def merge_bureau_batches(spark: SparkSession, source: DataFrame, target: str, batches: int = 8) -> None:
    """Insert-only merge of the bureau pulls not merged yet, in ``batches`` consecutive load_seq ranges.

    Beside the target a log keeps the number and last load_seq of every
    finished batch.  A later call, after a stop or after the source has
    grown, goes on behind the last finished one; a batch that was cut short is
    written again under its number.
    """
    log = f"{target}_committed"
    number, upto = -1, None
    if path_exists(spark, log):
        number, upto = spark.read.parquet(log).agg(F.max("batch_id"), F.max("upto")).first()
    fresh = source if upto is None else source.where(F.col("load_seq") > upto)
    for last, batch in load_seq_batches(fresh, batches):
        number += 1
        insert_new_keys(batch, target, number)
        spark.createDataFrame([(number, last)], "batch_id long, upto long").write.mode("append").parquet(log)


def bureau_insert_merge(spark: SparkSession, data_dir: str, batches: int = 8, state_dir: str | None = None) -> DataFrame:
    """Bureau pulls merged batch by batch into a keyed table, inserting only new ids.

    ``state_dir`` holds the table and the log of batches; a later call with
    the same folder merges only what was loaded since.  By default each call
    starts anew.
    """
    out = state_dir or run_dir(spark, "bureau_insert_merge")
    merge_bureau_batches(spark, read_bureau(spark, data_dir), f"{out}/table", batches)
    return read_target(spark, f"{out}/table", BUREAU_OUTPUT)


def score_decision_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    run: str = "lr_full_final",
    pd_cutoff: float = sc.PD_CUTOFF,
    files_per_batch: int | None = None,
) -> None:
    """Stream one run's scores, drop repeated deliveries and append score and decision.

    ``dropDuplicates`` over every column keeps the seen rows in the state
    store, so a copy is dropped however late it arrives; the file sink and
    the checkpoint make the output exactly once across restarts.
    """
    scores = stream_table(spark, source, "model_scores", files_per_batch)
    rows = scores.where((F.col("run_id") == run) & F.col("prob_bad").isNotNull()).dropDuplicates(
        ["run_id", "application_id", "prob_bad", "scored_at"]
    )
    out = rows.select(
        "application_id", "prob_bad", "scored_at",
        sc.score_of(F.col("prob_bad")).alias("score"),
        sc.decision(F.col("prob_bad"), pd_cutoff).alias("decision"),
    )
    # The rows seen so far outgrow the executors' memory, so they are kept on disk.
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            out.writeStream.format("parquet")
            .option("path", target)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(provider, before)


def stream_score_decisions(spark: SparkSession, data_dir: str, run: str = "lr_full_final", state_dir: str | None = None) -> DataFrame:
    """Scores of one run read as a stream, each new probability with its score and decision.

    A later call with the same ``state_dir`` continues the first; by default
    each call starts anew.
    """
    out = state_dir or run_dir(spark, "stream_score_decisions")
    score_decision_stream(spark, table_path(data_dir, "model_scores"), f"{out}/table", f"{out}/checkpoint", run)
    return spark.read.schema("application_id long, prob_bad double, scored_at timestamp, score double, decision string").parquet(f"{out}/table")
