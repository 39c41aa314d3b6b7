"""Restart and re-run behaviour of the incremental jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from riskframe.operators.quality import first_loaded
from riskframe.sources.tables import SCHEMAS
from riskframe.streaming import jobs
from riskframe.streaming.keyed import insert_new_keys
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_by_load_seq(spark, src, folder, parts):
    """Write the table as ``parts`` files in load order, as a landing folder would receive them."""
    df = spark.read.schema(SCHEMAS["applicants"]).parquet(src)
    lo, hi = df.agg(F.min("load_seq"), F.max("load_seq")).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.where((F.col("load_seq") >= lo + i * step) & (F.col("load_seq") < lo + (i + 1) * step))
        p = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_applicant_stream_resumes_without_loss_or_repeats(spark):
    src = os.path.join(data_root(), "odd", "applicants.parquet")
    scratch = tempfile.mkdtemp(prefix="stream-")
    parts = _split_by_load_seq(spark, src, os.path.join(scratch, "parts"), 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # First run sees half of the files, the restarted run the rest.
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:03d}-{f}"))
        if i in (1, 3):
            jobs.dedup_applicant_stream(spark, landing, target, ckpt, files_per_batch=1)
    got = spark.read.parquet(target).drop("batch_id")
    want = first_loaded(spark.read.schema(SCHEMAS["applicants"]).parquet(src))
    assert got.count() == got.select("application_id").distinct().count()
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_insert_merge_batches_are_idempotent(spark):
    src = os.path.join(data_root(), "odd", "bureau_reports.parquet")
    df = spark.read.schema(SCHEMAS["bureau_reports"]).parquet(src)
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    jobs.merge_bureau_batches(spark, df, target, batches=3)
    before = _rows(spark.read.parquet(target))
    # Re-apply the first two batches, as a restart after a lost commit would.
    for b, (_, batch) in enumerate(jobs.load_seq_batches(df, 3)[:2]):
        insert_new_keys(batch, target, b)
    after = _rows(spark.read.parquet(target))
    assert before == after
    want = first_loaded(df)
    got = spark.read.parquet(target).drop("batch_id").select(*want.columns)
    assert _rows(got) == _rows(want)


def test_merge_goes_on_where_it_stopped_when_the_source_has_grown(spark):
    df = spark.read.schema(SCHEMAS["bureau_reports"]).parquet(os.path.join(data_root(), "sf0.001", "bureau_reports.parquet"))
    folder = tempfile.mkdtemp(prefix="merge-")
    half = df.agg(F.expr("cast((min(load_seq) + max(load_seq)) / 2 as long)")).first()[0]
    df.where(F.col("load_seq") <= half).write.parquet(f"{folder}/early/bureau_reports.parquet")
    df.write.parquet(f"{folder}/late/bureau_reports.parquet")
    for part in ("early", "late", "late"):
        got = jobs.bureau_insert_merge(spark, f"{folder}/{part}", state_dir=f"{folder}/state")
    want = first_loaded(df)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_jobs_continue_with_the_same_state_folder(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(data_root(), "sf0.001")
    first = jobs.applicant_stream_dedup(spark, src, state_dir=f"{folder}/a").count()
    assert first == jobs.applicant_stream_dedup(spark, src, state_dir=f"{folder}/a").count() > 0
    first = jobs.stream_score_decisions(spark, src, state_dir=f"{folder}/s").count()
    assert first == jobs.stream_score_decisions(spark, src, state_dir=f"{folder}/s").count() > 0


def test_score_stream_drops_repeated_deliveries(spark):
    src = os.path.join(data_root(), "odd", "model_scores.parquet")
    scratch = tempfile.mkdtemp(prefix="scores-")
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    jobs.score_decision_stream(spark, src, target, ckpt)
    jobs.score_decision_stream(spark, src, target, ckpt)
    got = spark.read.parquet(target)
    want = (
        spark.read.schema(SCHEMAS["model_scores"]).parquet(src)
        .where((F.col("run_id") == "lr_full_final") & F.col("prob_bad").isNotNull())
        .dropDuplicates()
    )
    assert got.count() == want.count()
    assert got.where(F.col("decision").isNull()).count() == 0


def test_insert_merge_gives_the_same_table_without_broadcast(spark, monkeypatch):
    from riskframe.streaming import keyed

    src = os.path.join(data_root(), "odd", "bureau_reports.parquet")
    df = spark.read.schema(SCHEMAS["bureau_reports"]).parquet(src)
    broadcast_target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    jobs.merge_bureau_batches(spark, df, broadcast_target, batches=3)
    # A bound of zero keys sends every batch through the shuffled anti-join.
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 0)
    shuffled_target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    jobs.merge_bureau_batches(spark, df, shuffled_target, batches=3)
    assert _rows(spark.read.parquet(shuffled_target)) == _rows(spark.read.parquet(broadcast_target))
