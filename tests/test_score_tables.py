"""Evaluation of score tables whose rows are shared out to many tasks, on made-up scores."""

from pyspark.sql import functions as F

from riskframe.functions import ranking
from riskframe.operators import evaluation as ev
from riskframe.plans import evaluation as jobs
from riskframe.sources.tables import SCHEMAS


def scores(spark, n):
    """Run ``tied`` has five distinct probabilities, run ``fine`` a thousand; about one row in seven is bad."""
    prob = F.expr("if(run_id = 'tied', pmod(hash(id), 5) / 5, pmod(hash(id, 1), 1000) / 1000)")
    runs = F.explode(F.array(F.lit("tied"), F.lit("fine"))).alias("run_id")
    rows = spark.range(n).select("id", runs).withColumn("prob_bad", prob).withColumn("label", F.expr("int(pmod(hash(id, 2), 7) = 0)"))
    return rows.withColumn("scored_at", F.timestamp_seconds("id")).withColumnRenamed("id", "application_id")


def largest_task(df):
    return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


def test_tasks_of_a_running_total_stay_small(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 100)
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)
    rows = spark.range(8000).withColumn("g", F.lit("one"))
    ranked = ranking.global_rank(rows, ["g"], [F.col("id")])
    assert ranked.where("rank <> id + 1").count() == 0 and ranked.count() == 8000
    assert largest_task(ranked) < 900


def test_scored_rows_are_dealt_to_tasks_by_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)
    rows = scores(spark, 1000).drop("label")
    rows.union(rows.where("application_id < 50")).write.parquet(f"{tmp_path}/model_scores.parquet")
    people = spark.range(900).select(F.col("id").alias("application_id"), F.expr("if(id < 10, null, int(id % 2))").alias("label"), F.col("id").alias("load_seq"))
    others = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["applicants"] if f.name not in people.columns}
    people.withColumns(others).write.parquet(f"{tmp_path}/applicants.parquet")
    table = jobs.scored_rows(spark, str(tmp_path))
    assert table.count() == table.distinct().count() == 2 * 890
    assert table.where("label <> application_id % 2").count() == 0
    assert len(table.inputFiles()) > 15


def test_deciles_of_tied_probabilities_match_single_ranks(spark):
    rows = scores(spark, 1003).cache()
    ranked = ev.decile_ranks(rows).groupBy("run_id", "bucket").agg(F.count("*"), F.count_if(F.col("label") == 1))
    table = ev.gain_lift_table(rows)
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, table.select("run_id", "bucket", "rows", "bads").collect()))
    board = ev.model_comparison(rows, spark.createDataFrame([("tied", "tree")], "run_id string, model_type string"))
    assert {(r.run_id, r.auc) for r in board.collect()} == {(r.run_id, r.auc) for r in ev.roc_auc(rows).collect()}
    assert {(r.run_id, r.top_decile_gain) for r in board.collect()} == {(r.run_id, r.gain) for r in table.where("bucket = 1").collect()}
