"""Jobs that watch the scorecard in use and compare it with other runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, monitoring, profile, scorecard
from riskframe.operators.quality import first_loaded
from riskframe.plans import evaluation
from riskframe.plans.applications import clean_table
from riskframe.sources.tables import read_applicants, read_bureau, read_runs, read_scores


def population_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scores of later applications have moved from those a run was trained on, per run and month."""
    first = read_applicants(spark, data_dir).groupBy("application_id").agg(
        F.min_by(F.struct("label", "loaded_at"), "load_seq").alias("first")
    )
    runs = read_runs(spark, data_dir).select("run_id", "trained_at")
    rows = evaluation.distinct_scores(spark, data_dir).join(runs, "run_id").join(first, "application_id")
    return monitoring.population_stability(rows.select("run_id", "prob_bad", "first.label", "first.loaded_at", "trained_at"))


def score_box_stats(spark: SparkSession, data_dir: str, run: str = evaluation.FINAL_RUN) -> DataFrame:
    """Quartiles, whiskers and outliers of the application score for good and for bad applicants."""
    rows = evaluation.scored_rows(spark, data_dir, run)
    return profile.box_stats(rows.select("label", scorecard.score_of(F.col("prob_bad")).alias("value")), ["label"])


def swap_set_analysis(spark: SparkSession, data_dir: str, run: str = evaluation.FINAL_RUN) -> DataFrame:
    """What replacing the final run by each other run would change, with defaults and losses."""
    ead = read_bureau(spark, data_dir).groupBy("application_id").agg(F.min_by("outstanding_balance", "load_seq").alias("ead"))
    outcomes = evaluation.first_labels(spark, data_dir).join(ead, "application_id", "left")
    return monitoring.swap_sets(monitoring.latest_probability(read_scores(spark, data_dir)), outcomes, run)


def risk_segment_profile(spark: SparkSession, data_dir: str, run: str = evaluation.FINAL_RUN) -> DataFrame:
    """Defaulters, late payers who recover and punctual payers, and how many of each the final run approves."""
    scores = read_scores(spark, data_dir).where(F.col("run_id") == run)
    return monitoring.risk_segments(clean_table(spark, data_dir), monitoring.latest_probability(scores), profile.DPD_COLUMNS)


def fair_lending_audit(spark: SparkSession, data_dir: str, run: str = evaluation.FINAL_RUN, pd_cutoff: float = scorecard.PD_CUTOFF) -> DataFrame:
    """Whether the run approves applicants of some gender, marital status or age group less often, also among those who pay back."""
    people = first_loaded(read_applicants(spark, data_dir).select("application_id", "load_seq", "gender", "marital_status", "age", "label"))
    age = F.when(~F.col("age").isin(*cleaning.INVALID_AGE), F.col("age"))
    groups = {
        "gender": monitoring.plain_level("gender"),
        "marital_status": monitoring.plain_level("marital_status"),
        "age_band": cleaning.band(age, *cleaning.AGE_BANDS),
    }
    rows = evaluation.distinct_scores(spark, data_dir, run).join(people, "application_id")
    return monitoring.approval_gaps(rows, groups, pd_cutoff)
