"""Jobs that evaluate every model run in the score table and price its decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.ranking import task_count
from riskframe.operators import calibration
from riskframe.operators import evaluation as ev
from riskframe.operators import scorecard as sc
from riskframe.session import materialize, run_dir, shared_stage, write_parquet
from riskframe.sources.tables import read_applicants, read_bureau, read_runs, read_scores, table_path

FINAL_RUN = "lr_full_final"


def _score_inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, "model_scores"), table_path(data_dir, "applicants")]


def _score_tasks(spark: SparkSession, data_dir: str) -> int:
    """Partitions for the score rows; their number follows the rows, so a task's share stays the same size."""
    return task_count(read_scores(spark, data_dir))


def _distinct(spark: SparkSession, data_dir: str, run: str | None, tasks: int) -> DataFrame:
    """Score rows with a probability, each delivered row counted once, dealt out by application.

    Few rows are copies, so combining them before the shuffle would only fill
    the memory of the reading tasks.
    """
    scores = read_scores(spark, data_dir).where(F.col("prob_bad").isNotNull())
    return (scores if run is None else scores.where(F.col("run_id") == run)).repartition(tasks, "application_id").dropDuplicates()


def distinct_scores(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Score rows with a probability, each delivered row counted once (shared per session).

    For one run only that run's rows are read and de-duplicated.
    """

    def build():
        return _distinct(spark, data_dir, run, _score_tasks(spark, data_dir))

    return shared_stage(spark, f"distinct_scores {run or ''}", _score_inputs(data_dir), build)


def first_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each id's first-loaded applicant row (may be null).

    A scalar ``min_by`` keeps the aggregate hash-based with a partial step.
    """
    return read_applicants(spark, data_dir).groupBy("application_id").agg(
        F.min_by("label", "load_seq").alias("label")
    )


def scored_rows(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Distinct scores joined to the first-loaded label; unlabelled and unknown ids dropped (shared per session).

    The scores are shuffled once, by id, both to drop copies and to meet their
    label; the labels of a task fit a hash table, so the scores are not sorted.
    """

    def build():
        tasks = _score_tasks(spark, data_dir)
        labels = first_labels(spark, data_dir).where(F.col("label").isNotNull()).repartition(tasks, "application_id")
        return _distinct(spark, data_dir, run, tasks).join(labels.hint("shuffle_hash"), "application_id", "inner")

    return shared_stage(spark, f"scored_rows {run or ''}", _score_inputs(data_dir), build)


def confusion_matrix(spark: SparkSession, data_dir: str, cutoff: float = ev.DEFAULT_CUTOFF) -> DataFrame:
    """Actual against predicted class counts per run at the cutoff."""
    return ev.confusion_matrix(scored_rows(spark, data_dir), cutoff).select(
        "run_id", *[F.col(c).cast("long").alias(c) for c in ("tp", "fn", "tn", "fp")]
    )


def classification_metrics(spark: SparkSession, data_dir: str, cutoff: float = ev.DEFAULT_CUTOFF) -> DataFrame:
    """Accuracy, sensitivity, specificity and related rates per run."""
    return ev.classification_metrics(scored_rows(spark, data_dir), cutoff)


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at 100 evenly spaced cutoffs per run."""
    return ev.cutoff_sweep(scored_rows(spark, data_dir), read_runs(spark, data_dir))


def balanced_cutoff(spark: SparkSession, data_dir: str, tol: float = 0.04) -> DataFrame:
    """Best-balanced cutoff per run and every cutoff within the tolerance."""
    return ev.balanced_cutoff(cutoff_sweep(spark, data_dir), tol)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR per run at every distinct probability."""
    return ev.roc_curve(scored_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per run."""
    return ev.roc_auc(scored_rows(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per run from a fixed-size binned summary."""
    return ev.approx_roc_auc(scored_rows(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS separation per run."""
    return ev.ks_statistic(roc_curve(spark, data_dir))


def gain_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile gain and lift per run."""
    return ev.gain_lift_table(scored_rows(spark, data_dir))


def decile_assignment(spark: SparkSession, data_dir: str, run: str = FINAL_RUN) -> DataFrame:
    """Risk decile of every labelled application scored by one run."""
    ranked = ev.decile_ranks(scored_rows(spark, data_dir, run))
    return ranked.select("application_id", "prob_bad", "label", F.col("rank").cast("long").alias("rank"), "bucket")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of all runs."""
    return ev.model_comparison(scored_rows(spark, data_dir), read_runs(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of each run's probabilities."""
    return ev.numeric_summary(distinct_scores(spark, data_dir))


# ---------------------------------------------------------------- scorecard


def good_odds(spark: SparkSession, data_dir: str, run: str = FINAL_RUN) -> DataFrame:
    """Probability of good, odds and log-odds per application scored by the run."""
    return sc.good_odds(distinct_scores(spark, data_dir, run))


def application_score(spark: SparkSession, data_dir: str, run: str = FINAL_RUN) -> DataFrame:
    """Application score on the 400-points-at-10-to-1, 20-points-to-double scale."""
    return sc.application_score(distinct_scores(spark, data_dir, run))


def score_cutoff(spark: SparkSession, data_dir: str, run: str = FINAL_RUN, pd_cutoff: float = sc.PD_CUTOFF) -> DataFrame:
    """The policy cutoff as a score, and the applications at or above it."""
    return sc.score_cutoff(distinct_scores(spark, data_dir, run), pd_cutoff)


def with_label(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.join(first_labels(spark, data_dir), "application_id", "left")


def score_distribution(spark: SparkSession, data_dir: str, run: str = FINAL_RUN) -> DataFrame:
    """Ten-point score bands by label."""
    return sc.score_distribution(with_label(distinct_scores(spark, data_dir, run), spark, data_dir))


def misclassification_rate(spark: SparkSession, data_dir: str, run: str = FINAL_RUN, pd_cutoff: float = sc.PD_CUTOFF) -> DataFrame:
    """Share of labelled applications whose decision disagrees with the outcome."""
    return sc.misclassification_rate(scored_rows(spark, data_dir, run), pd_cutoff)


def loss_rows(spark: SparkSession, data_dir: str, run: str | None = FINAL_RUN) -> DataFrame:
    """Distinct scored rows with the first-loaded label and the first bureau balance as exposure."""
    ead = read_bureau(spark, data_dir).groupBy("application_id").agg(
        F.min_by("outstanding_balance", "load_seq").alias("ead")
    )
    return with_label(distinct_scores(spark, data_dir, run), spark, data_dir).join(ead, "application_id", "left")


def expected_loss(spark: SparkSession, data_dir: str, run: str = FINAL_RUN) -> DataFrame:
    """Expected credit loss per application."""
    return sc.expected_loss(loss_rows(spark, data_dir, run))


def portfolio_loss(spark: SparkSession, data_dir: str, run: str = FINAL_RUN) -> DataFrame:
    """Total expected loss, and the part over actual defaulters."""
    return sc.portfolio_loss(sc.expected_loss(loss_rows(spark, data_dir, run)))


def approval_rates(spark: SparkSession, data_dir: str, run: str = FINAL_RUN, pd_cutoff: float = sc.PD_CUTOFF) -> DataFrame:
    """Rejected and approved shares at the policy cutoff."""
    return sc.approval_rates(distinct_scores(spark, data_dir, run), pd_cutoff).select(
        "n", "rejected", "reject_rate", "approval_rate"
    )


def loss_avoided(spark: SparkSession, data_dir: str, run: str = FINAL_RUN, pd_cutoff: float = sc.PD_CUTOFF) -> DataFrame:
    """Financial benefit of the cutoff."""
    return sc.loss_avoided(sc.expected_loss(loss_rows(spark, data_dir, run)), pd_cutoff)


def portfolio_decision_summary(spark: SparkSession, data_dir: str, pd_cutoff: float = sc.PD_CUTOFF) -> DataFrame:
    """Approval rate, misclassification and losses of every run at the policy cutoff, in one aggregation."""
    return sc.decision_summary(loss_rows(spark, data_dir, None), pd_cutoff)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's probabilities corrected to the default rates observed, so that one cutoff suits all runs.

    Returns the steps of the correction, and writes the scored rows with their
    corrected probability.
    """
    rows = scored_rows(spark, data_dir)
    steps = materialize(calibration.calibration_steps(ev.probability_counts(rows)))
    write_parquet(calibration.calibrate(rows, steps), f"{run_dir(spark, 'probability_calibration')}/scores")
    return steps
