"""Evaluation of model runs from their scored applications.

Every operator takes scored rows (run_id, application_id, prob_bad, label,
...) and works per run.  Counting operators are single aggregations.  The
cutoff sweep buckets each row once by how many cutoffs it reaches, so 100
cutoffs cost one pass.  ROC, AUC and KS work on (run, probability) counts,
and deciles rank rows with the sliced running total, so no run is sorted
inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.joins import bounded_broadcast
from riskframe.functions.quantiles import exact_quantiles
from riskframe.functions.ranking import global_rank, running_totals
from riskframe.functions.stats import safe_div
from riskframe.session import materialize

DEFAULT_CUTOFF = 0.05
#: Sweep ranges: logistic runs from 0.001 to 0.80, all other runs from 0.01 to 0.99.
SWEEP_LOGISTIC = (0.001, 0.80)
SWEEP_OTHER = (0.01, 0.99)
SWEEP_STEPS = 100
DECILES = 10


def confusion_matrix(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """tp, fn, tn, fp per run, predicting bad when prob_bad >= cutoff."""
    bad = F.col("label") == 1
    pred = F.col("prob_bad") >= F.lit(cutoff)
    return scored.groupBy(*by).agg(
        F.count_if(bad & pred).alias("tp"),
        F.count_if(bad & ~pred).alias("fn"),
        F.count_if(~bad & ~pred).alias("tn"),
        F.count_if(~bad & pred).alias("fp"),
    )


def metrics_from_counts(counts: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Accuracy, sensitivity, specificity and related rates; a zero denominator gives null."""
    tp, fn, tn, fp = (F.col(c) for c in ("tp", "fn", "tn", "fp"))
    n = tp + fn + tn + fp
    acc = safe_div(tp + tn, n)
    sens = safe_div(tp, tp + fn)
    spec = safe_div(tn, tn + fp)
    share = n.cast("double")  # products of counts would overflow for runs of billions of rows
    pe = safe_div(tp + fp, share) * safe_div(tp + fn, share) + safe_div(tn + fn, share) * safe_div(tn + fp, share)
    return counts.select(
        *by,
        n.cast("long").alias("n"),
        acc.alias("accuracy"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        safe_div(tp, tp + fp).alias("precision"),
        safe_div(tn, tn + fn).alias("npv"),
        safe_div(tp + fn, n).alias("prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
        F.try_divide(acc - pe, F.lit(1.0) - pe).alias("kappa"),
    )


def classification_metrics(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    return metrics_from_counts(confusion_matrix(scored, cutoff))


def sweep_range(model_type: Column) -> tuple[Column, Column]:
    lo = F.when(model_type == "logistic", F.lit(SWEEP_LOGISTIC[0])).otherwise(F.lit(SWEEP_OTHER[0]))
    hi = F.when(model_type == "logistic", F.lit(SWEEP_LOGISTIC[1])).otherwise(F.lit(SWEEP_OTHER[1]))
    return lo, hi


def cutoff_value(k: Column, lo: Column, hi: Column, steps: int = SWEEP_STEPS) -> Column:
    return lo + (k - 1) * (hi - lo) / F.lit(steps - 1)


def cutoff_sweep(scored: DataFrame, runs: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """Sensitivity, specificity and accuracy at ``steps`` evenly spaced cutoffs per run.

    Each row is placed once at m = the number of cutoffs at or below its
    probability; the counts at cutoff k are the rows with m >= k.
    """
    types = runs.select("run_id", "model_type")
    rows = scored.join(bounded_broadcast(types), "run_id", "left")
    lo, hi = sweep_range(F.col("model_type"))
    guess = F.floor(1 + (F.col("prob_bad") - lo) * (steps - 1) / (hi - lo))
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(steps)).cast("int")
    # Correct the floating-point guess against the exact cutoff formula.
    up = F.when((guess < steps) & (cutoff_value(guess + 1, lo, hi, steps) <= F.col("prob_bad")), guess + 1).otherwise(guess)
    m = F.when((up > 0) & (cutoff_value(up, lo, hi, steps) > F.col("prob_bad")), up - 1).otherwise(up)
    placed = rows.withColumn("m", m).groupBy("run_id", "model_type", "m").agg(
        F.count_if(F.col("label") == 1).alias("bads"), F.count_if(F.col("label") == 0).alias("goods")
    )
    per_run = placed.groupBy("run_id", "model_type").agg(F.sum("bads").alias("B"), F.sum("goods").alias("G"))
    grid = per_run.select("run_id", "model_type", "B", "G", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("cutoff_no"))
    # Both sides hold at most (steps + 1) rows per run.
    reached = grid.join(placed.select("run_id", "m", "bads", "goods"), "run_id", "left").where(
        F.col("m") >= F.col("cutoff_no")
    ).groupBy("run_id", "cutoff_no").agg(F.sum("bads").alias("tp"), F.sum("goods").alias("fp"))
    full = grid.join(reached, ["run_id", "cutoff_no"], "left").fillna(0, ["tp", "fp"])
    lo2, hi2 = sweep_range(F.col("model_type"))
    tp, fp, B, G = F.col("tp"), F.col("fp"), F.col("B"), F.col("G")
    return full.select(
        "run_id",
        F.col("cutoff_no").cast("int").alias("cutoff_no"),
        cutoff_value(F.col("cutoff_no"), lo2, hi2, steps).alias("cutoff"),
        safe_div(tp, B).alias("sensitivity"),
        safe_div(G - fp, G).alias("specificity"),
        safe_div(tp + G - fp, B + G).alias("accuracy"),
    )


def balanced_cutoff(sweep: DataFrame, tol: float = 0.04) -> DataFrame:
    """Cutoffs within ``tol`` of balance plus the best one (smallest gap, then smallest cutoff_no)."""
    rows = sweep.where(F.col("sensitivity").isNotNull() & F.col("specificity").isNotNull()).withColumn(
        "gap", F.abs(F.col("sensitivity") - F.col("specificity"))
    )
    best = F.row_number().over(Window.partitionBy("run_id").orderBy("gap", "cutoff_no")) == 1
    marked = rows.withColumn("is_best", best)
    return marked.where(F.col("is_best") | (F.col("gap") <= tol)).select("run_id", "cutoff_no", "cutoff", "gap", "is_best")


def probability_counts(scored: DataFrame) -> DataFrame:
    """Bads and goods per run and distinct probability."""
    return scored.groupBy("run_id", "prob_bad").agg(
        F.count_if(F.col("label") == 1).alias("bads"), F.count_if(F.col("label") == 0).alias("goods")
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """TPR and FPR at each distinct probability t, counting rows with prob_bad >= t."""
    return roc_from_counts(materialize(probability_counts(scored)))


def cumulated_counts(counts: DataFrame) -> DataFrame:
    """The counts with ``cb`` and ``cg``, the run's bads and goods at this probability or above, and its totals ``B`` and ``G``."""
    totals = counts.groupBy("run_id").agg(F.sum("bads").alias("B"), F.sum("goods").alias("G"))
    cum = running_totals(counts, ["run_id"], [-F.col("prob_bad")], {"cb": F.col("bads"), "cg": F.col("goods")})
    return cum.join(bounded_broadcast(totals), "run_id")


def roc_from_counts(counts: DataFrame) -> DataFrame:
    return roc_from_cumulated(cumulated_counts(counts))


def roc_from_cumulated(cum: DataFrame) -> DataFrame:
    return cum.select(
        "run_id",
        F.col("prob_bad").alias("threshold"),
        safe_div(F.col("cb"), F.col("B")).alias("tpr"),
        safe_div(F.col("cg"), F.col("G")).alias("fpr"),
    )


def auc_from_counts(counts: DataFrame, order: Column) -> DataFrame:
    """Mann-Whitney AUC: share of (bad, good) pairs ranked right, ties counting one half."""
    cum = running_totals(counts, ["run_id"], [order], {"cg": F.col("goods")})
    return _auc(cum, F.col("cg") - F.col("goods"))


def _auc(counts: DataFrame, goods_below: Column) -> DataFrame:
    part = F.col("bads").cast("double") * (goods_below + 0.5 * F.col("goods"))
    agg = counts.groupBy("run_id").agg(
        F.sum("bads").alias("n_bad"), F.sum("goods").alias("n_good"), F.sum(part).alias("wins")
    )
    return agg.select(
        "run_id",
        F.col("n_bad").cast("long").alias("n_bad"),
        F.col("n_good").cast("long").alias("n_good"),
        F.when((F.col("n_bad") > 0) & (F.col("n_good") > 0), F.col("wins") / F.col("n_bad").cast("double") / F.col("n_good")).alias("auc"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per run."""
    return auc_from_counts(materialize(probability_counts(scored)), F.col("prob_bad"))


def approx_roc_auc(scored: DataFrame, bins: int = 100000) -> DataFrame:
    """AUC from probabilities rounded into ``bins`` equal-width bins on [0, 1].

    The summary holds at most ``bins`` rows per run whatever the table size;
    only pairs falling into the same bin are counted as ties.
    """
    b = F.least(F.greatest(F.floor(F.col("prob_bad") * bins), F.lit(0)), F.lit(bins - 1)).cast("long")
    counts = scored.withColumn("bin", b).groupBy("run_id", "bin").agg(
        F.count_if(F.col("label") == 1).alias("bads"), F.count_if(F.col("label") == 0).alias("goods")
    )
    return auc_from_counts(counts, F.col("bin"))


def ks_statistic(roc: DataFrame) -> DataFrame:
    """Largest TPR - FPR per run, with the largest threshold reaching it."""
    gap = roc.where(F.col("tpr").isNotNull() & F.col("fpr").isNotNull()).withColumn("d", F.col("tpr") - F.col("fpr"))
    best = gap.groupBy("run_id").agg(F.max(F.struct("d", "threshold")).alias("best"))
    return best.select(
        "run_id", F.greatest(F.col("best.d"), F.lit(0.0)).alias("ks"), F.col("best.threshold").alias("ks_threshold")
    )


def decile_ranks(scored: DataFrame, groups: int = DECILES) -> DataFrame:
    """Rank rows by descending probability (ties by id, then time) and assign risk buckets."""
    ranked = global_rank(scored, ["run_id"], [-F.col("prob_bad"), F.col("application_id"), F.col("scored_at")])
    sizes = scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("__n"))
    out = ranked.join(sizes, "run_id")
    bucket = (F.floor(F.lit(groups) * (F.col("rank") - 1) / F.col("__n")) + 1).cast("int")
    return out.withColumn("bucket", bucket).drop("__n")


def decile_counts(scored: DataFrame, cum: DataFrame, groups: int = DECILES) -> DataFrame:
    """Rows and bads per run and risk bucket of ``decile_ranks``, from the cumulated counts of ``scored``.

    Rows of equal probability mostly share a bucket, and are counted together.
    Only those that a bucket's end falls among are ranked one by one.
    """
    last, size = F.col("cb") + F.col("cg"), F.col("B") + F.col("G")

    def bucket(rank: Column, n: Column) -> Column:
        return (F.floor(F.lit(groups) * (rank - 1) / n) + 1).cast("int")

    first = last - F.col("bads") - F.col("goods") + 1
    placed = cum.withColumns({"bucket": bucket(first, size), "__last": bucket(last, size), "__before": first - 1, "__n": size})
    whole = placed.where("bucket = __last").select("run_id", "bucket", (F.col("bads") + F.col("goods")).alias("rows"), "bads")
    cut = materialize(placed.where("bucket < __last").select("run_id", "prob_bad", "__before", "__n"))
    tied = scored.select("run_id", "prob_bad", "application_id", "scored_at", "label").join(bounded_broadcast(cut), ["run_id", "prob_bad"])
    ranked = global_rank(materialize(tied), ["run_id", "prob_bad"], [F.col("application_id"), F.col("scored_at")])
    single = ranked.select(
        "run_id", bucket(F.col("__before") + F.col("rank"), F.col("__n")).alias("bucket"),
        F.lit(1).cast("long").alias("rows"), (F.col("label") == 1).cast("long").alias("bads"),
    )
    return whole.unionByName(single).groupBy("run_id", "bucket").agg(F.sum("rows").alias("rows"), F.sum("bads").alias("bads"))


def gain_lift_table(scored: DataFrame, groups: int = DECILES) -> DataFrame:
    """Rows, bads, cumulative bads, gain and lift per decile of descending probability."""
    cum = materialize(cumulated_counts(materialize(probability_counts(scored))))
    return gain_from_buckets(decile_counts(scored, cum, groups), groups)


def gain_from_buckets(buckets: DataFrame, groups: int = DECILES) -> DataFrame:
    run = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("run_id")
    out = buckets.withColumns(
        {"cum_bads": F.sum("bads").over(run), "__B": F.sum("bads").over(total)}
    )
    gain = safe_div(100 * F.col("cum_bads"), F.col("__B"))
    return out.select(
        "run_id", "bucket",
        F.col("rows").cast("long").alias("rows"),
        F.col("bads").cast("long").alias("bads"),
        F.col("cum_bads").cast("long").alias("cum_bads"),
        gain.alias("gain"),
        (gain / (F.lit(100.0 / groups) * F.col("bucket"))).alias("lift"),
    )


def model_comparison(scored: DataFrame, runs: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Leaderboard of runs: AUC, KS, top-decile gain and cutoff metrics, best AUC first."""
    counts = materialize(probability_counts(scored))
    reached = F.col("prob_bad") >= F.lit(cutoff)
    confusion = counts.groupBy("run_id").agg(
        *[
            F.coalesce(F.sum(F.when(side, F.col(n))), F.lit(0)).alias(name)
            for name, side, n in (("tp", reached, "bads"), ("fn", ~reached, "bads"), ("tn", ~reached, "goods"), ("fp", reached, "goods"))
        ]
    )
    metrics = metrics_from_counts(confusion).select("run_id", "n", "accuracy", "sensitivity", "specificity")
    cum = materialize(cumulated_counts(counts))
    auc = _auc(cum, F.col("G") - F.col("cg")).select("run_id", "auc")
    ks = ks_statistic(roc_from_cumulated(cum)).select("run_id", "ks")
    top = gain_from_buckets(decile_counts(scored, cum)).where(F.col("bucket") == 1).select("run_id", F.col("gain").alias("top_decile_gain"))
    joined = (
        metrics.join(auc, "run_id", "left")
        .join(ks, "run_id", "left")
        .join(top, "run_id", "left")
        .join(runs.select("run_id", "model_type"), "run_id", "left")
    )
    rank = F.row_number().over(Window.orderBy(F.col("auc").desc_nulls_last(), F.col("run_id").asc()))
    return joined.select(
        "run_id", "model_type", "n", "auc", "ks", "top_decile_gain", "accuracy", "sensitivity", "specificity",
        rank.cast("int").alias("rank"),
    )


def numeric_summary(scores: DataFrame, by: str = "run_id", value: str = "prob_bad") -> DataFrame:
    """n, min, quartiles, mean and max of a value per group, quartiles exact and interpolated."""
    rows = scores.where(F.col(value).isNotNull())
    simple = rows.groupBy(by).agg(F.min(value).alias("min"), F.avg(value).alias("mean"), F.max(value).alias("max"))
    q = exact_quantiles(rows.select(by, value), [by], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.join(simple, by).select(
        by, F.col("n").cast("long").alias("n"), "min", "q1", "median", "mean", "q3", "max"
    )
