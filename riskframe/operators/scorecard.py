"""From default probabilities to scores, decisions and expected loss.

A score is offset + factor * ln(good odds) with factor = pdo / ln 2 and
offset = base - factor * ln(base odds): 400 points at odds of 10 to 1 and
20 more points per doubling of the odds.  Decisions reject when the
probability of default reaches the policy cutoff.  Everything here is a
projection or one aggregation, so it runs on batch and streaming frames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.stats import clip_prob, safe_div

BASE_SCORE = 400.0
BASE_ODDS = 10.0
PDO = 20.0
PD_CUTOFF = 0.049
LGD = 0.7


def odds(p: Column) -> Column:
    q = clip_prob(p)
    return (F.lit(1.0) - q) / q


def score_of(p: Column, base: float = BASE_SCORE, base_odds: float = BASE_ODDS, pdo: float = PDO) -> Column:
    """Unrounded application score of a default probability; higher is safer."""
    factor = pdo / math.log(2.0)
    offset = base - factor * math.log(base_odds)
    return F.lit(offset) + F.lit(factor) * F.log(odds(p))


def score_value(p: float, base: float = BASE_SCORE, base_odds: float = BASE_ODDS, pdo: float = PDO) -> float:
    factor = pdo / math.log(2.0)
    return base - factor * math.log(base_odds) + factor * math.log((1.0 - p) / p)


def group_points(
    woe: float, estimate: float, intercept: float, groups: int, base: float = BASE_SCORE, base_odds: float = BASE_ODDS, pdo: float = PDO
) -> float:
    """Points of one WOE group in a model of ``groups`` variables; an application's points add up to its score."""
    factor = pdo / math.log(2.0)
    offset = base - factor * math.log(base_odds)
    return (offset - factor * intercept) / groups - factor * estimate * woe


def decision(p: Column, cutoff: float = PD_CUTOFF) -> Column:
    return F.when(p >= F.lit(cutoff), F.lit("reject")).when(p.isNotNull(), F.lit("approve"))


def good_odds(rows: DataFrame) -> DataFrame:
    q = clip_prob(F.col("prob_bad"))
    return rows.select(
        "application_id", "prob_bad",
        (F.lit(1.0) - q).alias("p_good"),
        odds(F.col("prob_bad")).alias("odds"),
        F.log(odds(F.col("prob_bad"))).alias("ln_odds"),
    )


def application_score(rows: DataFrame) -> DataFrame:
    return rows.select("application_id", "prob_bad", score_of(F.col("prob_bad")).alias("score"))


def score_cutoff(rows: DataFrame, pd_cutoff: float = PD_CUTOFF) -> DataFrame:
    cut = score_value(pd_cutoff)
    agg = rows.agg(
        F.count_if(F.col("prob_bad") <= F.lit(pd_cutoff)).alias("n_at_or_above"), F.count(F.lit(1)).alias("n_all")
    )
    return agg.select(
        F.lit(cut).alias("cut_score"),
        F.col("n_at_or_above").cast("long").alias("n_at_or_above"),
        F.col("n_all").cast("long").alias("n_all"),
        safe_div(F.col("n_at_or_above"), F.col("n_all")).alias("share"),
    )


def score_distribution(rows: DataFrame, width: float = 10.0) -> DataFrame:
    """Counts, mean odds and score range per right-closed score band and label."""
    s = score_of(F.col("prob_bad"))
    banded = rows.select(
        "label",
        s.alias("score"),
        odds(F.col("prob_bad")).alias("odds"),
        (F.ceil(s / width - 0.5) * width).cast("double").alias("band_center"),
    )
    return banded.groupBy("band_center", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("odds").alias("mean_odds"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def misclassification_rate(labelled: DataFrame, pd_cutoff: float = PD_CUTOFF, by: Sequence[str] = ()) -> DataFrame:
    wrong = (F.col("prob_bad") >= F.lit(pd_cutoff)) != (F.col("label") == 1)
    agg = labelled.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(wrong).alias("misclassified"))
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        F.col("misclassified").cast("long").alias("misclassified"),
        safe_div(100 * F.col("misclassified"), F.col("n")).alias("pct"),
    )


def expected_loss(rows: DataFrame, lgd: float = LGD) -> DataFrame:
    """Per application: PD x raw outstanding balance (EAD) x LGD."""
    return rows.select(
        "application_id", "label", "prob_bad",
        F.col("ead").cast("long").alias("ead"),
        (F.col("prob_bad") * F.col("ead") * F.lit(lgd)).alias("el"),
    )


def portfolio_loss(losses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    agg = losses.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("el"), F.lit(0.0)).alias("total_el"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("el"))), F.lit(0.0)).alias("defaulter_el"),
        F.count_if(F.col("el").isNull()).alias("n_missing_ead"),
    )
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        F.col("total_el").cast("double").alias("total_el"),
        F.col("defaulter_el").cast("double").alias("defaulter_el"),
        F.col("n_missing_ead").cast("long").alias("n_missing_ead"),
    )


def approval_rates(rows: DataFrame, pd_cutoff: float = PD_CUTOFF, by: Sequence[str] = ()) -> DataFrame:
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prob_bad") >= F.lit(pd_cutoff)).alias("rejected")
    )
    rate = safe_div(F.col("rejected"), F.col("n"))
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        F.col("rejected").cast("long").alias("rejected"),
        rate.alias("reject_rate"),
        (F.lit(1.0) - rate).alias("approval_rate"),
    )


def loss_avoided(losses: DataFrame, pd_cutoff: float = PD_CUTOFF, lgd: float = LGD, by: Sequence[str] = ()) -> DataFrame:
    """Average loss per default, loss avoided and remaining, goods lost and bads approved at the cutoff."""
    rows = losses.where(F.col("label").isNotNull())
    bad = F.col("label") == 1
    rejected = F.col("prob_bad") >= F.lit(pd_cutoff)
    loss = F.when(bad & F.col("ead").isNotNull(), F.lit(lgd) * F.col("ead"))
    agg = rows.groupBy(*by).agg(
        F.count_if(bad).alias("defaults"),
        F.avg(loss).alias("avg_loss_per_default"),
        F.coalesce(F.sum(F.when(rejected, loss)), F.lit(0.0)).alias("loss_avoided"),
        F.coalesce(F.sum(F.when(~rejected, loss)), F.lit(0.0)).alias("loss_remaining"),
        F.count_if(rejected & (F.col("label") == 0)).alias("goods_lost"),
        F.count_if(~rejected & bad).alias("bads_approved"),
    )
    return agg.select(
        *by,
        F.col("defaults").cast("long").alias("defaults"),
        F.col("avg_loss_per_default").cast("double").alias("avg_loss_per_default"),
        F.col("loss_avoided").cast("double").alias("loss_avoided"),
        F.col("loss_remaining").cast("double").alias("loss_remaining"),
        F.col("goods_lost").cast("long").alias("goods_lost"),
        F.col("bads_approved").cast("long").alias("bads_approved"),
    )


def decision_summary(rows: DataFrame, pd_cutoff: float = PD_CUTOFF, lgd: float = LGD) -> DataFrame:
    """Per run: approval rate, misclassified share of the labelled rows, expected loss and loss avoided."""
    labelled, bad = F.col("label").isNotNull(), F.col("label") == 1
    rejected = F.col("prob_bad") >= F.lit(pd_cutoff)
    el = F.col("prob_bad") * F.col("ead") * F.lit(lgd)
    sums = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(rejected != bad).alias("wrong"),
        F.coalesce(F.sum(el), F.lit(0.0)).alias("total_el"),
        F.coalesce(F.sum(F.when(bad, el)), F.lit(0.0)).alias("defaulter_el"),
        F.coalesce(F.sum(F.when(bad & rejected, F.lit(lgd) * F.col("ead"))), F.lit(0.0)).alias("avoided"),
    )
    return sums.select(
        "run_id",
        "n",
        (F.lit(1.0) - safe_div(F.col("rejected"), F.col("n"))).alias("approval_rate"),
        safe_div(100 * F.col("wrong"), F.col("labelled")).alias("misclassified_pct"),
        "total_el",
        "defaulter_el",
        F.col("avoided").alias("loss_avoided"),
    )
