"""Watching a scorecard in use: score shifts, and what another model or another segment would decide."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.joins import bounded_broadcast
from riskframe.functions.quantiles import values_at_rank_exprs
from riskframe.functions.stats import safe_div
from riskframe.operators.scorecard import LGD, PD_CUTOFF
from riskframe.session import materialize

SCORE_BINS = 10
#: Shares below this count as this much, so that an empty bin does not make the index infinite.
LEAST_SHARE = 0.0001


def utc_month(time: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.expr(f"date_from_unix_date(cast(floor(unix_micros({time}) / 86400000000) as int))")
    return F.trunc(day, "month")


def latest_probability(scores: DataFrame) -> DataFrame:
    """(run_id, application_id, prob_bad): the last scored probability, of equally late ones the highest."""
    known = scores.where(F.col("prob_bad").isNotNull())
    last = known.groupBy("run_id", "application_id").agg(F.max(F.struct("scored_at", "prob_bad")).alias("last"))
    return last.select("run_id", "application_id", F.col("last.prob_bad").alias("prob_bad"))


def population_stability(rows: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """(run_id, month, n_training, n_window, psi) from rows (run_id, prob_bad, label, loaded_at, trained_at).

    A run's labelled applications from before its training give the bins, cut
    at their deciles; those loaded later are compared with them month by
    month.  Only counts per run, month and bin are kept after one aggregation.
    """
    early = F.col("loaded_at") < F.col("trained_at")
    training = rows.where(early & F.col("label").isNotNull())
    ranks = {f"c{j}": F.ceil(F.lit(j) * F.col("n") / bins) for j in range(1, bins)} | {"least": F.lit(1)}
    found = values_at_rank_exprs(training, ["run_id"], "prob_bad", ranks)
    cuts = found.groupBy("run_id").agg(
        F.array_sort(F.collect_set("value")).alias("values"), F.max(F.when(F.col("name") == "least", F.col("value"))).alias("least")
    ).select("run_id", F.filter("values", lambda v: v > F.col("least")).alias("cuts"))
    cuts = materialize(cuts)  # one row per run, read by two joins
    placed = (
        rows.where(~early | F.col("label").isNotNull())
        .join(bounded_broadcast(cuts), "run_id", "left")
        .select(
            "run_id",
            F.when(~early, utc_month("loaded_at")).alias("month"),
            F.coalesce(F.size(F.filter("cuts", lambda c: c <= F.col("prob_bad"))), F.lit(0)).alias("bin"),
        )
        .groupBy("run_id", "month", "bin")
        .agg(F.count("*").alias("n"))
    )
    counts = placed.groupBy("run_id", "month").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("in_bin"), F.sum("n").alias("n")
    )
    before = counts.where("month is null").select("run_id", F.col("in_bin").alias("train_bin"), F.col("n").alias("n_training"))
    share = lambda held, total, b: F.greatest(F.coalesce(F.try_element_at(held, b), F.lit(0)) / F.col(total), F.lit(LEAST_SHARE))
    parts = F.transform(
        F.sequence(F.lit(0), F.size("cuts")),
        lambda b: (share(F.col("in_bin"), "n", b) - share(F.col("train_bin"), "n_training", b))
        * F.log(share(F.col("in_bin"), "n", b) / share(F.col("train_bin"), "n_training", b)),
    )
    return (
        counts.where("month is not null")
        .join(before, "run_id", "left")
        .join(cuts, "run_id", "left")
        .select(
            "run_id",
            "month",
            F.coalesce("n_training", F.lit(0)).cast("long").alias("n_training"),
            F.col("n").cast("long").alias("n_window"),
            F.when(F.col("n_training") > 0, F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)).alias("psi"),
        )
    )


def swap_sets(latest: DataFrame, outcomes: DataFrame, final_run: str, pd_cutoff: float = PD_CUTOFF, lgd: float = LGD) -> DataFrame:
    """Per other run, the applications on which it and the final run agree or differ, with defaults and losses.

    ``latest`` holds one probability per run and application, ``outcomes``
    (application_id, label, ead) one row per application.  All four pairs of
    decisions are listed for each run that shares an application.
    """
    rejected = F.col("prob_bad") >= F.lit(pd_cutoff)
    final = latest.where(F.col("run_id") == final_run).select("application_id", rejected.alias("final_rejects"))
    known = final.join(outcomes.where(F.col("label").isNotNull()), "application_id")
    both = latest.where(F.col("run_id") != final_run).select("run_id", "application_id", rejected.alias("run_rejects")).join(known, "application_id")
    bad = F.col("label") == 1
    sums, cells = [], []
    for i, (f, r) in enumerate(((False, False), (False, True), (True, False), (True, True))):
        here = (F.col("final_rejects") == f) & (F.col("run_rejects") == r)
        sums += [
            F.count_if(here).alias(f"n{i}"),
            F.count_if(here & bad).alias(f"b{i}"),
            F.coalesce(F.sum(F.when(here & bad, F.lit(lgd) * F.coalesce("ead", F.lit(0)))), F.lit(0.0)).alias(f"l{i}"),
        ]
        name = lambda rejects: F.lit("reject" if rejects else "approve")
        cells.append(
            F.struct(
                name(f).alias("final_decision"), name(r).alias("run_decision"), F.col(f"n{i}").alias("n"), F.col(f"b{i}").alias("bads"),
                safe_div(F.col(f"b{i}"), F.col(f"n{i}")).alias("bad_rate"), F.col(f"l{i}").cast("double").alias("default_loss"),
            )
        )
    return both.groupBy("run_id").agg(*sums).select("run_id", F.explode(F.array(*cells)).alias("c")).select("run_id", "c.*")


def risk_segments(clean: DataFrame, probabilities: DataFrame, dpd_columns: list[str], pd_cutoff: float = PD_CUTOFF) -> DataFrame:
    """Defaulters, late payers who recovered and punctual payers: their means and how many would be approved."""
    late = F.greatest(*[F.coalesce(c, F.lit(0)) for c in dpd_columns]) > 0
    segment = F.when(F.col("label") == 1, "high_risk").when((F.col("label") == 0) & late, "medium_risk").otherwise("low_risk")
    rejected = F.col("prob_bad") >= F.lit(pd_cutoff)
    sums = (
        clean.join(probabilities.select("application_id", "prob_bad"), "application_id", "left")
        .groupBy(segment.alias("segment"))
        .agg(
            F.count("*").alias("n"),
            F.avg("income").alias("mean_income"),
            F.avg("outstanding_balance").alias("mean_balance"),
            F.avg("cc_util_12m").alias("mean_cc_util"),
            F.count_if(~rejected).alias("approved"),
            F.count_if(rejected).alias("rejected"),
            F.coalesce(F.sum(F.when(rejected, F.col("outstanding_balance"))), F.lit(0)).cast("long").alias("rejected_balance"),
        )
    )
    total = sums.agg(F.sum("n").alias("total"))
    return sums.join(F.broadcast(total)).select(  # one row
        "segment", "n", (F.col("n") / F.col("total")).alias("share"), "mean_income", "mean_balance", "mean_cc_util", "approved", "rejected",
        safe_div(F.col("approved"), F.col("approved") + F.col("rejected")).alias("approval_rate"), "rejected_balance",
    )


def plain_level(column: str) -> Column:
    """A text level in lower case without outer white space; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(column, r"^\s+|\s+$", "")), F.lit(""))


def approval_gaps(rows: DataFrame, groups: Mapping[str, Column], pd_cutoff: float = PD_CUTOFF) -> DataFrame:
    """Approval rates per level of every attribute in ``groups``, over all rows and over the good ones.

    ``impact_ratio`` compares a level with the attribute's most frequent known
    level (of equally frequent ones, the first by name).  It is null where
    that level is never approved, or no level is known.
    """
    approved, good = F.col("prob_bad") < F.lit(pd_cutoff), F.col("label") == 0
    pairs = [F.struct(F.lit(name).alias("attribute"), level.alias("level")) for name, level in groups.items()]
    counts = rows.select("prob_bad", "label", F.inline(F.array(*pairs))).groupBy("attribute", "level").agg(
        F.count("*").alias("n"), F.count_if(approved).alias("approved"), F.count_if(good).alias("goods"), F.count_if(approved & good).alias("approved_goods")
    )
    rates = materialize(counts.withColumn("approval_rate", F.col("approved") / F.col("n")))
    usual = rates.where("level is not null").groupBy("attribute").agg(F.min_by("approval_rate", F.struct(-F.col("n"), "level")).alias("usual_rate"))
    return rates.join(F.broadcast(usual), "attribute", "left").select(
        "attribute", "level", "n", "approved", "approval_rate", "goods",
        safe_div(F.col("approved_goods"), F.col("goods")).alias("good_approval_rate"),
        safe_div(F.col("approval_rate"), F.col("usual_rate")).alias("impact_ratio"),
    )
