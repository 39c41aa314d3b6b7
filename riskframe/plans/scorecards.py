"""Jobs that put a scorecard to use and test how it holds up: new applicants, later applications, coarse groups."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.ranking import global_rank
from riskframe.functions.stats import safe_div
from riskframe.operators import binning, cleaning, merge
from riskframe.operators import evaluation as ev
from riskframe.operators import logistic as lg
from riskframe.operators import scorecard as sc
from riskframe.operators.binning import NUMERIC_VARIABLES, TEXT_VARIABLES
from riskframe.operators.deployed import Scorecard
from riskframe.operators.monitoring import utc_month
from riskframe.operators.quality import first_loaded
from riskframe.plans.applications import clean_table
from riskframe.plans.evaluation import FINAL_RUN
from riskframe.plans.features import clean_counts, clean_woe_table, encode, fit_woe_encoder, woe_table_of
from riskframe.plans.models import encoded_table
from riskframe.session import materialize, run_dir, write_parquet
from riskframe.sources.tables import BUREAU_MEASURES, read_applicants, read_bin_plan, read_bureau, read_runs

#: Share of the applications, the earliest ones, on which the tested scorecard is built.
EARLY_SHARE = 0.7
#: Variables of the scorecard of coarse groups.
COARSE_VARIABLES = ("dpd30_12m", "cc_util_12m", "trades_12m", "inquiries_12m")


def build_scorecard(spark: SparkSession, data_dir: str, path: str, features=tuple(lg.DEFAULT_FEATURES)) -> None:
    """Fit bins and coefficients on all clean applications and save them in the folder ``path``."""
    patterns = materialize(lg.pattern_table(encoded_table(spark, data_dir), list(features)))
    fitted = lg.fit(patterns, list(features))
    Scorecard(clean_woe_table(spark, data_dir), lg.coefficient_frame(spark, fitted)).save(path)


def undecided_applications(applicants: DataFrame, bureau: DataFrame, util_fill: int = cleaning.UTIL_FILL) -> DataFrame:
    """Applications whose first load has no outcome, with the measures of their first bureau report.

    ``reported`` is false where there is no report.  No row is dropped; as in
    the clean table, missing card utilisation is filled.
    """
    new = first_loaded(applicants).where(F.col("label").isNull()).drop("label", "received_at", "loaded_at", "load_seq")
    reports = first_loaded(bureau).select("application_id", *BUREAU_MEASURES, F.lit(True).alias("reported"))
    rows = new.join(reports, "application_id", "left")
    return rows.withColumns(
        {"cc_util_12m": F.coalesce("cc_util_12m", F.lit(util_fill)), "reported": F.coalesce("reported", F.lit(False))}
    )


def new_application_decisions(
    spark: SparkSession, data_dir: str, scorecard: str | None = None, pd_cutoff: float = sc.PD_CUTOFF
) -> DataFrame:
    """Probability of default, score and decision of every applicant without an outcome; writes the decisions.

    ``scorecard`` is the folder of a saved scorecard.  Without one, a scorecard
    is first built on the applications that have an outcome, and saved beside
    the decisions.  Applicants without a bureau report are not decided.
    """
    out = run_dir(spark, "new_application_decisions")
    if scorecard is None:
        scorecard = f"{out}/scorecard"
        build_scorecard(spark, data_dir, scorecard)
    rows = undecided_applications(read_applicants(spark, data_dir), read_bureau(spark, data_dir))
    scored = Scorecard.load(spark, scorecard).score(rows, ["application_id", "reported"])
    known = F.when(F.col("reported"), F.col("prob_bad"))
    decided = scored.select("application_id", known.alias("prob_bad")).select(
        "application_id",
        "prob_bad",
        F.when(F.col("prob_bad").isNotNull(), sc.score_of(F.col("prob_bad"))).alias("score"),
        sc.decision(F.col("prob_bad"), pd_cutoff).alias("decision"),
    )
    return write_parquet(decided, f"{out}/decisions")


def rejection_reasons(spark: SparkSession, data_dir: str, scorecard: str | None = None, pd_cutoff: float = sc.PD_CUTOFF) -> DataFrame:
    """Why each new applicant was rejected: the score points that every measure of the scorecard cost them, most first.

    ``scorecard`` is as in ``new_application_decisions``.
    """
    if scorecard is None:
        scorecard = f"{run_dir(spark, 'rejection_reasons')}/scorecard"
        build_scorecard(spark, data_dir, scorecard)
    rejected = new_application_decisions(spark, data_dir, scorecard, pd_cutoff).where("decision = 'reject'").select("application_id")
    rows = undecided_applications(read_applicants(spark, data_dir), read_bureau(spark, data_dir))
    return Scorecard.load(spark, scorecard).points_lost(rows.join(rejected, "application_id", "left_semi"))


def split_by_time(rows: DataFrame, share: float = EARLY_SHARE) -> DataFrame:
    """The rows with ``sample``: 'train' for the earliest ``share`` by loaded_at, then application_id, and 'test' for the rest.

    The number of training rows is exact, with halves rounded up.
    """
    first = int((Decimal(str(share)) * rows.count()).quantize(Decimal(1), ROUND_HALF_UP))
    placed = global_rank(rows, [], [F.col("loaded_at"), F.col("application_id")], "place")
    return placed.withColumn("sample", F.when(F.col("place") <= first, "train").otherwise("test")).drop("place")


def monthly_performance(scored: DataFrame) -> DataFrame:
    """Default rate, mean probability, AUC and KS per sample and UTC month, and over all months (null month).

    ``scored`` holds sample, loaded_at, label and prob_bad.  AUC and KS are
    null where only one label occurs.
    """
    rows = scored.withColumn("month", F.explode(F.array(utc_month("loaded_at"), F.lit(None).cast("date"))))
    rows = materialize(rows.withColumn("run_id", F.concat_ws(" ", "sample", F.coalesce(F.col("month").cast("string"), F.lit("all")))))
    bads = F.count_if(F.col("label") == 1)
    sums = rows.groupBy("run_id", "sample", "month").agg(F.count("*").alias("n"), bads.alias("bads"), F.avg("prob_bad").alias("mean_prob"))
    counts = materialize(ev.probability_counts(rows))
    auc = ev.auc_from_counts(counts, F.col("prob_bad")).select("run_id", "auc")
    ks = ev.ks_statistic(ev.roc_from_counts(counts)).select("run_id", "ks")
    return sums.join(auc, "run_id", "left").join(ks, "run_id", "left").select(
        "sample", "month", "n", "bads", safe_div(F.col("bads"), F.col("n")).alias("bad_rate"), "mean_prob", "auc", "ks"
    )


def out_of_time_validation(spark: SparkSession, data_dir: str, share: float = EARLY_SHARE, features=tuple(lg.DEFAULT_FEATURES)) -> DataFrame:
    """How a scorecard built on the earlier applications ranks and predicts the later ones, month by month.

    Bins and coefficients come from the earlier applications alone.
    """
    loaded = read_applicants(spark, data_dir).groupBy("application_id").agg(F.min_by("loaded_at", "load_seq").alias("loaded_at"))
    rows = materialize(split_by_time(clean_table(spark, data_dir).join(loaded, "application_id"), share))
    early = rows.where("sample = 'train'")
    encoder, bins = fit_woe_encoder(early)
    fitted = lg.fit(materialize(lg.pattern_table(encode(early, encoder), list(features))), list(features))
    card = Scorecard(bins, lg.coefficient_frame(spark, fitted))
    return monthly_performance(card.score(rows, ["sample", "loaded_at", "label"]))


def coarse_scorecard_build(
    spark: SparkSession,
    data_dir: str,
    variables=COARSE_VARIABLES,
    fine_bins: Mapping[tuple[str, int | None], int] | None = None,
) -> DataFrame:
    """Score points of every planned group of the variables; the points of an application's groups add up to its score.

    Values are replaced by the WOE of their group, and a logistic model is
    fitted to them.  ``fine_bins`` maps a (variable, group_no) to the number of
    a fine bin whose WOE the group takes instead of its own.  Writes the
    encoded applications and the points.
    """
    plan = read_bin_plan(spark, data_dir).where(F.col("variable").isin(list(variables)))
    groups = binning.coarse_classing(clean_counts(spark, data_dir), plan).select("variable", "group_no", "n", "woe")
    weights = {(r.variable, r.group_no): (r.n, r.woe) for r in groups.collect()}
    for (variable, group), bin_no in (fine_bins or {}).items():
        chosen = clean_woe_table(spark, data_dir).where((F.col("variable") == variable) & (F.col("bin_no") == bin_no)).first()
        if chosen is None or (variable, group) not in weights:
            raise ValueError(f"{variable} has no group {group} or no fine bin {bin_no}")
        weights[variable, group] = weights[variable, group][0], chosen.woe

    rules = [r.asDict() for r in plan.collect()]
    own = {v: [r for r in rules if r["variable"] == v] for v in variables}
    found = {f"group_{v}": binning.planned_group(F.col(v), own[v], v in TEXT_VARIABLES) for v in variables}
    woe = {f"woe_{v}": _group_woe(v, {g: w for (name, g), (_, w) in weights.items() if name == v}) for v in variables}
    out = run_dir(spark, "coarse_scorecard_build")
    rows = clean_table(spark, data_dir).select("application_id", "label", *variables).withColumns(found)
    encoded = write_parquet(rows.select("application_id", "label", *found, *[c.alias(name) for name, c in woe.items()]), f"{out}/encoded")

    fitted = lg.fit(materialize(lg.pattern_table(encoded, list(woe))), list(woe))
    estimates = {v: fitted.estimate(f"woe_{v}") or 0.0 for v in variables}
    points = [
        (v, g, n, w, estimates[v], sc.group_points(w, estimates[v], fitted.estimate("intercept"), len(variables)))
        for (v, g), (n, w) in weights.items()
    ]
    table = spark.createDataFrame(points, "variable string, group_no int, n long, woe double, estimate double, points double")
    return write_parquet(table, f"{out}/points")


def _group_woe(variable: str, woe: Mapping[int | None, float]):
    group = F.col(f"group_{variable}")
    expr = F.when(group.isNull(), F.lit(woe.get(None, 0.0)))
    for number, value in woe.items():
        if number is not None:
            expr = expr.when(group == number, F.lit(value))
    return expr.otherwise(F.lit(0.0))


def characteristic_shift(rows: DataFrame) -> DataFrame:
    """Share of recent and of training rows in every WOE bin of every variable, and what the difference does to the risk.

    ``rows`` holds the variables, ``recent`` (boolean) and ``label``, which is
    0 or 1 in training rows.  Bins and WOE are fitted on the training rows.
    Recent values that fit no bin come under a null bin_no.
    """
    sides = rows.groupBy("recent").count().collect()
    n_all = {r["recent"]: r["count"] for r in sides}
    marked = rows.withColumn("label", F.when(F.col("recent"), F.lit(-1)).otherwise(F.col("label")))
    both = materialize(binning.value_counts(binning.stack_variables(marked, NUMERIC_VARIABLES, TEXT_VARIABLES)))
    labelled = F.col("goods") + F.col("bads")
    table = materialize(woe_table_of(both.withColumn("cnt", labelled).where("cnt > 0")))
    late = both.withColumn("cnt", F.col("cnt") - labelled).where("cnt > 0")
    fitted = table.select("variable", "bin_no", F.col("n").alias("n_training"), F.lit(0).cast("long").alias("n_recent"), "woe")
    recent = binning.place_values(late, table).select(
        "variable", "bin_no", F.lit(0).cast("long").alias("n_training"), F.col("cnt").alias("n_recent"), F.lit(None).cast("double").alias("woe")
    )
    joined = fitted.unionByName(recent).groupBy("variable", "bin_no").agg(
        F.sum("n_training").alias("n_training"), F.sum("n_recent").alias("n_recent"), F.coalesce(F.max("woe"), F.lit(0.0)).alias("woe")
    )
    shares = {
        f"{side}_share": safe_div(F.col(f"n_{side}"), F.lit(n_all.get(side == "recent", 0))) for side in ("training", "recent")
    }
    return joined.withColumns(shares).select(
        "variable", "bin_no", "n_training", "n_recent", "training_share", "recent_share", "woe",
        ((F.col("recent_share") - F.col("training_share")) * F.col("woe")).alias("shift"),
    )


def characteristic_analysis(spark: SparkSession, data_dir: str, run: str = FINAL_RUN) -> DataFrame:
    """Which variables explain a score shift: applications loaded since a run was trained against those it was trained on."""
    trained = read_runs(spark, data_dir).where(F.col("run_id") == run).select(F.unix_micros("trained_at").alias("at")).first()
    if trained is None:
        raise ValueError(f"there is no run {run}")
    merged = merge.merge_all_applications(read_applicants(spark, data_dir), read_bureau(spark, data_dir))
    rows = cleaning.valid_applications(merged).withColumn("recent", F.unix_micros("loaded_at") >= trained.at)
    return characteristic_shift(materialize(rows.where(F.col("recent") | F.col("label").isNotNull())))
