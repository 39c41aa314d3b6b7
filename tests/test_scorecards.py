"""Scorecards in use: new applicants, later applications, coarse groups and shifted populations, on made-up applications."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import binning, scorecard
from riskframe.operators.deployed import Scorecard
from riskframe.operators.quality import first_loaded
from riskframe.plans import scorecards
from riskframe.plans.applications import clean_table
from riskframe.sources.tables import SCHEMAS, read_applicants, read_bin_plan, read_runs

START = dt.datetime(2024, 1, 5)


def applicant(i, label, load_seq=None, **changes):
    loaded = START + dt.timedelta(days=i % 90)
    row = {
        "application_id": i, "age": 30 + i % 20, "gender": "FM"[i % 2], "marital_status": "Single", "dependents": i % 4, "income": 20.0 + i % 9,
        "education": "Masters", "profession": "SAL", "residence_type": "Rented", "months_residence": 10, "months_company": 20,
        "label": label, "received_at": loaded, "loaded_at": loaded, "load_seq": i if load_seq is None else load_seq,
    }
    return tuple((row | changes)[f] for f in SCHEMAS["applicants"].names)


def report(i, late, load_seq=None, **changes):
    row = dict.fromkeys(SCHEMAS["bureau_reports"].names, 0) | {
        "application_id": i, "dpd30_12m": late, "cc_util_12m": 10 * (late + i % 3), "trades_12m": late + i % 5, "inquiries_12m": i % 7,
        "outstanding_balance": 1000 * i, "label": 0, "pulled_at": START, "load_seq": i if load_seq is None else load_seq,
    }
    return tuple((row | changes)[f] for f in SCHEMAS["bureau_reports"].names)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(2)
    late = [draw.choice([0, 0, 0, 1, 2, 5]) for _ in range(900)]
    people = [applicant(i, int(draw.random() < 0.05 + 0.12 * late[i])) for i in range(900)]
    reports = [report(i, late[i]) for i in range(900)]
    # Without an outcome: 1000 twice, the later copy labelled; 1001 without a report; 1002 with missing values and odd text;
    # 1003 with a second report that must not count.  1004 is labelled first, so it is no new applicant.
    people += [applicant(1000, None), applicant(1000, 1, 5000), applicant(1001, None), applicant(1002, None, age=-3, gender=None, profession="?")]
    people += [applicant(1003, None), applicant(1004, 0), applicant(1004, None, 5001)]
    reports += [report(1000, 5, label=None), report(1002, 0, dpd30_12m=None, cc_util_12m=None), report(1003, 0), report(1003, 5, 6000), report(1004, 0)]
    plan = [("dpd30_12m", 1, None, 1.0, None), ("dpd30_12m", 2, 1.0, None, None), ("cc_util_12m", 1, None, 20.0, None)]
    plan += [("cc_util_12m", 2, 15.0, None, None), ("trades_12m", 1, None, None, None), ("gender", 3, None, None, "F"), ("gender", 4, None, None, None)]
    runs = [("lr_full_final", "logistic", [], None, 1, "", START + dt.timedelta(days=60), None)]
    path = str(tmp_path_factory.mktemp("cards"))
    for name, rows in {"applicants": people, "bureau_reports": reports, "bin_plan": plan, "model_runs": runs}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_every_applicant_without_outcome_is_decided_once(spark, folder):
    got = {r.application_id: r for r in scorecards.new_application_decisions(spark, folder).collect()}
    assert sorted(got) == [1000, 1001, 1002, 1003]
    assert not clean_table(spark, folder).where(F.col("application_id").isin(list(got))).collect()
    assert tuple(got[1001])[1:] == (None, None, None)
    assert got[1003].prob_bad < got[1000].prob_bad and got[1000].decision == "reject"
    for i in (1000, 1002, 1003):
        assert math.isclose(got[i].score, scorecard.score_value(got[i].prob_bad))
        assert got[i].decision == ("reject" if got[i].prob_bad >= 0.049 else "approve")


def test_a_saved_scorecard_decides_as_written(spark, folder, tmp_path):
    bins = spark.createDataFrame(
        [("dpd30_12m", 1, None, 1.0, None, False, -1.0), ("dpd30_12m", 2, 1.0, None, None, False, 2.0), ("gender", 1, None, None, "F", False, 0.5)],
        "variable string, bin_no int, lower double, upper double, level string, is_null_bin boolean, woe double",
    )
    terms = spark.createDataFrame([("intercept", -3.0), ("woe_dpd30_12m", 1.0), ("woe_gender", 2.0), ("woe_age", None)], "term string, estimate double")
    Scorecard(bins, terms).save(f"{tmp_path}/card")
    got = {r.application_id: r.prob_bad for r in scorecards.new_application_decisions(spark, folder, f"{tmp_path}/card").collect()}
    logit = {1000: -3 + 2 + 1, 1002: -3 + 0 + 0, 1003: -3 - 1 + 0}
    assert got.pop(1001) is None
    assert got == pytest.approx({i: 1 / (1 + math.exp(-x)) for i, x in logit.items()})
    with pytest.raises(ValueError, match="dpd30_12m"):
        Scorecard.load(spark, f"{tmp_path}/card").score(read_applicants(spark, folder), ["application_id"])


def test_rejected_applicants_learn_what_each_measure_cost_them(spark, folder, tmp_path):
    bins = spark.createDataFrame(
        [("dpd30_12m", 1, None, 1.0, None, False, -1.0), ("dpd30_12m", 2, 1.0, None, None, False, 2.0), ("gender", 1, None, None, "F", False, 0.5), ("gender", 2, None, None, "M", False, -0.5)],
        "variable string, bin_no int, lower double, upper double, level string, is_null_bin boolean, woe double",
    )
    terms = spark.createDataFrame([("intercept", -2.9), ("woe_dpd30_12m", 1.0), ("woe_gender", 4.0), ("woe_age", None)], "term string, estimate double")
    Scorecard(bins, terms).save(f"{tmp_path}/card")
    decided = {r.application_id: r for r in scorecards.new_application_decisions(spark, folder, f"{tmp_path}/card").collect()}
    got = scorecards.rejection_reasons(spark, folder, f"{tmp_path}/card").orderBy("application_id", "rank").collect()
    assert {r.application_id for r in got} == {i for i, r in decided.items() if r.decision == "reject"} == {1000, 1002}
    point = 20 / math.log(2)
    first = [(r.variable, r.value, r.rank) for r in got if r.application_id == 1000]
    assert first == [("gender", "F", 1), ("dpd30_12m", "5", 2), ("age", "30", 3)]
    assert [r.points_lost / point for r in got if r.application_id == 1000] == pytest.approx([4, 3, 0])
    assert [(r.variable, r.value) for r in got if r.application_id == 1002] == [("gender", None), ("dpd30_12m", None), ("age", "-3")]
    best = scorecard.score_value(1 / (1 + math.exp(2.9 + 1 + 2)))
    for i in (1000, 1002):
        assert math.isclose(sum(r.points_lost for r in got if r.application_id == i), best - decided[i].score)


def test_split_by_time_is_exact_and_breaks_ties_by_id(spark):
    rows = spark.createDataFrame([(i, START) for i in (4, 1, 3)] + [(2, START - dt.timedelta(1)), (0, START + dt.timedelta(1))], "application_id long, loaded_at timestamp")
    samples = {r.application_id: r.sample for r in scorecards.split_by_time(rows, 0.7).collect()}  # 3.5 rows, rounded up
    assert samples == {2: "train", 1: "train", 3: "train", 4: "train", 0: "test"}
    assert scorecards.split_by_time(spark.range(45).withColumn("loaded_at", F.lit(START)).withColumnRenamed("id", "application_id")).where("sample = 'train'").count() == 32


def test_monthly_performance(spark):
    rows = [("test", dt.datetime(2024, 3, 31, 23, 59), 1, 0.9), ("test", dt.datetime(2024, 3, 1), 0, 0.1), ("test", dt.datetime(2024, 4, 1), 0, 0.5)]
    got = {r.month: tuple(r)[2:] for r in scorecards.monthly_performance(spark.createDataFrame(rows, "sample string, loaded_at timestamp, label int, prob_bad double")).collect()}
    assert got[dt.date(2024, 3, 1)] == (2, 1, 0.5, 0.5, 1.0, 1.0)
    assert got[dt.date(2024, 4, 1)] == (1, 0, 0.0, 0.5, None, None)
    assert got[None][:2] == (3, 1) and got[None][4:] == (1.0, 1.0)


def test_out_of_time_validation_covers_all_rows(spark, folder):
    got = scorecards.out_of_time_validation(spark, folder).collect()
    n = clean_table(spark, folder).count()
    whole = {r.sample: r for r in got if r.month is None}
    assert whole["train"].n == math.floor(0.7 * n + 0.5) and whole["train"].n + whole["test"].n == n
    assert all(sum(r.n for r in got if r.sample == s and r.month) == whole[s].n for s in whole)
    assert math.isclose(whole["train"].mean_prob, whole["train"].bad_rate, abs_tol=1e-6)  # a property of logistic fits with an intercept
    assert whole["test"].auc > 0.6


def test_points_of_the_groups_add_up_to_the_score(spark, folder):
    variables = ("dpd30_12m", "cc_util_12m", "trades_12m", "gender")
    points = scorecards.coarse_scorecard_build(spark, folder, variables).collect()
    held = {(r.variable, r.group_no): r for r in points}
    # Utilisation from 15 to under 20 belongs to two groups, and no trade count to any: both are null groups.
    assert {k for k in held if k[0] != "gender"} == {("dpd30_12m", 1), ("dpd30_12m", 2), ("cc_util_12m", 1), ("cc_util_12m", 2), ("trades_12m", None)}
    rows = clean_table(spark, folder)
    own = {v: [r.asDict() for r in read_bin_plan(spark, folder).where(F.col("variable") == v).collect()] for v in variables}
    placed = rows.select(*[binning.planned_group(F.col(v), own[v], v == "gender").alias(v) for v in variables]).collect()
    assert all(sum(r[v] == g for r in placed) == row.n for (v, g), row in held.items())
    estimate = {r.variable: r.estimate for r in points}
    total = sum(sum(held[v, r[v]].points for v in variables) for r in placed)
    # The model's own probabilities sum to the number of bads; undo the score of each row to check it.
    factor, offset = 20 / math.log(2), 400 - 20 / math.log(2) * math.log(10)
    odds = [(sum(held[v, r[v]].points for v in variables) - offset) / factor for r in placed]
    assert math.isclose(sum(1 / (1 + math.exp(x)) for x in odds), rows.where("label = 1").count(), rel_tol=1e-6)
    assert estimate["trades_12m"] == 0.0 and math.isfinite(total)


def test_a_group_can_take_the_woe_of_a_fine_bin(spark, folder):
    plain = {(r.variable, r.group_no): r.woe for r in scorecards.coarse_scorecard_build(spark, folder, ("dpd30_12m",)).collect()}
    fine = scorecards.clean_woe_table(spark, folder).where("variable = 'dpd30_12m' and bin_no = 3").first().woe
    chosen = {(r.variable, r.group_no): r.woe for r in scorecards.coarse_scorecard_build(spark, folder, ("dpd30_12m",), {("dpd30_12m", 2): 3}).collect()}
    assert chosen == {("dpd30_12m", 1): plain["dpd30_12m", 1], ("dpd30_12m", 2): fine} and fine != plain["dpd30_12m", 2]
    with pytest.raises(ValueError, match="no group 9"):
        scorecards.coarse_scorecard_build(spark, folder, ("dpd30_12m",), {("dpd30_12m", 9): 3})


def test_planned_groups_match_the_pooled_counts(spark):
    plan = [("x", 1, None, 2.0, None), ("x", 2, 2.0, 5.0, None), ("x", 3, 4.0, None, None), ("x", 4, None, None, None), ("t", 1, None, None, "a"), ("t", 2, None, None, ""), ("t", 2, None, None, "b")]
    schema = "variable string, group_no int, lower double, upper double, level string"
    rows = spark.createDataFrame([(float(i % 8) if i % 9 else None, ["a", "", "b", "B", None][i % 5], i % 2) for i in range(200)], "x double, t string, label int")
    counts = binning.value_counts(binning.stack_variables(rows, ["x"], ["t"]))
    pooled = {(r.variable, r.group_no): r.n for r in binning.coarse_classing(counts, spark.createDataFrame(plan, schema)).collect()}
    names = schema.replace(" string", "").replace(" int", "").replace(" double", "").split(", ")
    found = {}
    for v in ("x", "t"):
        own = [dict(zip(names, p, strict=True)) for p in plan if p[0] == v]
        for r in rows.groupBy(binning.planned_group(F.col(v), own, v == "t").alias("g")).count().collect():
            found[v, r.g] = r["count"]
    assert found == pooled


def test_shift_of_characteristics(spark):
    base = {v: F.lit(1.0) for v in binning.NUMERIC_VARIABLES} | {v: F.lit("same") for v in binning.TEXT_VARIABLES}
    rows = spark.createDataFrame(
        [(False, i % 2, float(i % 2), "a" if i % 4 else "b") for i in range(40)] + [(True, None, 9.0, "new"), (True, 1, -9.0, "a"), (True, None, None, None)],
        "recent boolean, label int, age double, gender string",
    ).withColumns({k: v for k, v in base.items() if k not in ("age", "gender")})
    got = {(r.variable, r.bin_no): r for r in scorecards.characteristic_shift(rows).collect()}
    assert [got["age", b].n_recent for b in (1, 2, None)] == [1, 1, 1]  # outer bins take values beyond the fitted range
    unseen = got["gender", None]
    assert (unseen.n_training, unseen.n_recent, unseen.woe, unseen.training_share) == (0, 2, 0.0, 0.0)
    a = got["gender", 1]
    assert (a.n_training, a.n_recent) == (30, 1) and math.isclose(a.shift, (1 / 3 - 0.75) * a.woe)
    assert sum(r.n_training for k, r in got.items() if k[0] == "income") == 40


def test_characteristic_analysis_takes_unlabelled_recent_applications(spark, folder):
    got = scorecards.characteristic_analysis(spark, folder).where("variable = 'dpd30_12m'").agg(F.sum("n_training"), F.sum("n_recent")).first()
    trained = read_runs(spark, folder).first().trained_at
    first = first_loaded(read_applicants(spark, folder)).where("age > 0").join(spark.read.parquet(f"{folder}/bureau_reports.parquet").select("application_id").distinct(), "application_id")
    late = F.col("loaded_at") >= F.lit(trained)
    assert tuple(got) == (first.where(~late & F.col("label").isNotNull()).count(), first.where(late).count())
    with pytest.raises(ValueError, match="no run"):
        scorecards.characteristic_analysis(spark, folder, "none")
