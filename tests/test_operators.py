"""Operator tests on small frames built here, including odd rows, against goldens and brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskframe.functions.quantiles import exact_quantiles
from riskframe.functions.ranking import global_rank, running_totals
from riskframe.operators import binning, cleaning, evaluation, logistic, profile, quality, registry, rollrate, scorecard, selection
from riskframe.sources import tables


def test_running_totals_sliced_matches_window(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).alias("g"), (F.rand(7) * 50).cast("int").alias("v"), F.col("id")
    )
    ours = running_totals(df, ["g"], [F.col("v"), F.col("id")], {"c": F.col("v")}, num_slices=6)
    w = Window.partitionBy("g").orderBy("v", "id").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("c2", F.sum("v").over(w))
    joined = ours.join(ref, ["g", "v", "id"])
    assert joined.count() == 5000
    assert joined.where(F.col("c") != F.col("c2")).count() == 0


def test_global_rank_descending_with_null_group(spark):
    rows = [(None if i % 7 == 0 else i % 2, float(i % 11), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, p double, k long")
    ours = global_rank(df, ["g"], [-F.col("p"), F.col("k")], num_slices=5)
    ref = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("p"), "k")))
    ranks = {r.k: (r.rank, r.r2) for r in ours.select("k", "rank").join(ref.select("k", "r2"), "k").collect()}
    assert len(ranks) == 300 and all(a == b for a, b in ranks.values())


def test_ranking_with_thousands_of_slices(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), F.col("id"))
    ranked = global_rank(df, ["g"], [F.col("id")], num_slices=2000)
    assert ranked.where(F.col("rank") == F.floor(F.col("id") / 2) + 1).count() == 3000


def test_rates_and_area_of_runs_with_billions_of_rows(spark):
    big = 4_000_000_000
    counts = spark.createDataFrame([("r", big, big, 3 * big, big)], "run_id string, tp long, fn long, tn long, fp long")
    row = evaluation.metrics_from_counts(counts).first()
    assert row.n == 6 * big and math.isclose(row.accuracy, 4 / 6) and math.isclose(row.kappa, 0.25)
    by_prob = spark.createDataFrame([("r", 0.1, big, 3 * big), ("r", 0.9, 3 * big, big)], "run_id string, prob_bad double, bads long, goods long")
    assert math.isclose(evaluation.auc_from_counts(by_prob, F.col("prob_bad")).first().auc, 0.75)


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1, 5, 2), (2, 5, 4), (3, 5, 7), (None, 5, 9)], "a int, b int, c int")
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0
    assert math.isclose(got[("a", "c")], float(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]))


def test_crosstab_of_many_levels(spark):
    df = spark.range(10_050).select(F.col("id").alias("x"), (F.col("id") % 2).alias("y"))
    grid = profile.crosstab(df, "y", "x")
    assert grid.agg(F.count("*"), F.sum("n")).first()[:] == (20_100, 10_050)


def test_tabs_and_line_breaks_are_white_space(spark):
    df = spark.createDataFrame([("\t\n",), (" ",), ("",), ("x ",), (None,)], "t string")
    row = quality.null_profile(df, "t").first()
    assert (row.nulls, row.blanks) == (1, 3)
    runs = spark.createDataFrame([("r", "tree", "\tdepth =\n 5 ;\t")], "run_id string, model_type string, params string")
    assert [(r.param, r.value) for r in registry.model_params(runs).collect()] == [("depth", "5")]


def test_parquet_headers_are_normalised_and_missing_columns_refused(spark, tmp_path):
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in tables.SCHEMAS["bin_plan"]])
    row.withColumnRenamed("group_no", "Group No").withColumn("variable", F.lit("age")).write.parquet(f"{tmp_path}/bin_plan.parquet")
    assert tables.read_bin_plan(spark, str(tmp_path)).first().variable == "age"
    row.drop("level").write.parquet(f"{tmp_path}/other/bin_plan.parquet")
    with pytest.raises(ValueError, match="level"):
        tables.read_bin_plan(spark, f"{tmp_path}/other")


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    vals = [float(x) for x in rng.integers(0, 40, 501)]
    rows = [("a", v) for v in vals] + [("a", None), ("b", 5.0)]
    df = spark.createDataFrame(rows, "variable string, value double")
    q = {r["variable"]: r for r in exact_quantiles(df, ["variable"], "value", {"q1": 0.25, "q9": 0.9}).collect()}
    assert q["a"]["n"] == 501
    assert math.isclose(q["a"]["q1"], float(np.quantile(vals, 0.25)))
    assert math.isclose(q["a"]["q9"], float(np.quantile(vals, 0.9)))
    assert q["b"]["q1"] == 5.0


def test_caps_move_values_beyond_the_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]], "x double")
    caps = cleaning.fit_caps(df, ["x"])["x"]
    assert math.isclose(caps.q1, 3.25) and math.isclose(caps.q3, 7.75)
    out = sorted(r[0] for r in df.select(caps.apply(F.col("x"))).collect())
    assert math.isclose(out[-1], 59.05)
    assert out[0] == 1.0


def test_bands_are_left_closed(spark):
    df = spark.createDataFrame([(24,), (25,), (60,), (61,), (None,)], "age int")
    got = [r[0] for r in df.select(cleaning.band(F.col("age"), *cleaning.AGE_BANDS)).collect()]
    assert got == ["Youth", "Adults", "Adults", "Seniors", None]


def test_invalid_values_keep_nulls(spark):
    cols = "age int, income double, gender string, marital_status string, education string, profession string, residence_type string, dependents int"
    rows = [(a, 10.0, "M", "Married", "Phd", "SAL", "Owned", 1) for a in (-3, 0, -1, None)]
    rows.append((30, 10.0, "", "Married", "Phd", "SAL", "Owned", 1))
    rows.append((30, 10.0, None, "Married", "Phd", "SAL", "Owned", 1))
    rows.append((30, 10.0, "M", "Married", "Phd", "SAL", "Owned", None))
    kept = cleaning.drop_invalid_values(spark.createDataFrame(rows, cols)).collect()
    assert sorted((r["age"] is None, r["age"], r["gender"]) for r in kept) == [
        (False, -1, "M"), (False, 30, None), (True, None, "M")
    ]


def _expand(spark, variable, levels, goods, bads):
    rows = []
    for lv, g, b in zip(levels, goods, bads):
        rows += [(lv, 0)] * g + [(lv, 1)] * b
    return spark.createDataFrame(rows, f"{variable} string, label int")


def test_chi_square_gender_golden_uses_yates(spark):
    df = _expand(spark, "gender", ["F", "M"], [15677, 50714], [716, 2216])
    counts = binning.value_counts(binning.stack_variables(df, [], ["gender"]))
    r = selection.chi_square_test(counts).first()
    assert r["df"] == 1 and r["levels"] == 2
    assert math.isclose(r["x2"], 0.96875, rel_tol=1e-4)
    assert math.isclose(r["p_value"], 0.325, abs_tol=5e-4)


def test_chi_square_profession_golden(spark):
    df = _expand(spark, "profession", ["SAL", "SE", "SE_PROF"], [37749, 13199, 15443], [1623, 636, 673])
    counts = binning.value_counts(binning.stack_variables(df, [], ["profession"]))
    r = selection.chi_square_test(counts).first()
    assert r["df"] == 2
    assert math.isclose(r["x2"], 5.8465, rel_tol=1e-4)
    assert math.isclose(r["p_value"], 0.05376, rel_tol=1e-3)


def test_information_value_golden(spark):
    df = _expand(spark, "gender", ["F", "M"], [15677, 50714], [716, 2216])
    counts = binning.value_counts(binning.stack_variables(df, [], ["gender"]))
    fitted = binning.FineBins(numeric=[], text=["gender"])
    woe = binning.weigh_bins(binning.fine_bins(counts, fitted))
    iv = binning.information_value(woe).first()
    assert math.isclose(iv["iv"], 0.000356946, rel_tol=1e-5)


def test_numeric_fine_bins_follow_decile_rule(spark):
    rng = np.random.default_rng(11)
    xs = [int(v) for v in rng.integers(0, 30, 997)]
    rows = [(float(x), int(rng.random() < 0.1)) for x in xs] + [(None, 0), (None, 1)]
    df = spark.createDataFrame(rows, "x double, label int")
    counts = binning.value_counts(binning.stack_variables(df, ["x"], []))
    fitted = binning.fit_cuts(counts, ["x"])
    s = sorted(xs)
    n = len(s)
    expected = sorted({float(s[math.ceil(j * n / 10) - 1]) for j in range(1, 10)})
    assert fitted.cuts["x"] == expected
    bins = binning.fine_bins(counts, fitted).orderBy("bin_no").collect()
    assert sum(b["n"] for b in bins) == len(rows)
    assert bins[-1]["is_null_bin"] and bins[-1]["n"] == 2
    assert [b["bin_no"] for b in bins] == list(range(1, len(bins) + 1))


def test_two_valued_variable_keeps_each_value(spark):
    rows = [(0.0, 0)] * 90 + [(1.0, 1)] * 10
    df = spark.createDataFrame(rows, "x double, label int")
    counts = binning.value_counts(binning.stack_variables(df, ["x"], []))
    assert binning.fit_cuts(counts, ["x"]).cuts["x"] == [1.0]


def test_woe_encoder_handles_outside_values_and_unseen_levels(spark):
    table = spark.createDataFrame(
        [("x", 1, None, 5.0, None, False, -0.5), ("x", 2, 5.0, None, None, False, 0.7),
         ("t", 1, None, None, "A", False, 0.2), ("t", 2, None, None, None, True, 0.9)],
        "variable string, bin_no int, lower double, upper double, level string, is_null_bin boolean, woe double",
    )
    enc = binning.WoeEncoder.from_table(table, ["x"], ["t"])
    df = spark.createDataFrame([(-100.0, "A"), (100.0, "B"), (None, None)], "x double, t string")
    got = enc.transform(df, ["x"]).orderBy(F.col("x").asc_nulls_last()).collect()
    assert [tuple(r) for r in got] == [(-100.0, -0.5, 0.2), (100.0, 0.7, 0.0), (None, 0.0, 0.9)]


def test_a_hundred_thousand_text_levels_are_encoded(spark):
    levels = spark.range(100_200).select(
        F.lit("t").alias("variable"), (F.col("id") + 1).cast("int").alias("bin_no"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.concat(F.lit("typo "), "id").alias("level"), F.lit(False).alias("is_null_bin"),
        (F.col("id") / 7).alias("woe"),
    )
    enc = binning.WoeEncoder.from_table(levels, [], ["t"])
    assert enc.bins == []
    df = spark.range(100_300).select("id", F.concat(F.lit("typo "), "id").alias("t"))
    wrong = enc.transform(df, ["id"]).where(F.col("woe_t") != F.when(F.col("id") < 100_200, F.col("id") / 7).otherwise(0.0))
    assert wrong.isEmpty() and enc.transform(df, ["id"]).count() == 100_300


def test_transition_shares(spark):
    df = spark.createDataFrame(
        [(2, 1, 0, None, None, None), (1, 1, 0, None, None, None), (0, 0, 0, None, None, None)],
        "dpd30_6m int, dpd60_6m int, dpd90_6m int, dpd30_12m int, dpd60_12m int, dpd90_12m int",
    )
    got = {(r["from_count"], r["to_count"]): (r["n"], r["share"]) for r in rollrate.roll_rate_matrix(df).collect()}
    assert got[(0, 0)] == (2, 1.0)
    assert got[(1, 0)][0] == 2 and math.isclose(got[(1, 0)][1], 2 / 3)
    assert math.isclose(got[(1, 1)][1], 1 / 3)
    assert got[(2, 1)] == (1, 1.0)


def test_confusion_counts_equal_probability_as_bad(spark):
    df = spark.createDataFrame([("r", 0.05, 1), ("r", 0.05, 0), ("r", 0.01, 0)], "run_id string, prob_bad double, label int")
    r = evaluation.confusion_matrix(df, 0.05).first()
    assert (r["tp"], r["fn"], r["tn"], r["fp"]) == (1, 0, 1, 1)


def test_metrics_without_predicted_bads(spark):
    df = spark.createDataFrame([("r", 0.01, 1), ("r", 0.01, 0)], "run_id string, prob_bad double, label int")
    r = evaluation.classification_metrics(df, 0.5).first()
    assert r["sensitivity"] == 0.0 and r["precision"] is None and r["specificity"] == 1.0


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(5)
    rows = [("r", float(round(rng.random(), 1)), int(rng.random() < 0.3)) for _ in range(200)]
    df = spark.createDataFrame(rows, "run_id string, prob_bad double, label int")
    bads = [p for _, p, y in rows if y == 1]
    goods = [p for _, p, y in rows if y == 0]
    wins = sum((b > g) + 0.5 * (b == g) for b in bads for g in goods)
    got = evaluation.roc_auc(df).first()["auc"]
    assert math.isclose(got, wins / (len(bads) * len(goods)))
    approx = evaluation.approx_roc_auc(df).first()["auc"]
    assert abs(approx - got) < 0.005
    ks = evaluation.ks_statistic(evaluation.roc_curve(df)).first()["ks"]
    assert 0.0 <= ks <= 1.0


def test_score_examples():
    assert math.isclose(scorecard.score_value(1 / 11), 400.0)
    assert math.isclose(scorecard.score_value(1 / 21), 420.0)
    assert math.isclose(scorecard.score_value(0.049), 419.1333, abs_tol=1e-4)


def test_score_is_finite_at_zero_and_one(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0)], "application_id long, prob_bad double")
    scores = [r["score"] for r in scorecard.application_score(df).collect()]
    assert all(math.isfinite(s) for s in scores)


def test_logistic_single_woe_feature_has_slope_one(spark):
    df = _expand(spark, "gender", ["F", "M"], [15677, 50714], [716, 2216])
    counts = binning.value_counts(binning.stack_variables(df, [], ["gender"]))
    enc = binning.WoeEncoder.from_table(binning.weigh_bins(binning.fine_bins(counts, binning.FineBins(text=["gender"]))), [], ["gender"])
    encoded = enc.transform(df, ["label"])
    fit = logistic.fit(logistic.pattern_table(encoded, ["woe_gender"]), ["woe_gender"])
    assert math.isclose(fit.estimate("woe_gender"), 1.0, abs_tol=1e-5)
    assert math.isclose(fit.estimate("intercept"), -3.119877, abs_tol=1e-5)


def test_logistic_drops_collinear_feature(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(400):
        x = float(rng.integers(0, 5))
        rows.append((x, 2 * x, float(rng.integers(0, 3)), int(rng.random() < 0.2 + 0.1 * x)))
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    fit = logistic.fit(logistic.pattern_table(df, ["a", "b", "c"]), ["a", "b", "c"])
    assert fit.estimate("b") is None and fit.estimate("a") is not None
    assert all(v >= 1.0 - 1e-9 for v in fit.vif().values())


def test_model_params_parsing(spark):
    # Made-up registry text for the test.
    runs = spark.createDataFrame(
        [("r1", "tree", " a=1 ; b = x=y ;; flag ; a=2 "), ("r2", "tree", " ; ")],
        "run_id string, model_type string, params string",
    )
    got = {(r["run_id"], r["param"]): r["value"] for r in registry.model_params(runs).collect()}
    assert got == {("r1", "a"): "2", ("r1", "b"): "x=y", ("r1", "flag"): None}


def test_lineage_handles_broken_and_cyclic_chains(spark):
    # Made-up registry for the test.
    runs = spark.createDataFrame(
        [
            ("root", None, ["a", "b"]), ("child", "root", ["b", "c"]), ("orphan", "gone", ["a"]),
            ("x", "y", ["a"]), ("y", "x", ["a"]),
        ],
        "run_id string, parent_run string, features array<string>",
    )
    got = {r["run_id"]: r for r in registry.model_run_lineage(runs).collect()}
    assert got["child"]["root_run"] == "root" and got["child"]["depth"] == 1
    assert got["child"]["path"] == ["root", "child"]
    assert got["child"]["dropped_features"] == ["a"] and got["child"]["added_features"] == ["c"]
    assert got["orphan"]["broken"] and got["orphan"]["root_run"] == "orphan"
    assert got["x"]["cyclic"] and got["x"]["root_run"] == "y" and got["x"]["depth"] == 1


def _newton_reference(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Plain per-row Newton-Raphson logistic fit in numpy, to check the distributed one."""
    xd = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(xd.shape[1])
    for _ in range(100):
        mu = 1.0 / (1.0 + np.exp(-xd @ beta))
        h = xd.T @ (xd * (mu * (1 - mu))[:, None])
        step = np.linalg.solve(h, xd.T @ (y - mu))
        beta = beta + step
        if np.abs(step).max() < 1e-13:
            break
    mu = 1.0 / (1.0 + np.exp(-xd @ beta))
    h = xd.T @ (xd * (mu * (1 - mu))[:, None])
    return beta, np.linalg.inv(h)


def test_logistic_fit_matches_row_level_newton(spark):
    rng = np.random.default_rng(7)
    n = 3000
    a = rng.integers(0, 6, n).astype(float)
    b = np.round(rng.normal(0, 1, n), 1)
    c = rng.integers(0, 3, n).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(-(-2.0 + 0.4 * a - 0.7 * b + 0.1 * c)))).astype(int)
    rows = [(float(a[i]), float(b[i]), float(c[i]), int(y[i])) for i in range(n)]
    # Odd rows: a null feature and a null label are left out of the fit.
    rows += [(None, 1.0, 1.0, 1), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    fitted = logistic.fit(logistic.pattern_table(df, ["a", "b", "c"]), ["a", "b", "c"])
    beta, cov = _newton_reference(np.column_stack([a, b, c]), y)
    assert fitted.n == n
    for i, term in enumerate(["intercept", "a", "b", "c"]):
        assert math.isclose(fitted.estimate(term), beta[i], abs_tol=1e-6)
        assert math.isclose(fitted.std_errors()[term], math.sqrt(cov[i, i]), rel_tol=1e-6)
    spread = np.sqrt(np.diag(cov)[1:])
    inflation = np.diag(np.linalg.inv(cov[1:, 1:] / np.outer(spread, spread)))
    assert np.allclose([fitted.vif()[t] for t in ["a", "b", "c"]], inflation, rtol=1e-6)
    mu = 1 / (1 + np.exp(-(np.column_stack([np.ones(n), a, b, c]) @ beta)))
    ll = float(np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu)))
    assert math.isclose(fitted.loglik, ll, rel_tol=1e-9)
    p0 = y.mean()
    assert math.isclose(fitted.null_loglik, n * (p0 * math.log(p0) + (1 - p0) * math.log(1 - p0)), rel_tol=1e-9)


def test_logistic_fit_without_usable_features_or_labels(spark):
    patterns = spark.createDataFrame([(1.0, 40, 10)], "a double, n long, bads long")
    fitted = logistic.fit(patterns, ["a"])
    assert fitted.estimate("a") is None and math.isclose(fitted.estimate("intercept"), math.log(10 / 30))
    assert math.isclose(fitted.deviance, fitted.null_deviance) and fitted.vif() == {}
    for rows in ([(1.0, 40, 0), (2.0, 5, 0)], []):
        with pytest.raises(ValueError, match="both labels"):
            logistic.fit(spark.createDataFrame(rows, "a double, n long, bads long"), ["a"])


def test_model_searches_match_one_at_a_time_fits(spark):
    rng = np.random.default_rng(11)
    n = 2000
    cols = {k: rng.integers(0, 4, n).astype(float) for k in ["a", "b", "c", "d"]}
    cols["e"] = cols["a"] + rng.integers(0, 2, n)
    eta = -1.5 + 0.5 * cols["a"] - 0.3 * cols["b"]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    names = ["a", "b", "c", "d", "e"]
    rows = [tuple(float(cols[k][i]) for k in names) + (int(y[i]),) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{k} double" for k in names) + ", label int")
    patterns = logistic.pattern_table(df, names).cache()
    trace = logistic.stepwise_aic(patterns, names)
    current = list(names)
    for step, action, term, aic, n_terms in trace[1:]:
        current = [f for f in current if f != term] if action == "drop" else [*current, term]
        alone = logistic.fit(patterns, current)
        assert math.isclose(alone.aic, aic, rel_tol=1e-9) and n_terms == len(current)
    moves = [[f for f in current if f != t] for t in current] + [[*current, t] for t in names if t not in current]
    final_aic = trace[-1][3]
    assert all(logistic.fit(patterns, m).aic >= final_aic - 1e-9 for m in moves)


def test_bounded_broadcast_hints_only_small_tables(spark):
    from riskframe.functions.joins import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    hinted = big.join(bounded_broadcast(small, max_rows=10), "k")._jdf.queryExecution().logical().toString()
    plain = big.join(bounded_broadcast(big.select("k"), max_rows=10), "k")._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in plain.lower()
    assert big.join(bounded_broadcast(small, max_rows=10), "k").count() == 5


def test_csv_tables_read_by_header_name_and_round_trip(spark, tmp_path):
    from riskframe.sources.tables import SCHEMAS, read_csv, read_table, write_csv

    # Made-up applicant rows with the file's own header spelling, columns out of order,
    # NA for missing values and a quoted blank text field.
    header = "Load Seq,Application ID,Age,Gender,Marital.Status,Dependents,Income,Education,Profession,Residence Type,Months Residence,Months Company,Label,Received At,Loaded At"
    lines = [
        header,
        "2,101,35,F,Married,2,25.5,Masters,SAL,Rented,12,40,0,2024-01-02 03:04:05,2024-01-03 00:00:00",
        '1,102,NA,"",Single,NA,NA,NA,SE,Owned,NA,7,1,2024-01-02 03:04:05,2024-01-03 00:00:00',
    ]
    folder = tmp_path / "data"
    folder.mkdir()
    (folder / "applicants.csv").write_text("\n".join(lines) + "\n")
    df = read_table(spark, str(folder), "applicants")
    assert df.schema == SCHEMAS["applicants"]
    rows = {r["application_id"]: r for r in df.collect()}
    assert rows[101]["income"] == 25.5 and rows[101]["load_seq"] == 2 and rows[101]["residence_type"] == "Rented"
    assert rows[102]["age"] is None and rows[102]["income"] is None and rows[102]["label"] == 1
    assert rows[102]["gender"] == "" and rows[102]["education"] is None
    out = str(tmp_path / "copy")
    write_csv(df, out)
    again = read_csv(spark, out, SCHEMAS["applicants"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in df.collect())


def test_shared_tables_are_rebuilt_when_an_input_changes(spark, tmp_path):
    import time

    from riskframe.session import remember_stage, shared_stage, shared_value

    src = str(tmp_path / "input.parquet")
    spark.range(3).write.parquet(src)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(src)

    first = shared_stage(spark, "probe", [src], build)
    again = shared_stage(spark, "probe", [src], build)
    assert len(builds) == 1 and again.count() == first.count() == 3
    assert shared_value(spark, "probe_value", [src], lambda: len(builds)) == 1
    time.sleep(1.1)
    spark.range(5).write.mode("overwrite").parquet(src)
    changed = shared_stage(spark, "probe", [src], build)
    assert len(builds) == 2 and changed.count() == 5
    assert shared_value(spark, "probe_value", [src], lambda: len(builds)) == 2
    written = spark.range(7)
    assert remember_stage(spark, "probe", [src], written) is written
    assert shared_stage(spark, "probe", [src], build).count() == 7 and len(builds) == 2


def test_backward_elimination_drops_the_first_name_of_a_dependent_set(spark):
    rng = np.random.default_rng(6)
    rows = [(float(a), float(b), float(a + b), 1.0, 10, int(rng.integers(1, 9))) for a in range(4) for b in range(4)]
    patterns = spark.createDataFrame(rows, "m double, k double, z double, c double, n long, bads long")
    trace = logistic.backward_elimination(patterns, ["z", "m", "k", "c"], 5.0, 1.0)
    assert [(t[1], t[2], t[3]) for t in trace] == [(None, None, None), ("c", "vif", math.inf), ("k", "vif", math.inf)]



def test_coarse_groups_pool_their_values(spark):
    rows = [
        ("age", 20.0, None, 10, 8, 2), ("age", 30.0, None, 10, 9, 1), ("age", 50.0, None, 20, 18, 2), ("age", None, None, 5, 1, 4),
        ("gender", None, "F", 30, 24, 6), ("gender", None, "", 10, 6, 4), ("gender", None, "X", 10, 10, 0), ("other", 1.0, None, 9, 9, 0),
    ]
    counts = spark.createDataFrame(rows, "variable string, num double, txt string, cnt long, goods long, bads long")
    plan = spark.createDataFrame(
        [
            ("age", 1, None, 30.0, None), ("age", 2, 30.0, 40.0, None), ("age", 1, 40.0, None, None), ("age", 3, None, None, None),
            ("gender", 1, None, None, "F"), ("gender", 2, None, None, ""),
        ],
        "variable string, group_no int, lower double, upper double, level string",
    )
    got = {(r.variable, r.group_no): r for r in binning.coarse_classing(counts, plan).collect()}
    assert {k: (r.n, r.goods, r.bads) for k, r in got.items()} == {
        ("age", 1): (30, 26, 4), ("age", 2): (10, 9, 1), ("age", 3): (5, 1, 4),
        ("gender", 1): (30, 24, 6), ("gender", 2): (10, 6, 4), ("gender", None): (10, 10, 0),
    }
    assert math.isclose(abs(got[("age", 1)].woe), abs(math.log((26 / 36) / (4 / 9))))


def test_a_variable_without_values_is_still_listed(spark):
    df = spark.createDataFrame([(None, 1.0, 0), (None, 2.0, 1), (None, 2.0, 0)], "x double, y double, label int")
    got = {r.variable: r for r in selection.chi_square_test(binning.value_counts(binning.stack_variables(df, ["x", "y"], []))).collect()}
    assert tuple(got["x"]) == ("x", 0, 0, 0.0, 0, None, False) and got["y"].n == 3


def test_a_run_without_labelled_rows_avoids_no_loss(spark):
    rows = spark.createDataFrame([("r", 0.9, None, 100), ("s", 0.9, 1, 100), ("s", 0.01, 1, 50)], "run_id string, prob_bad double, label int, ead long")
    got = {r.run_id: r for r in scorecard.decision_summary(rows).collect()}
    assert (got["r"].loss_avoided, got["r"].misclassified_pct) == (0.0, None)
    assert math.isclose(got["s"].loss_avoided, 70.0) and got["s"].misclassified_pct == 50.0


def test_wide_roll_rates_hold_shares_or_counts(spark):
    long = spark.createDataFrame([("6m", 0, 0, 3, 0.75), ("6m", 0, 1, 1, 0.25), ("12m", 0, 0, 9, 1.0)], "window string, from_count int, to_count int, n long, share double")
    assert tuple(rollrate.roll_rate_wide(long, "6m").first()) == (0, 0.75, 0.25)
    assert tuple(rollrate.roll_rate_wide(long, "6m", "n").first()) == (0, 3, 1)


def test_quantiles_count_the_rows_once(spark):
    """The values pass through a counting function, which the later steps must not call again."""
    seen = spark.sparkContext.accumulator(0)

    def counted(v):
        seen.add(1)
        return float(v)

    once = F.udf(counted, "double").asNondeterministic()  # so that the optimizer does not repeat the call in a filter
    rows = spark.range(101).select(F.lit("g").alias("g"), once("id").alias("value"))
    box = profile.box_stats(rows, ["g"]).first()
    assert (box.q1, box.median, box.q3, box.n) == (25.0, 50.0, 75.0, 101) and seen.value == 101


def test_stepwise_search_passes_over_the_patterns_for_all_candidates_at_once(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 8))
    label = (rng.random(400) < 1 / (1 + np.exp(-x[:, 0] + 1))).astype(int)
    names = [f"x{i}" for i in range(8)]
    rows = spark.createDataFrame([(*map(float, r), int(y)) for r, y in zip(x, label)], [*names, "label"])
    patterns = logistic.pattern_table(rows, names)
    spark.sparkContext.setJobGroup("search", "")
    trace = logistic.stepwise_aic(patterns, names)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("search"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # A search that fits each of its candidates alone runs at least five jobs for each.
    assert len(trace) > 4 and jobs < 5 * len(trace) + 15, (trace, jobs)
