"""Correction of probabilities to observed default rates, against the closed form of isotonic regression."""

import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import calibration, monitoring
from riskframe.operators.evaluation import probability_counts


def fitted(rows):
    """Rate of every distinct probability: the highest, over all starts up to it, of the lowest mean up to any end from it on."""
    values = sorted({p for p, _ in rows})
    n = [sum(q == p for q, _ in rows) for p in values]
    bads = [sum(y for q, y in rows if q == p) for p in values]
    at = range(len(values))
    return {p: max(min(sum(bads[i : j + 1]) / sum(n[i : j + 1]) for j in at if j >= k) for i in at if i <= k) for k, p in enumerate(values)}


def test_steps_match_the_closed_form(spark):
    draw = random.Random(5)
    runs = {
        "ties": [(draw.randrange(12) / 12, draw.randrange(2)) for _ in range(150)],
        "rising": [(p := draw.random(), int(draw.random() < p)) for _ in range(60)],
        "falling": [(i / 40, int(i < 20)) for i in range(40)],
        "one class": [(0.2, 0), (0.9, 0)],
        "single": [(0.5, 1)],
    }
    scored = spark.createDataFrame([(r, i, p, y) for r, rows in runs.items() for i, (p, y) in enumerate(rows)], "run_id string, application_id long, prob_bad double, label int")
    steps = calibration.calibration_steps(probability_counts(scored)).cache()
    found = steps.orderBy("run_id", "step_no").collect()
    for run, rows in runs.items():
        own = [r for r in found if r.run_id == run]
        assert [r.step_no for r in own] == list(range(1, len(own) + 1))
        assert all(a.default_rate < b.default_rate and a.to_prob < b.from_prob for a, b in zip(own, own[1:]))
        assert (sum(r.n for r in own), sum(r.bads for r in own)) == (len(rows), sum(y for _, y in rows))
    wanted = {run: fitted(rows) for run, rows in runs.items()}
    rows = calibration.calibrate(scored, steps).collect()
    assert len(rows) == scored.count()
    for r in rows:
        assert r.calibrated == pytest.approx(wanted[r.run_id][r.prob_bad])


def test_no_scores_give_no_steps(spark):
    empty = spark.createDataFrame([], "run_id string, prob_bad double, label int")
    assert calibration.calibration_steps(probability_counts(empty)).count() == 0


def test_approval_gaps_compare_with_the_most_frequent_known_level(spark):
    rows = [("F ", 0.01, 0), ("f", 0.9, 0), ("M", 0.01, 1), ("m", 0.01, None), (" ", 0.9, 0), (None, 0.9, None), (None, 0.01, 1)]
    scored = spark.createDataFrame(rows, "gender string, prob_bad double, label int")
    gaps = monitoring.approval_gaps(scored, {"gender": monitoring.plain_level("gender"), "none": F.lit(None).cast("string")})
    got = {(r.attribute, r.level): tuple(r)[2:] for r in gaps.collect()}
    assert got["gender", "f"] == (2, 1, 0.5, 2, 0.5, 1.0)  # as frequent as m, and first by name
    assert got["gender", "m"] == (2, 2, 1.0, 0, None, 2.0)
    assert got["gender", None] == (3, 1, pytest.approx(1 / 3), 1, 0.0, pytest.approx(2 / 3))
    assert got["none", None][-1] is None and got["none", None][0] == 7
