import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import jobs, whitening


def table(spark, matrix, kind="double"):
    rows = [(i, [float(x) for x in v], 1.0) for i, v in enumerate(matrix)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").withColumn(
        "embedding", F.col("embedding").cast(f"array<{kind}>")
    ).repartition(5)


def reference(matrix, k):
    centred = matrix - matrix.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    return values[::-1][:k], vectors[:, ::-1][:, :k], centred, values.sum()


def test_matches_an_eigenvalue_solver_far_from_the_origin(spark):
    x = np.random.default_rng(3).normal(size=(700, 12)) @ np.diag(np.arange(1, 13)) + 1e5
    rows = table(spark, x)
    model = whitening.fit(rows, components=5)
    values, vectors, centred, total = reference(x, 5)
    assert np.allclose(model.variances, values, rtol=1e-9) and math.isclose(model.total_variance, total, rel_tol=1e-9)
    white = whitening.whiten(rows, model)
    assert white.columns == rows.columns
    got = np.array([r.embedding for r in white.orderBy("vec_id").collect()])
    assert np.allclose(np.abs(got), np.abs(centred @ vectors / np.sqrt(values)), atol=1e-6)
    assert whitening.identity_error(white, "embedding", 5) < 1e-9


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
        np.kron(np.eye(3), np.random.default_rng(1).normal(size=(20, 4))),
        np.random.default_rng(2).normal(size=(3, 9)),
        np.linalg.qr(np.random.default_rng(4).normal(size=(60, 20)))[0],
        np.random.default_rng(5).normal(size=(50, 10)) * 10.0 ** -np.arange(10),
        np.zeros((4, 3)),
    ],
    ids=["repeated values", "separate blocks", "fewer rows than columns", "all alike", "graded", "zero"],
)
def test_singular_values_and_directions(matrix):
    values, directions = whitening.right_singular(np.linalg.qr(matrix, mode="r"), 8)
    known = np.linalg.svd(matrix, compute_uv=False)
    known = known[known > 1e-13 * known.max(initial=1e-300)][:8]
    assert np.allclose(values, known, rtol=1e-12, atol=0)
    assert np.allclose(directions @ directions.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ directions.T), directions.T * values**2, atol=1e-10 * known.max(initial=1) ** 2)


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [3.0, 5.0], [3.0, 5.0]]
    odd = [None, [], [1.0, None], [1.0, float("nan")], [float("-inf"), 0.0], [1.0, 2.0, 3.0]]
    rows = spark.createDataFrame(list(enumerate(good + odd)), "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in whitening.usable(rows).collect()) == [0, 1, 2]
    assert whitening.usable(rows.where("vec_id in (3, 4)")).collect() == []


def test_directions_without_variance_and_empty_tables(spark):
    same = table(spark, np.ones((6, 3)))
    model = whitening.fit(same)
    assert len(model.variances) == 0 and all(r.embedding == [] for r in whitening.whiten(same, model).collect())
    assert whitening.fit(same.limit(0)) is None
    assert jobs.whitened_components(table(spark, np.ones((6, 3)), "long").limit(0), "embedding").collect() == []


def test_components_of_integer_vectors(spark):
    x = np.random.default_rng(7).integers(99_000, 101_000, size=(300, 10))
    got = jobs.whitened_components(table(spark, x, "long"), "embedding").collect()
    values, vectors, centred, total = reference(x, 8)
    apart = 300 * x - x.sum(axis=0)
    assert len(got) == 300 * 8 and all(r.deviation == int((apart[r.vec_id] ** 2).sum()) for r in got)
    white = np.abs(centred @ vectors / np.sqrt(values))
    assert all(math.isclose(abs(r.whitened), white[r.vec_id, r.component - 1], abs_tol=1e-6) for r in got)
    assert all(math.isclose(r.explained, values[r.component - 1] / total, rel_tol=1e-9) and r.identity_error < 1e-9 for r in got)
