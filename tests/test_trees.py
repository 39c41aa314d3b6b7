"""Trees and forests on made-up applications."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import forest as fo
from riskframe.operators.binning import NUMERIC_VARIABLES, TEXT_VARIABLES


def applications(spark, n, gender="'F'", profession="'SAL'", bad="dpd30_12m >= 7"):
    """``n`` rows with random digits as measures; the SQL expressions may use ``id`` and the measures."""
    rows = spark.range(n).select("id", *[(F.rand(i) * 10).cast("int").cast("double").alias(c) for i, c in enumerate(NUMERIC_VARIABLES)])
    text = {t: F.lit("a") for t in TEXT_VARIABLES} | {"gender": F.expr(gender), "profession": F.expr(profession)}
    rows = rows.withColumns(text).withColumn("label", F.expr(bad).cast("int")).withColumnRenamed("id", "application_id")
    return rows.withColumn("weight", F.lit(1.0))


def test_large_nodes_split_on_their_own_as_together(monkeypatch):
    """Nodes of any size give the same tree, and its leaves hold the shares of bads of the rows that fall into them."""
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 9, (4, 3000)).astype(np.uint8)
    bad, weight = rng.random(3000) < codes[1] / 12, rng.poisson(1.0, 3000) + 1
    growth = fo.Growth(features=4, bins=9, candidates=2, least=3, max_depth=50, seed=1)
    grown = []
    for alone in (1, 40, 10_000):
        monkeypatch.setattr(fo, "ROWS_ALONE", alone)
        grown.append(growth.branch(codes, fo.weighed(weight, bad), 0, growth.draws(0, 0)))
    nodes, gains = grown[0]
    assert len(nodes) > 300 and all((n == nodes).all() and (g == gains).all() for n, g in grown[1:])
    leaf = fo.leaves(nodes, codes)
    n, bads = np.bincount(leaf, weight, len(nodes)), np.bincount(leaf, weight * bad, len(nodes))
    ends = nodes["feature"] < 0
    assert n[~ends].sum() == 0 and n[ends].min() >= 3
    assert nodes["bad_share"][ends] == pytest.approx(bads[ends] / n[ends])
