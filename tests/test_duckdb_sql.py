"""Each query with an SQL statement beside its code gives the same rows as DuckDB running that statement."""

import importlib
import os

import pytest

from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "riskframe", "plans", "sql")
MODULES = [
    "riskframe.plans.applications",
    "riskframe.plans.evaluation",
    "riskframe.plans.features",
    "riskframe.plans.monitoring",
    "riskframe.plans.profiles",
    "riskframe.plans.registry",
]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    ours = job(name)(spark, data_dir).toPandas()
    ref = duckdb_result(data_dir, sql)
    assert_same(ours, ref)
