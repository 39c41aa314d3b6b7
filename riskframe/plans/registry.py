"""Jobs over the model-run registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import registry
from riskframe.sources.tables import read_runs


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and parameter of the registry's parameter text."""
    return registry.model_params(read_runs(spark, data_dir))


def model_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's parent chain to its root, with features dropped and added since its parent."""
    return registry.model_run_lineage(read_runs(spark, data_dir))
