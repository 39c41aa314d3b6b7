"""Jobs that profile the clean applications and their delinquency roll rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profile, rollrate
from riskframe.operators.quality import first_loaded
from riskframe.plans.applications import clean_table, merged_applications
from riskframe.session import materialize, run_dir
from riskframe.sources.tables import read_bureau
from riskframe.sources.tables import write_csv


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean applications per level of each categorical, band and count variable."""
    return profile.frequency_table(clean_table(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width bin counts of numeric columns by label."""
    return profile.histogram(clean_table(spark, data_dir))


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles and IQR of numeric columns."""
    return profile.quantiles(clean_table(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics overall and by label."""
    return profile.boxplot_stats(clean_table(spark, data_dir))


def target_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate per level of eighteen variables."""
    return profile.target_rate_by_level(clean_table(spark, data_dir))


def grouped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean balance and income by delinquency count and label."""
    return profile.grouped_mean(clean_table(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str, a: str = "education", b: str = "residence_type") -> DataFrame:
    """Two-way counts of two columns with zero cells present."""
    return profile.crosstab(clean_table(spark, data_dir), a, b)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the delinquency counts of the merged applications."""
    return profile.correlation_matrix(merged_applications(spark, data_dir))


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled 30-to-60 and 60-to-90 day transitions per window; writes a wide matrix of shares and one of counts per window."""
    long = materialize(rollrate.roll_rate_matrix(merged_applications(spark, data_dir)))
    out = run_dir(spark, "roll_rate_matrix")
    for window in rollrate.WINDOW_PAIRS:
        # A wide matrix has a row per delinquency count, so one file each is small.
        for cell, name in (("share", window), ("n", f"{window}_counts")):
            write_csv(rollrate.roll_rate_wide(long, window, cell).coalesce(1), f"{out}/{name}")
    return long


def segment_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates within age, income and profession segments."""
    return rollrate.segment_roll_rates(clean_table(spark, data_dir))


def customer_roll_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worse, stable or better delinquency per application."""
    return rollrate.customer_roll_direction(first_loaded(read_bureau(spark, data_dir)))
