"""Jobs that ingest, profile and clean the applicant and bureau files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, merge, quality
from riskframe.session import remember_stage, run_dir, shared_stage, write_parquet
from riskframe.sources.tables import read_applicants, read_bureau, table_path

#: Applicant attributes whose loaded domain is profiled.
PROFILED_ATTRIBUTES = [
    "age", "gender", "marital_status", "dependents", "education", "profession",
    "residence_type", "months_residence", "months_company", "label",
]


def _inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, "applicants"), table_path(data_dir, "bureau_reports")]


def merge_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded labelled rows of both files, full-outer merged on the id (not written)."""
    return merge.merge_applications(read_applicants(spark, data_dir), read_bureau(spark, data_dir))


def merged_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged application table, materialized once per session and input state."""
    return shared_stage(spark, "merged", _inputs(data_dir), lambda: merge_inputs(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean modelling table, materialized once per session and input state."""
    return shared_stage(
        spark, "clean", _inputs(data_dir), lambda: cleaning.clean_applications(merged_applications(spark, data_dir))[0]
    )


def application_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both files with declared schemas, keep first loads, drop unlabelled rows, merge and write.

    Later jobs of the same session that need the merged table read this one.
    """
    table = write_parquet(merge_inputs(spark, data_dir), run_dir(spark, "application_ingest"))
    return remember_stage(spark, "merged", _inputs(data_dir), table)


def application_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean modelling table and a report of rows dropped per rule.

    Later jobs of the same session that need the clean table read this one.
    """
    merged = merged_applications(spark, data_dir)
    out = run_dir(spark, "application_clean")
    cleaning.drop_report(merged).write.parquet(f"{out}/drop_report")
    clean, _ = cleaning.clean_applications(merged)
    table = write_parquet(clean, f"{out}/applications")
    return remember_stage(spark, "clean", _inputs(data_dir), table)


def invalid_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged rows that fail a cleaning rule, with the first rule failed."""
    rows = cleaning.quarantine(merged_applications(spark, data_dir))
    return write_parquet(rows, run_dir(spark, "invalid_row_quarantine"))


def cleaning_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative cleaning that keeps rows and caps every numeric column."""
    return cleaning.cleaning_policy(merged_applications(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every business column, per input file."""
    return quality.duplicate_row_count(read_applicants(spark, data_dir), "applicants").unionByName(
        quality.duplicate_row_count(read_bureau(spark, data_dir), "bureau_reports")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids loaded more than once, with copies and differing versions, per input file."""
    return quality.duplicate_keys(read_applicants(spark, data_dir), "applicants").unionByName(
        quality.duplicate_keys(read_bureau(spark, data_dir), "bureau_reports")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and blanks per column of each input file."""
    return quality.null_profile(read_applicants(spark, data_dir), "applicants").unionByName(
        quality.null_profile(read_bureau(spark, data_dir), "bureau_reports")
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded domain of each applicant attribute, with row counts."""
    return quality.distinct_values(read_applicants(spark, data_dir), PROFILED_ATTRIBUTES)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality summary per input file."""
    return quality.data_quality_report(read_applicants(spark, data_dir), read_bureau(spark, data_dir))


def unmatched_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids present in only one of the two files."""
    return quality.unmatched_ids(read_applicants(spark, data_dir), read_bureau(spark, data_dir))
