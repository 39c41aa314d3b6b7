"""Data-quality operators over the loaded applicant and bureau files.

Files arrive with repeated loads of the same application (exact copies and
altered versions), blanks and sentinel values.  These operators count and
list those problems before anything is cleaned.  All of them are single
aggregations with a map-side combine, so a heavily repeated id is
pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Load bookkeeping columns that do not take part in row comparisons.
BOOKKEEPING = {
    "applicants": ["loaded_at", "load_seq"],
    "bureau_reports": ["pulled_at", "load_seq"],
}


def compared_columns(df: DataFrame, table_name: str) -> list[str]:
    skip = set(BOOKKEEPING.get(table_name, []))
    return [c for c in df.columns if c not in skip]


def first_loaded(df: DataFrame, key: str = "application_id", order_col: str = "load_seq") -> DataFrame:
    """Keep each key's row with the smallest ``order_col``.

    ``min_by`` is an aggregate with a partial (map-side) step, so a key
    loaded many times never gathers all its copies in one task.
    """
    rest = [c for c in df.columns if c != key]
    kept = df.groupBy(key).agg(F.min_by(F.struct(*rest), F.col(order_col)).alias("__row"))
    return kept.select(key, *[F.col(f"__row.{c}").alias(c) for c in rest])


def duplicate_row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: all rows, and rows that repeat an earlier row in every compared column."""
    cols = compared_columns(df, table_name)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def duplicate_keys(df: DataFrame, table_name: str, key: str = "application_id") -> DataFrame:
    """Keys with two or more rows: copies, surplus and number of differing versions."""
    cols = compared_columns(df, table_name)
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    per_key = versions.groupBy(key).agg(
        F.sum("c").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"),
        key,
        "copies",
        (F.col("copies") - 1).alias("surplus"),
        "versions",
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column and blank (empty or white-space) strings per text column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(r"^\s*$")).alias(f"b__{f.name}"))
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        blanks = F.col(f"b__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n__{f.name}").cast("long").alias("nulls"),
                blanks.cast("long").alias("blanks"),
            )
        )
    return wide.select(F.col("__rows").cast("long").alias("rows"), F.explode(F.array(*rows)).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        "rows",
        "c.nulls",
        "c.blanks",
        (F.col("c.nulls") > 0).alias("has_missing"),
    )


def as_text(df: DataFrame, col: str):
    """A column's value as text: integers in plain decimal, strings untouched."""
    return F.col(col).cast("string")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Domain of each column as loaded (null and blanks included) with row counts.

    The columns are stacked with one ``explode`` so a single aggregation
    covers them all.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def unmatched_ids(applicants: DataFrame, bureau: DataFrame, key: str = "application_id") -> DataFrame:
    """Ids found in only one of the two files, with their row count and first load there."""
    a = applicants.groupBy(key).agg(F.count(F.lit(1)).alias("a_rows"), F.min("load_seq").alias("a_first"))
    b = bureau.groupBy(key).agg(F.count(F.lit(1)).alias("b_rows"), F.min("load_seq").alias("b_first"))
    j = a.join(b, key, "full")
    return j.where(F.col("a_rows").isNull() | F.col("b_rows").isNull()).select(
        key,
        F.when(F.col("b_rows").isNull(), F.lit("applicant_only")).otherwise(F.lit("bureau_only")).alias("side"),
        F.coalesce("a_rows", "b_rows").cast("long").alias("rows"),
        F.coalesce("a_first", "b_first").cast("long").alias("first_load_seq"),
    )


def _per_key_stats(df: DataFrame, table_name: str, key: str, prefix: str, has_form: bool) -> DataFrame:
    """Per key: rows, distinct versions and row-level quality counts."""
    cols = compared_columns(df, table_name)
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    aggs = [
        F.sum(c).alias(f"{prefix}rows"),
        F.count(F.lit(1)).alias(f"{prefix}versions"),
        F.sum(F.when(F.col("label").isNull(), c).otherwise(0)).alias(f"{prefix}null_labels"),
    ]
    if has_form:
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        blank = F.lit(False)
        for t in text:
            blank = blank | F.coalesce(F.col(t) == "", F.lit(False))
        aggs += [
            F.sum(F.when(F.col("age").isin(0, -3), c).otherwise(0)).alias(f"{prefix}bad_age"),
            F.sum(F.when(F.col("income").isin(-0.5, 0.0), c).otherwise(0)).alias(f"{prefix}bad_income"),
            F.sum(F.when(blank, c).otherwise(0)).alias(f"{prefix}blank_text"),
        ]
    else:
        aggs += [F.lit(0).alias(f"{prefix}{m}") for m in ("bad_age", "bad_income", "blank_text")]
    return versions.groupBy(key).agg(*aggs)


def data_quality_report(applicants: DataFrame, bureau: DataFrame, key: str = "application_id") -> DataFrame:
    """One quality summary row per input file, as a gate before modelling.

    Both files are reduced to per-id statistics, joined once on the id (which
    also finds the ids missing from the other file) and summed in one pass.
    """
    a = _per_key_stats(applicants, "applicants", key, "a_", True)
    b = _per_key_stats(bureau, "bureau_reports", key, "b_", False)
    j = a.join(b, key, "full")
    metrics = ["rows", "null_labels", "bad_age", "bad_income", "blank_text"]
    aggs = []
    for p, other in (("a_", "b_"), ("b_", "a_")):
        present = F.col(f"{p}rows").isNotNull()
        aggs += [F.coalesce(F.sum(f"{p}{m}"), F.lit(0)).alias(f"{p}{m}") for m in metrics]
        aggs += [
            F.count_if(present).alias(f"{p}distinct_ids"),
            F.count_if(F.col(f"{p}rows") > 1).alias(f"{p}repeated_ids"),
            F.coalesce(F.sum(F.col(f"{p}rows") - F.col(f"{p}versions")), F.lit(0)).alias(f"{p}duplicate_rows"),
            F.count_if(present & F.col(f"{other}rows").isNull()).alias(f"{p}unmatched_ids"),
        ]
    totals = j.agg(*aggs)
    order = [
        "rows", "distinct_ids", "repeated_ids", "duplicate_rows", "null_labels",
        "bad_age", "bad_income", "blank_text", "unmatched_ids",
    ]
    rows = [
        F.struct(F.lit(name).alias("table_name"), *[F.col(f"{p}{m}").cast("long").alias(m) for m in order])
        for name, p in (("applicants", "a_"), ("bureau_reports", "b_"))
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
