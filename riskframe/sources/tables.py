"""Declared schemas and readers for the scorecard input tables.

Every table is read with an explicit schema so that a malformed file fails
loudly instead of silently changing types, and so that Spark can prune
columns and push filters into the Parquet scan.  Tables with flat columns
can also be given as headed CSV files, with ``NA`` for a missing value.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import path_exists

APPLICANT_FIELDS = [
    ("application_id", T.LongType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("marital_status", T.StringType()),
    ("dependents", T.IntegerType()),
    ("income", T.DoubleType()),
    ("education", T.StringType()),
    ("profession", T.StringType()),
    ("residence_type", T.StringType()),
    ("months_residence", T.IntegerType()),
    ("months_company", T.IntegerType()),
    ("label", T.IntegerType()),
    ("received_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
    ("load_seq", T.LongType()),
]

BUREAU_MEASURES = [
    "dpd90_6m", "dpd60_6m", "dpd30_6m", "dpd90_12m", "dpd60_12m", "dpd30_12m",
    "cc_util_12m", "trades_6m", "trades_12m", "pl_trades_6m", "pl_trades_12m",
    "inquiries_6m", "inquiries_12m", "home_loan", "outstanding_balance",
    "total_trades", "auto_loan",
]

BUREAU_FIELDS = (
    [("application_id", T.LongType())]
    + [(c, T.LongType() if c == "outstanding_balance" else T.IntegerType()) for c in BUREAU_MEASURES]
    + [("label", T.IntegerType()), ("pulled_at", T.TimestampType()), ("load_seq", T.LongType())]
)

SCORE_FIELDS = [
    ("run_id", T.StringType()),
    ("application_id", T.LongType()),
    ("prob_bad", T.DoubleType()),
    ("scored_at", T.TimestampType()),
]

RUN_FIELDS = [
    ("run_id", T.StringType()),
    ("model_type", T.StringType()),
    ("features", T.ArrayType(T.StringType())),
    ("parent_run", T.StringType()),
    ("seed", T.IntegerType()),
    ("params", T.StringType()),
    ("trained_at", T.TimestampType()),
    ("notes", T.StringType()),
]

PLAN_FIELDS = [
    ("variable", T.StringType()),
    ("group_no", T.IntegerType()),
    ("lower", T.DoubleType()),
    ("upper", T.DoubleType()),
    ("level", T.StringType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "applicants": _struct(APPLICANT_FIELDS),
    "bureau_reports": _struct(BUREAU_FIELDS),
    "model_scores": _struct(SCORE_FIELDS),
    "model_runs": _struct(RUN_FIELDS),
    "bin_plan": _struct(PLAN_FIELDS),
}

#: Columns of the applicant form, without load bookkeeping.
APPLICANT_COLUMNS = [n for n, _ in APPLICANT_FIELDS if n not in ("received_at", "loaded_at", "load_seq")]
#: Text columns of the applicant form.
TEXT_COLUMNS = ["gender", "marital_status", "education", "profession", "residence_type"]


#: Token that marks a missing value in CSV files.
CSV_NULL = "NA"


def table_path(data_dir: str, name: str) -> str:
    """``name.parquet`` in the data folder, or ``name.csv`` when only the CSV file is there."""
    spark = SparkSession.active()
    parquet, csv = f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema, whatever the spelling of its headers."""
    path = table_path(data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name])
    raw = spark.read.parquet(path)
    if set(SCHEMAS[name].names) <= set(raw.columns):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return conform(raw, SCHEMAS[name], path)


def stream_table(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of a known table as a stream: a folder or single file of Parquet, or of headed CSV if named so."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    if source.rstrip("/").endswith(".csv"):
        options |= {"header": True, "nullValue": CSV_NULL}
        headers = spark.read.options(**options).csv(source).schema
        raw = spark.readStream.schema(headers).options(**options).csv(stream_source(spark, source))
        return conform(raw, SCHEMAS[name], source)
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(stream_source(spark, source))


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file as a one-file glob."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else f"{path[:-1]}[{path[-1]}]"


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def read_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau_reports")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def read_bin_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bin_plan")


def snake_case(name: str) -> str:
    """Normalise a header such as ``No.of.times.90.DPD`` or ``Performance Tag`` to snake_case."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case, so no name holds a dot Spark would read as field access."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with ``NA`` as the missing token into the declared schema.

    Headers are matched to the schema by their snake_case name, not by
    position, and each column is cast to its declared type; a declared
    column absent from the file is an error.  Only flat schemas can be read
    from CSV.  A quoted empty field (``""``) is a blank string, which the
    cleaning rules treat apart from a missing value; an unquoted empty
    field reads as missing.
    """
    raw = spark.read.option("header", True).option("nullValue", CSV_NULL).option("inferSchema", False).csv(path)
    return conform(raw, schema, path)


def conform(raw: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """The declared columns, matched by snake_case name and cast to their declared types; a missing one is an error."""
    named = normalise_columns(raw)
    missing = [f.name for f in schema.fields if f.name not in named.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files with ``NA`` for missing values."""
    df.write.option("header", True).option("nullValue", CSV_NULL).csv(path)
