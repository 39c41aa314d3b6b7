"""Jobs that test, bin, weigh and encode the applicant and bureau variables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import binning, selection
from riskframe.operators.binning import MODEL_VARIABLES, NUMERIC_VARIABLES, TEXT_VARIABLES
from riskframe.plans.applications import clean_table, merged_applications
from riskframe.session import materialize, remember_stage, run_dir, shared_stage, write_parquet
from riskframe.sources.tables import table_path
from riskframe.sources.tables import read_bin_plan


def application_inputs(data_dir: str) -> list[str]:
    """The input files every table derived from the clean applications depends on."""
    return [table_path(data_dir, "applicants"), table_path(data_dir, "bureau_reports")]


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods and bads per value of the 27 variables over the clean applications (shared per session)."""

    def build():
        stacked = binning.stack_variables(clean_table(spark, data_dir), NUMERIC_VARIABLES, TEXT_VARIABLES)
        return binning.value_counts(stacked)

    return shared_stage(spark, "clean_counts", application_inputs(data_dir), build)


def clean_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine bins with WOE and IV of the 27 variables over the clean applications (shared per session)."""
    return shared_stage(
        spark, "clean_woe", application_inputs(data_dir), lambda: woe_table_of(clean_counts(spark, data_dir))
    )


def fine_bin_table(counts: DataFrame) -> DataFrame:
    fitted = binning.fit_cuts(counts, NUMERIC_VARIABLES)
    fitted.text = list(TEXT_VARIABLES)
    return binning.fine_bins(counts, fitted)


def woe_table_of(counts: DataFrame) -> DataFrame:
    return binning.weigh_bins(fine_bin_table(counts))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine classes of the 27 variables at their distinct deciles, a bin per text level."""
    return fine_bin_table(clean_counts(spark, data_dir)).select(
        "variable", "bin_no", "lower", "upper", "min_value", "max_value", "level", "is_null_bin", "n"
    )


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence and cumulative information value per fine bin."""
    return clean_woe_table(spark, data_dir).select(
        "variable", "bin_no", "n", "goods", "bads", "share", "woe", "iv_part", "cum_iv"
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables ranked by total information value."""
    return binning.information_value(clean_woe_table(spark, data_dir))


def top_variables_by_iv(spark: SparkSession, data_dir: str, first: int = 1, count: int = 6) -> DataFrame:
    """WOE tables of one page of the information-value ranking."""
    woe = clean_woe_table(spark, data_dir)
    return binning.top_variables(woe, binning.information_value(woe), first, count)


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square of each variable's levels against the label."""
    return selection.chi_square_test(clean_counts(spark, data_dir))


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and information value per variable, for choosing model features."""
    iv = binning.information_value(clean_woe_table(spark, data_dir))
    return selection.feature_screening(selection.chi_square_test(clean_counts(spark, data_dir)), iv)


def coarse_classing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned coarse groups of each variable in the bin plan, with pooled WOE and IV."""
    return binning.coarse_classing(clean_counts(spark, data_dir), read_bin_plan(spark, data_dir))


def approx_quantile_bins(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Decile cut points of the numeric variables from a mergeable quantile sketch."""
    stacked = binning.stack_variables(clean_table(spark, data_dir), NUMERIC_VARIABLES, [])
    probs = [j / 10 for j in range(1, 10)]
    cuts = stacked.where(F.col("num").isNotNull()).groupBy("variable").agg(
        F.percentile_approx("num", probs, accuracy).alias("cuts")
    )
    return cuts.select("variable", F.posexplode("cuts").alias("pos", "cut")).select(
        "variable", (F.col("pos") + 1).cast("int").alias("cut_no"), F.col("cut").cast("double").alias("cut")
    )


#: Values that the imputing WOE tables keep in the missing bin besides nulls.
def _missing_markers():
    from riskframe.operators.cleaning import INVALID_AGE, INVALID_INCOME

    marks = {v: F.col(v) == "" for v in TEXT_VARIABLES}
    marks["age"] = F.col("age").isin(*INVALID_AGE)
    marks["income"] = F.col("income").isin(*INVALID_INCOME)
    return marks


def woe_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE tables where invalid and missing values form a bin of their own instead of being dropped."""
    rows = merged_applications(spark, data_dir).where(F.col("label").isNotNull())
    counts = materialize(
        binning.value_counts(binning.stack_variables(rows, NUMERIC_VARIABLES, TEXT_VARIABLES, _missing_markers()))
    )
    woe = woe_table_of(counts)
    return woe.select(
        "variable", "bin_no", F.col("is_null_bin").alias("is_missing"), "lower", "upper", "level",
        "n", "goods", "bads", "woe", "iv_part",
    )


def fit_woe_encoder(clean: DataFrame) -> tuple[binning.WoeEncoder, DataFrame]:
    """Fit the fine-class WOE table on ``clean`` rows; returns the encoder and its table."""
    counts = materialize(binning.value_counts(binning.stack_variables(clean, NUMERIC_VARIABLES, TEXT_VARIABLES)))
    table = materialize(woe_table_of(counts))
    return binning.WoeEncoder.from_table(table, NUMERIC_VARIABLES, TEXT_VARIABLES), table


def clean_woe_encoder(spark: SparkSession, data_dir: str) -> tuple[binning.WoeEncoder, DataFrame]:
    """The encoder of the shared WOE table of all clean applications, and that table."""
    table = clean_woe_table(spark, data_dir)
    return binning.WoeEncoder.from_table(table, NUMERIC_VARIABLES, TEXT_VARIABLES), table


def encode(clean: DataFrame, encoder: binning.WoeEncoder, keep: Sequence[str] = ()) -> DataFrame:
    """The model input of the clean applications; further columns named in ``keep`` stay with their row."""
    return encoder.transform(clean, ["application_id", "label", "balance_lakh", *keep], MODEL_VARIABLES)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input table: each application's 27 values replaced by their bin's WOE; keeps the bin table."""
    encoder, table = clean_woe_encoder(spark, data_dir)
    out = run_dir(spark, "woe_encode")
    table.write.parquet(f"{out}/bins")
    encoded = write_parquet(encode(clean_table(spark, data_dir), encoder), f"{out}/encoded")
    return remember_stage(spark, "encoded", application_inputs(data_dir), encoded)
