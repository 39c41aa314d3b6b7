"""Jobs that split the clean applications, fit logistic scorecards and score applications."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import evaluation as ev
from riskframe.operators import logistic as lg
from riskframe.operators import sampling
from riskframe.operators import scorecard as sc
from riskframe.operators.binning import APPLICANT_VARIABLES, BUREAU_VARIABLES
from riskframe.plans.applications import clean_table
from riskframe.plans.features import application_inputs, clean_woe_encoder, encode, fit_woe_encoder
from riskframe.session import materialize, run_dir, shared_stage, write_parquet

APPLICANT_WOE = [f"woe_{v}" for v in APPLICANT_VARIABLES]
BUREAU_WOE = [f"woe_{v}" for v in BUREAU_VARIABLES]


def stratified_split(spark: SparkSession, data_dir: str, ratio: float = sampling.TRAIN_RATIO, seed: int = sampling.SEED) -> DataFrame:
    """Seeded 70/30 split of the clean applications with exact class sizes."""
    return sampling.stratified_split(clean_table(spark, data_dir), ratio, seed)


def encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE model input over all clean applications, bins fitted on the same rows (shared per session)."""

    def build():
        encoder, _ = clean_woe_encoder(spark, data_dir)
        return encode(clean_table(spark, data_dir), encoder)

    return shared_stage(spark, "encoded", application_inputs(data_dir), build)


def _patterns(encoded: DataFrame, features) -> DataFrame:
    return materialize(lg.pattern_table(encoded, features))


def logistic_fit(spark: SparkSession, data_dir: str, features=tuple(lg.DEFAULT_FEATURES)) -> DataFrame:
    """Maximum-likelihood coefficients of the default model; the coefficient table is saved."""
    fitted = lg.fit(_patterns(encoded_table(spark, data_dir), list(features)), list(features))
    return write_parquet(lg.coefficient_frame(spark, fitted), run_dir(spark, "logistic_fit"))


def logistic_summary(spark: SparkSession, data_dir: str, features=tuple(lg.DEFAULT_FEATURES)) -> DataFrame:
    """Coefficients with standard errors, z, p-values, deviances and AIC."""
    fitted = lg.fit(_patterns(encoded_table(spark, data_dir), list(features)), list(features))
    return lg.summary_frame(spark, fitted)


def vif(spark: SparkSession, data_dir: str, features=tuple(lg.DEFAULT_FEATURES)) -> DataFrame:
    """Variance inflation factor of each feature; null for one that the fit left out as constant or collinear."""
    fitted = lg.fit(_patterns(encoded_table(spark, data_dir), list(features)), list(features))
    known = fitted.vif()
    rows = [(t, known.get(t)) for t in features]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("vif", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def stepwise_aic(spark: SparkSession, data_dir: str, candidates=tuple(APPLICANT_WOE)) -> DataFrame:
    """Both-direction stepwise AIC trace starting from all candidates."""
    trace = lg.stepwise_aic(_patterns(encoded_table(spark, data_dir), list(candidates)), list(candidates))
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField("action", T.StringType()),
            T.StructField("term", T.StringType()),
            T.StructField("aic", T.DoubleType()),
            T.StructField("n_terms", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(trace, schema)


def backward_elimination(spark: SparkSession, data_dir: str, features=tuple(BUREAU_WOE), max_vif: float = 5.0, max_p: float = 0.05) -> DataFrame:
    """Trace of terms dropped for variance inflation, then for p-value."""
    trace = lg.backward_elimination(_patterns(encoded_table(spark, data_dir), list(features)), list(features), max_vif, max_p)
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField("dropped", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("n_features", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(trace, schema)


def logistic_predict(spark: SparkSession, data_dir: str, features=tuple(lg.DEFAULT_FEATURES)) -> DataFrame:
    """Log-odds and probability of default of every encoded application under the default fit."""
    encoded = encoded_table(spark, data_dir)
    fitted = lg.fit(_patterns(encoded, list(features)), list(features))
    coefs = {"intercept": fitted.estimate("intercept"), **{f: fitted.estimate(f) for f in features}}
    return lg.predict(encoded, coefs)


def woe_scorecard_build(
    spark: SparkSession,
    data_dir: str,
    features=tuple(lg.DEFAULT_FEATURES),
    seed: int = sampling.SEED,
    pd_cutoff: float = sc.PD_CUTOFF,
) -> DataFrame:
    """Clean table to split, train-fitted WOE, logistic model, probability, score and decision.

    Writes the scored applications, the bin table, the coefficients and the
    train and test metrics into one run folder.
    """
    out = run_dir(spark, "woe_scorecard_build")
    clean = clean_table(spark, data_dir)
    split = materialize(sampling.stratified_split(clean, seed=seed))
    rows = materialize(clean.join(split.select("application_id", "is_train"), "application_id"))
    encoder, bins = fit_woe_encoder(rows.where(F.col("is_train")))
    bins.write.parquet(f"{out}/bins")
    encoded = materialize(encode(rows, encoder, ["is_train"]))
    fitted = lg.fit(materialize(lg.pattern_table(encoded.where(F.col("is_train")), list(features))), list(features))
    lg.coefficient_frame(spark, fitted).write.parquet(f"{out}/coefficients")
    coefs = {"intercept": fitted.estimate("intercept"), **{f: fitted.estimate(f) for f in features}}
    scored = lg.predict(encoded, coefs, ["is_train"]).select(
        "application_id", "label", "is_train", "prob_bad",
        sc.score_of(F.col("prob_bad")).alias("score"),
        sc.decision(F.col("prob_bad"), pd_cutoff).alias("decision"),
    )
    table = write_parquet(scored, f"{out}/scored")
    metrics = ev.metrics_from_counts(
        ev.confusion_matrix(table.withColumn("sample", F.when(F.col("is_train"), "train").otherwise("test")), pd_cutoff, ["sample"]),
        ["sample"],
    )
    metrics.write.parquet(f"{out}/metrics")
    model = json.dumps({"features": list(features), "coefficients": coefs, "aic": fitted.aic})
    spark.range(1).select(F.lit(model).alias("value")).write.text(f"{out}/model_json")
    return table
