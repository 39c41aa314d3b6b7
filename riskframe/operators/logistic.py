"""Unpenalised logistic regression with MLlib, over distinct feature patterns.

Rows are first reduced to distinct feature patterns with their row and bad
counts; the binomial likelihood depends on nothing else, so every fit runs
over the (much smaller) pattern table, with the share of bads as label and
the row count as weight.  The fits are MLlib's
``GeneralizedLinearRegression``.  The stepwise search only compares AICs: it
fits all candidate models of a step side by side, in the same few passes.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.stats import normal_two_sided_p

MAX_ITER = 25
#: A fit has converged when no coefficient moves by more than this.
TOLERANCE = 1e-9
#: Share of a feature's variance left by earlier features below which it counts as collinear with them.
ALIAS_TOL = 1e-7
#: A model of a search is fitted when a further step would lower its deviance by less than this.
SETTLED = 1e-8
DEFAULT_FEATURES = ["woe_dpd30_12m", "woe_cc_util_12m", "woe_trades_12m", "woe_inquiries_12m"]


def pattern_table(df: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Distinct feature patterns with row count ``n`` and bad count ``bads``."""
    rows = df.dropna(subset=[*features, label])
    return rows.groupBy(*features).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(label)).cast("double").alias("bads")
    )


@contextmanager
def _proportions(patterns: DataFrame) -> Iterator[DataFrame]:
    """The patterns with their share of bads as ``label`` and their rows as ``weight``, kept in executor storage for the fits."""
    share = (F.col("bads") / F.col("n")).alias("label")
    rows = patterns.select("*", share, F.col("n").cast("double").alias("weight")).drop("n", "bads").persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _vectors(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="x").transform(rows).select("x", "label", "weight")


@dataclass
class LogitFit:
    """Estimates and standard errors by term; ``kept`` are the features that the fit did not leave out."""

    features: list[str]
    kept: list[str]
    estimates: dict[str, float]
    errors: dict[str, float]
    deviance: float
    null_deviance: float
    n: int
    #: Variance of each kept feature, times the weight, under the weights of the last step of the fit.
    spread: dict[str, float]

    @property
    def loglik(self) -> float:
        return -self.deviance / 2.0

    @property
    def null_loglik(self) -> float:
        return -self.null_deviance / 2.0

    @property
    def aic(self) -> float:
        return self.deviance + 2.0 * (len(self.kept) + 1)

    def estimate(self, term: str) -> float | None:
        return self.estimates.get(term)

    def std_errors(self) -> dict[str, float]:
        return self.errors

    def vif(self) -> dict[str, float]:
        """Diagonal of the inverse correlation matrix of the feature coefficients.

        It equals the variance of a coefficient over what it would be if the
        other features were uncorrelated with its own.
        """
        return {t: self.errors[t] ** 2 * self.spread[t] for t in self.kept}


def correlations(rows: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Correlation matrix of the features, with zeros in the row and column of a constant one."""
    ends = rows.agg(*[F.min(f) for f in features], *[F.max(f) for f in features]).first()
    varying = [i for i in range(len(features)) if ends[i] != ends[i + len(features)]]
    out = np.zeros((len(features), len(features)))
    if varying:
        r = Correlation.corr(_vectors(rows, [features[i] for i in varying]), "x").first()[0].toArray()
        out[np.ix_(varying, varying)] = r
    return out


def non_aliased(r: np.ndarray, features: Sequence[str], tol: float = ALIAS_TOL) -> list[str]:
    """Features left after dropping constant ones and those collinear with earlier ones (in order)."""
    kept: list[int] = []
    for j in range(len(features)):
        with_kept = r[kept, j]
        if r[j, j] - with_kept @ np.linalg.solve(r[np.ix_(kept, kept)], with_kept) > tol:
            kept.append(j)
    return [features[j] for j in kept]


def infinite_vif(r: np.ndarray, features: Sequence[str]) -> list[str]:
    """Features that are constant or an exact linear combination of the others and a constant.

    Leaving such a feature out takes nothing from the space that the features span.
    """
    rank = len(non_aliased(r, features))
    if rank == len(features):
        return []
    found = []
    for i, name in enumerate(features):
        rest = [j for j in range(len(features)) if j != i]
        if len(non_aliased(r[np.ix_(rest, rest)], [features[j] for j in rest])) == rank:
            found.append(name)
    return found


@dataclass
class _Sample:
    """What all fits of a search share: the patterns, their totals and the correlations of the features."""

    rows: DataFrame
    features: list[str]
    r: np.ndarray
    n: float
    bads: float
    #: Deviance of a model that gives every pattern its own share of bads; MLlib counts from there.
    saturated: float

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str]) -> _Sample:
        y, w = F.col("label"), F.col("weight")
        entropy = F.when((y > 0) & (y < 1), -y * F.log(y) - (1.0 - y) * F.log(1.0 - y)).otherwise(0.0)
        n, bads, saturated = rows.agg(F.sum(w), F.sum(w * y), F.sum(2.0 * w * entropy)).first()
        if not n or not 0 < bads < n:
            raise ValueError("a logistic fit needs rows of both labels")
        return cls(rows, list(features), correlations(rows, features), n, bads, saturated)

    def correlations(self, features: Sequence[str]) -> np.ndarray:
        at = [self.features.index(f) for f in features]
        return self.r[np.ix_(at, at)]

    def fit(self, features: Sequence[str], with_spread: bool = True) -> LogitFit:
        kept = non_aliased(self.correlations(features), features)
        p = self.bads / self.n
        null_deviance = -2.0 * (self.bads * math.log(p) + (self.n - self.bads) * math.log(1.0 - p))
        if not kept:
            estimates, errors = {"intercept": math.log(p / (1.0 - p))}, {"intercept": 1.0 / math.sqrt(self.n * p * (1.0 - p))}
            return LogitFit(list(features), [], estimates, errors, null_deviance, null_deviance, round(self.n), {})
        data = _vectors(self.rows, kept)
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", featuresCol="x", labelCol="label", weightCol="weight",
            predictionCol="mu", regParam=0.0, maxIter=MAX_ITER, tol=TOLERANCE,
        ).fit(data)
        if model.summary.numIterations >= MAX_ITER:
            warnings.warn(f"the logistic fit on {kept} has not converged after {MAX_ITER} steps", stacklevel=3)
        terms = [*kept, "intercept"]
        return LogitFit(
            list(features), kept,
            dict(zip(terms, [*model.coefficients.toArray().tolist(), model.intercept])),
            dict(zip(terms, model.summary.coefficientStandardErrors)),
            self.saturated + model.summary.deviance, null_deviance, round(self.n),
            _spread(model.transform(data), kept) if with_spread else {},
        )


class _Search:
    """AICs of many models: a pass over the patterns takes one Newton step for each model that still moves."""

    def __init__(self, sample: _Sample):
        self.sample = sample
        #: Deviance and estimates by the features that a model keeps.
        self.known: dict[frozenset[str], tuple[float, dict[str, float]]] = {}

    def aics(self, models: Sequence[Sequence[str]], near: Sequence[str] = ()) -> list[float]:
        """The models' AICs; the steps start from the estimates of the model ``near``, if that is known."""
        kept = [frozenset(non_aliased(self.sample.correlations(m), m)) for m in models]
        start = self.known.get(frozenset(near), (0.0, {}))[1]
        moving = {}
        for model in kept:
            if model not in self.known:
                terms = ["intercept", *sorted(model)]
                moving[model] = terms, np.array([start.get(t, 0.0) for t in terms]), math.inf
        for _ in range(MAX_ITER):
            if not moving:
                break
            sums = _newton_sums(self.sample.rows, self.sample.features, [(t, b) for t, b, _ in moving.values()])
            for (model, (terms, estimates, last)), (deviance, slope, curvature) in zip(list(moving.items()), sums):
                if not deviance <= last + 1e-6 * abs(deviance):
                    del moving[model]
                    continue
                step = np.linalg.lstsq(curvature, slope)[0]
                left = float(slope @ step)
                if left < SETTLED:
                    self.known[model] = deviance - left, dict(zip(terms, estimates))
                    del moving[model]
                else:
                    moving[model] = terms, estimates + step, deviance
        for model in {m for m in kept if m not in self.known}:
            fitted = self.sample.fit(sorted(model), with_spread=False)
            self.known[model] = fitted.deviance, fitted.estimates
        return [float(self.known[m][0]) + 2.0 * (len(m) + 1) for m in kept]


def _newton_sums(rows: DataFrame, features: Sequence[str], models: Sequence[tuple[list[str], np.ndarray]]) -> list[tuple]:
    """Deviance, slope and curvature of the log-likelihood of each (terms, estimates) model, from one pass over the patterns."""
    place = {t: i for i, t in enumerate(["intercept", *features])}
    columns = [([place[t] for t in terms], estimates) for terms, estimates in models]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[features].to_numpy(float)])
            y, w = batch["label"].to_numpy(), batch["weight"].to_numpy()
            parts = []
            for at, estimates in columns:
                own = x[:, at]
                link = own @ estimates
                mu = np.exp(-np.logaddexp(0.0, -link))
                deviance = 2.0 * (w @ (np.logaddexp(0.0, link) - y * link))
                parts += [[deviance], own.T @ (w * (y - mu)), ((own.T * (w * mu * (1.0 - mu))) @ own).ravel()]
            total += np.concatenate(parts)
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total]})

    total = sum(np.array(r.sums) for r in rows.mapInPandas(summed, "sums array<double>").collect())
    out = []
    for terms, _ in models:
        k = len(terms)
        own, total = np.split(total, [1 + k + k * k])
        out.append((own[0], own[1 : k + 1], own[k + 1 :].reshape(k, k)))
    return out


def _spread(predicted: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Sum of squares of each feature around its mean, rows weighted by weight x mu x (1 - mu)."""
    w = F.col("weight") * F.col("mu") * (1.0 - F.col("mu"))
    stats = predicted.select("x", w.alias("w")).agg(
        Summarizer.metrics("variance").summary(F.col("x"), F.col("w")).alias("s"), F.sum("w"), F.sum(F.col("w") * F.col("w"))
    ).first()
    # The summarizer's variance is the sum of squares over this denominator.
    denominator = stats[1] - stats[2] / stats[1]
    return {f: float(v) * denominator for f, v in zip(features, stats["s"]["variance"])}


def fit(patterns: DataFrame, features: Sequence[str]) -> LogitFit:
    """Maximum-likelihood fit; constant features and those collinear with earlier ones are left out.

    Raises ValueError when the patterns do not hold rows of both labels.
    """
    with _proportions(patterns) as rows:
        return _Sample.of(rows, features).fit(features)


def coefficient_frame(spark, fitted: LogitFit) -> DataFrame:
    """(term, estimate) rows: the intercept, then every requested feature (null when left out)."""
    rows = [("intercept", fitted.estimate("intercept"))] + [(f, fitted.estimate(f)) for f in fitted.features]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def summary_frame(spark, fitted: LogitFit) -> DataFrame:
    """Coefficient table with standard errors, z, p-values and fit statistics on every row."""
    se = fitted.std_errors()
    rows = []
    for term in ["intercept", *fitted.features]:
        est = fitted.estimate(term)
        s = se.get(term)
        z = est / s if est is not None and s else None
        rows.append((term, est, s if est is not None else None, z))
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("estimate", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()),
            T.StructField("z", T.DoubleType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "term", "estimate", "std_error", "z",
        normal_two_sided_p(F.col("z")).alias("p_value"),
        F.lit(fitted.deviance).alias("deviance"),
        F.lit(fitted.null_deviance).alias("null_deviance"),
        F.lit(fitted.aic).alias("aic"),
        F.lit(fitted.n).cast("long").alias("n"),
    )


def p_values(fitted: LogitFit) -> dict[str, float]:
    se = fitted.std_errors()
    out = {}
    for t in fitted.kept:
        z = fitted.estimate(t) / se[t] if se[t] else float("inf")
        out[t] = math.erfc(abs(z) / math.sqrt(2.0))
    return out


def log_odds(coefficients: Mapping[str, float | None]) -> Column:
    """Log-odds of default from the columns that the terms name; terms without an estimate are left out."""
    link = F.lit(float(coefficients.get("intercept") or 0.0))
    for term, est in coefficients.items():
        if term != "intercept" and est is not None:
            link = link + F.lit(float(est)) * F.col(term)
    return link


def probability(link: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-link))


def predict(df: DataFrame, coefficients: DataFrame | dict[str, float | None], keep: Sequence[str] = ()) -> DataFrame:
    """Log-odds and probability of default from a (term, estimate) table; a null feature gives null.

    Further columns of ``df`` named in ``keep`` stay with their row.
    """
    if isinstance(coefficients, DataFrame):
        coefficients = {r["term"]: r["estimate"] for r in coefficients.collect()}
    link = log_odds(coefficients)
    return df.select("application_id", "label", *keep, link.alias("link"), probability(link).alias("prob_bad"))


def stepwise_aic(patterns: DataFrame, candidates: Sequence[str], start: Sequence[str] | None = None) -> list[tuple]:
    """Both-direction stepwise search by AIC; returns (step, action, term, aic, n_terms) rows.

    Every step lowers the AIC, so no model comes back and the search ends.
    """
    current = list(start if start is not None else candidates)
    with _proportions(patterns) as rows:
        sample = _Sample.of(rows, sorted({*candidates, *current}))
        search = _Search(sample)
        aic = search.aics([current])[0]
        trace = [(0, "start", None, aic, len(current))]
        for step in count(1):
            moves = [("drop", t, [f for f in current if f != t]) for t in current]
            moves += [("add", t, [*current, t]) for t in candidates if t not in current]
            if not moves:
                break
            aics = search.aics([features for _, _, features in moves], near=current)
            best, (action, term, features) = min(zip(aics, moves), key=lambda tried: (tried[0], tried[1][1]))
            if not best < aic:
                break
            current, aic = features, best
            trace.append((step, action, term, aic, len(current)))
    return trace


def _worst(values: dict[str, float], limit: float) -> tuple[str, float] | None:
    """The term with the highest value above ``limit``, by name among equals."""
    over = [(-v, t) for t, v in values.items() if v > limit]
    return (min(over)[1], -min(over)[0]) if over else None


def backward_elimination(patterns: DataFrame, features: Sequence[str], max_vif: float = 5.0, max_p: float = 0.05) -> list[tuple]:
    """Drop the worst-VIF term while any VIF exceeds ``max_vif``, then the worst p-value; returns the trace."""
    current = list(features)
    trace = [(0, None, None, None, len(current))]
    with _proportions(patterns) as rows:
        sample = _Sample.of(rows, current)
        while current:
            dependent = infinite_vif(sample.correlations(current), current)
            if dependent:
                worst, reason = (min(dependent), math.inf), "vif"
            else:
                fitted = sample.fit(current)
                worst, reason = _worst(fitted.vif(), max_vif), "vif"
                if worst is None:
                    worst, reason = _worst(p_values(fitted), max_p), "p"
            if worst is None:
                break
            term, value = worst
            current = [t for t in current if t != term]
            trace.append((len(trace), term, reason, value, len(current)))
    return trace
