"""Statistical column functions that stay inside the JVM.

Spark SQL has no chi-square or normal distribution function, but Apache
Commons Math ships with Spark, so ``java_method`` reaches it without a
Python UDF.  These functions only run over small result tables (one row per
variable or per model term).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Probabilities are clipped to this distance from 0 and 1 before odds are taken.
PROB_EPS = 1e-12


def chi2_upper_tail(x2: Column, df: Column) -> Column:
    """Upper-tail probability of a chi-square statistic, null when ``df`` is 0 or null."""
    q = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (df.cast("double") / 2.0),
        (x2.cast("double") / 2.0),
    ).cast("double")
    return F.when((df > 0) & x2.isNotNull(), q)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard normal tail probability of ``z``: erfc(|z| / sqrt 2)."""
    e = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        (F.abs(z) / F.lit(2.0 ** 0.5)).cast("double"),
    ).cast("double")
    return F.when(z.isNotNull() & ~F.isnan(z), e)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null instead of failing on a zero or null denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def clip_prob(p: Column, eps: float = PROB_EPS) -> Column:
    """Clip a probability to [eps, 1 - eps] so odds and logs stay finite."""
    return F.least(F.greatest(p.cast("double"), F.lit(eps)), F.lit(1.0 - eps))
