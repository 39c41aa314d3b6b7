"""The model-run registry: parameter text and parent chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.joins import BROADCAST_MAX_ROWS
from riskframe.session import materialize


def _stripped(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def model_params(runs: DataFrame) -> DataFrame:
    """One row per run and parameter from 'name=value; ...' text; a repeated name keeps its last value."""
    entries = runs.select("run_id", "model_type", F.posexplode(F.split(F.col("params"), ";")).alias("pos", "entry"))
    entries = entries.withColumn("entry", _stripped(F.col("entry"))).where(F.col("entry") != "")
    eq = F.locate("=", F.col("entry"))
    parsed = entries.select(
        "run_id", "model_type", "pos",
        F.when(eq > 0, _stripped(F.expr("substring(entry, 1, locate('=', entry) - 1)"))).otherwise(F.col("entry")).alias("param"),
        F.when(eq > 0, _stripped(F.expr("substring(entry, locate('=', entry) + 1)"))).alias("value"),
    )
    last = parsed.groupBy("run_id", "param").agg(
        F.max_by(F.struct("value", "model_type"), "pos").alias("v")
    )
    return last.select("run_id", F.col("v.model_type").alias("model_type"), "param", F.col("v.value").alias("value"))


def model_run_lineage(runs: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Each run's chain of parents up to its root, with features dropped and added since its parent.

    The chain is followed one link per round with a join against the
    registry; a round is a small job and the number of rounds is bounded by
    the number of runs, so a cycle cannot loop forever.
    """
    reg = runs.select("run_id", "parent_run", "features").cache()
    links = reg.select(F.col("run_id").alias("node"), F.col("parent_run").alias("next"))
    state = reg.select(
        "run_id",
        F.col("run_id").alias("cur"),
        F.array(F.col("run_id")).alias("path"),
        F.lit(False).alias("broken"),
        F.lit(False).alias("cyclic"),
        F.lit(False).alias("done"),
    )
    n_runs = reg.count()
    limit = max_steps if max_steps is not None else n_runs + 1
    # The registry is shipped to every task only below a row bound; above it the joins shuffle.
    hint = F.broadcast if n_runs <= BROADCAST_MAX_ROWS else (lambda df: df)
    for _ in range(limit):
        step = state.join(hint(links), state["cur"] == links["node"], "left").join(
            hint(links.select(F.col("node").alias("known"))), F.col("next") == F.col("known"), "left"
        )
        active = ~F.col("done")
        no_parent = F.col("next").isNull()
        missing = F.col("next").isNotNull() & F.col("known").isNull()
        loop = F.col("next").isNotNull() & F.array_contains(F.col("path"), F.col("next"))
        advance = active & ~no_parent & ~missing & ~loop
        state = step.select(
            "run_id",
            F.when(advance, F.col("next")).otherwise(F.col("cur")).alias("cur"),
            F.when(advance, F.concat(F.array(F.col("next")), F.col("path"))).otherwise(F.col("path")).alias("path"),
            (F.col("broken") | (active & missing)).alias("broken"),
            (F.col("cyclic") | (active & ~missing & loop)).alias("cyclic"),
            (F.col("done") | ~advance).alias("done"),
        )
        state = materialize(state)
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    parent = reg.select(F.col("run_id").alias("p_id"), F.col("features").alias("p_features"))
    me = reg.select(F.col("run_id").alias("m_id"), "parent_run", "features")
    diff = me.join(hint(parent), F.col("parent_run") == F.col("p_id"), "left").select(
        F.col("m_id").alias("run_id"),
        F.when(F.col("p_id").isNotNull(), F.array_sort(F.array_except(F.col("p_features"), F.col("features"))))
        .otherwise(F.array().cast("array<string>")).alias("dropped_features"),
        F.when(F.col("p_id").isNotNull(), F.array_sort(F.array_except(F.col("features"), F.col("p_features"))))
        .otherwise(F.array().cast("array<string>")).alias("added_features"),
    )
    out = state.join(diff, "run_id")
    return out.select(
        "run_id",
        F.col("cur").alias("root_run"),
        (F.size("path") - 1).cast("int").alias("depth"),
        "path", "broken", "cyclic", "dropped_features", "added_features",
    )
