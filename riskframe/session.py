"""Where jobs keep the tables they write and the state they checkpoint.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), so every
executor sees the same files and a lost executor never takes written
results with it.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session.

    A cluster must name one in ``spark.checkpoint.dir``.  Only a session
    with a local master, where driver and executors share one machine, gets
    a fresh temporary folder when none is set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="riskframe-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder exists, in whatever store its path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` inside the shared folder."""
    return f"{shared_dir(spark)}/riskframe/{name}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, which also cuts the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared folder and continue from the written table.

    Used for intermediate tables that several later steps read, so they are
    computed once and are not lost with an executor.  Writing Parquet keeps
    the computation to a single pass, where ``checkpoint`` would run the
    plan twice unless it was persisted first.
    """
    return write_parquet(df, run_dir(df.sparkSession, "stage"))


def input_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, length, modification time) of each input, read through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            sig.append((p, -1, -1))
            continue
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        sig.append((p, int(summary.getLength()), int(status.getModificationTime())))
    return tuple(sig)


_STAGES: dict = {}


def shared_value(spark: SparkSession, name: str, inputs: list[str], build):
    """A value built once per session and input state, such as a fitted model, and reused by later jobs.

    Like ``shared_stage`` it is rebuilt when the session, the shared folder or
    the size or modification time of any input changes.
    """
    key = (id(spark._jsparkSession), shared_dir(spark), name, input_signature(spark, inputs))
    if key not in _STAGES:
        _STAGES[key] = build()
    return _STAGES[key]


def remember_stage(spark: SparkSession, name: str, inputs: list[str], table: DataFrame) -> DataFrame:
    """Register a table a job has already written as the shared stage ``name``."""
    _STAGES[(id(spark._jsparkSession), shared_dir(spark), name, input_signature(spark, inputs))] = table
    return table


def shared_stage(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """A materialized intermediate table, reused by later jobs of the same session.

    The table is rebuilt when the session, the shared folder or the size or
    modification time of any input changes.
    """
    key = (id(spark._jsparkSession), shared_dir(spark), name, input_signature(spark, inputs))
    hit = _STAGES.get(key)
    if hit is not None:
        return hit
    table = materialize(build())
    _STAGES[key] = table
    return table
