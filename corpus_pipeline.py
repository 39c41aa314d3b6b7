"""Turns raw documents into token ids for training, stage by stage.

Toxic documents and repeated texts go first, then near-duplicates; what is
left is mixed to the sources' target weights and encoded.  The stages decide
on narrow tables; the texts themselves are not shuffled as long as the rows to
be dropped are few enough to be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.joins import bounded_broadcast
from riskframe.llm import bpe, exact_dedup, jobs, mixing, simhash, toxicity
from riskframe.session import materialize

#: Decisions on more rows than this are joined to the documents by a shuffle.
BROADCAST_DECISIONS = 1_000_000


def _known_id() -> Column:
    """doc_id; for a document without one, a number from 2**62 on that its text and source give."""
    made = F.shiftrightunsigned(F.xxhash64("text", "source"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce("doc_id", made)


def _named(docs: DataFrame) -> DataFrame:
    """The documents, each with a doc_id by which a decision finds back to it."""
    return docs.withColumn("doc_id", _known_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects; it learns from the table labels."""
    model = toxicity.learnt(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    scored = toxicity.score(numbered, model, f"c{docs.columns.index('text')}", numbered.columns)
    return scored.where(F.col("score") < toxicity.REJECT_FROM).drop("score").toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every distinct text: one with the smallest doc_id.

    Of several such rows, as when a row was delivered twice, the first in the
    order of all columns stays.
    """
    judged = exact_dedup.exact_duplicates(_named(docs)).groupBy("doc_id", "text_sha256", "kept").agg(F.count("*").alias("rows"))
    marks = materialize(judged.where("not kept or rows > 1"))
    known = marks.select(F.col("doc_id").alias("known_id"), F.unhex("text_sha256").alias("digest"), "kept")
    document = F.struct(*docs.columns).alias("document")
    rows = docs.select(document, _known_id().alias("known_id"), exact_dedup.text_digest().alias("digest"))
    rows = rows.join(bounded_broadcast(known, BROADCAST_DECISIONS), ["known_id", "digest"], "left")
    once = rows.where("kept is null").select("document.*")
    if marks.where("kept").isEmpty():
        return once
    again = rows.where("kept").groupBy("known_id", "digest").agg(F.min("document").alias("document"))
    return once.unionByName(again.select("document.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near-duplicates."""
    groups = simhash.near_duplicates(_named(docs), shingle_words=3, max_distance=2)
    gone = materialize(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("known_id")).distinct())
    rows = docs.select(F.struct(*docs.columns).alias("document"), _known_id().alias("known_id"))
    return rows.join(bounded_broadcast(gone, BROADCAST_DECISIONS), "known_id", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source meets its target; a document taken n times gives n rows."""
    plan = mixing.mix_plan(jobs.sized(_named(docs)))
    rows = docs.select(F.struct(*docs.columns).alias("document"), _known_id().alias("doc_id"), F.array("source").alias("sources"))
    taken = mixing.take(rows, plan).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded_sha256) of every row.

    ``ids`` holds the text's token ids as little-endian unsigned 32-bit
    integers.  They are decoded again, and the digest of the decoded text
    shows whether they stand for the text they came from.
    """
    coded = bpe.encode(docs, bpe.tokenizer_file(None, "byte_bpe_50k.json"), decoded=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents, each written before the next reads it.

    An empty table gives an empty result.  Null texts count as empty, so one
    of them stays; documents without doc_id are judged like any other.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
