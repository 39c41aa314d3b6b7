"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bpe, exact_dedup, language, mixing, quality, sharding, simhash, token_count, toxicity, urls, whitening
from riskframe.llm.text import word_count
from riskframe.session import materialize

TOKEN_LIMIT = 4096
SHARDS = 40
COMPONENTS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every distinct text."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a training mix with weighted sources."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix(sized(docs)).select("doc_id", "size", "source_size", "target", "taken")


def sized(docs: DataFrame) -> DataFrame:
    """Documents as input of a mix: their number of words, and their source as the only one."""
    return docs.select("doc_id", word_count("text").alias("size"), F.array("source").alias("sources"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests.

    ``tokenizers``: folder of the vocabulary files, by default TOKENIZER_DIR.
    """
    file = bpe.tokenizer_file(tokenizers, "byte_bpe_50k.json")
    return bpe.encode(_table(spark, data_dir, "documents"), file, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens.

    ``tokenizers``: folder of the vocabulary files, by default TOKENIZER_DIR.
    """
    counts = token_count.count_tokens(_table(spark, data_dir, "documents"), bpe.tokenizer_file(tokenizers, "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, learnt from the documents."""
    return language.identify(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, by the rules on its url."""
    return urls.judge_urls(_table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 40 shards of near equal bytes every document goes to, and its place there."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_components(vectors: DataFrame, column: str) -> DataFrame:
    """A row for every vector of integers (vec_id, ``column``) and each of its first eight whitened components.

    deviation is the vector's squared distance from the mean times the square
    of the number n of vectors, in whole numbers; null where a long cannot hold it.
    """
    rows = materialize(vectors.select("vec_id", F.col(column).alias("x")))
    model = whitening.fit(rows, "x", COMPONENTS)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], shape)
    sums = rows.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    total = F.lit([s.value for s in sums.collect()])
    apart = F.zip_with("x", total, lambda x, s: (x * model.rows - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    white = materialize(whitening.whiten(rows.select("vec_id", deviation.try_cast("long").alias("deviation"), "x"), model, "x"))
    error = whitening.identity_error(white, "x", len(model.variances))
    return white.select("vec_id", "deviation", F.posexplode("x").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained().tolist()), F.col("at") + 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
