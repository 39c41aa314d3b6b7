"""Dealing documents into shards of nearly equal bytes, by ranges between sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.llm.text import filled
from riskframe.session import materialize

#: Bytes that a document takes in a shard besides its text.
RECORD_BYTES = 16
#: Ranges a shard is made of, at least, and rows that a range is meant to hold at most.
RANGES_PER_SHARD, RANGE_ROWS = 8, 1_000_000
#: Keys drawn, on average, for every range.
DRAWS_PER_RANGE = 50
#: A range is overfull from this many times its even share of bytes or rows.
OVERFULL = 2.0
#: Equal texts stay in one shard if together they take at most this share of it.
WHOLE_GROUP = 0.02


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document, with near equal bytes in shards 0 to ``shards`` - 1.

    The key of a document is a hash of its text.  Keys are drawn with a chance
    proportional to the document's bytes; their quantiles are the splitters
    between ranges of keys.  A range that still holds far more than its share,
    as one with a much repeated text does, is subdivided by a hash of the
    row.  The ranges in a row, weighed exactly, are cut into shards, so no
    shard is off by more than a document or a small group of equal texts.
    Equal texts lie side by side and share a shard unless they are many.

    Null texts count as empty; slots number the rows of a shard from 0 without
    gaps.  Repeated rows are separate rows, and other columns are ignored.
    """
    text = filled("text")
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ).withColumn("tie", F.xxhash64("doc_id", F.monotonically_increasing_id()))
    )
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return rows.selectExpr("doc_id", "size", "text_crc32", "0 as shard", "0L as slot")
    ranges = max(shards * RANGES_PER_SHARD, count // RANGE_ROWS + 1)
    placed = rows.withColumn("range", _range_of(F.col("key"), _splitters(rows, ranges, total)))

    held = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    excess = F.greatest(F.col("bytes") * (ranges / total), F.col("n") * (ranges / count))
    pieces = held.select("range", F.when(excess > OVERFULL, F.ceil(excess)).otherwise(1).cast("long").alias("pieces"))
    placed = materialize(placed.join(F.broadcast(pieces), "range").withColumn("piece", F.pmod("tie", "pieces")).drop("pieces"))

    at = ["range", "piece"]
    before = Window.orderBy(*at).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*at).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        *at, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "n")]
    )
    inside = Window.partitionBy(*at).orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)
    alike = Window.partitionBy(*at, "key")
    ordered = (
        placed.withColumns({"end": F.sum("size").over(inside), "place": F.row_number().over(inside)})
        .withColumns({"group_end": F.max("end").over(alike), "group_start": F.min(F.col("end") - F.col("size")).over(alike)})
        .join(F.broadcast(starts), at)
    )
    small = F.col("group_end") - F.col("group_start") <= WHOLE_GROUP * total / shards
    middle = F.when(small, F.col("group_end") + F.col("group_start")).otherwise(2 * F.col("end") - F.col("size")) / 2
    shard = F.least(F.floor((F.col("bytes_before") + middle) * (shards / total)), F.lit(shards - 1)).cast("int")
    cut = materialize(ordered.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("n_before") + F.col("place")).alias("place")))
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def _splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """The keys between ``ranges`` ranges of about equal bytes: quantiles of keys drawn in proportion to size."""
    chance = F.pmod(F.xxhash64("tie"), F.lit(1 << 32)) / (1 << 32)
    draws = F.floor(F.col("size") * (ranges * DRAWS_PER_RANGE / total) + chance)
    drawn = rows.select("key", draws.alias("draws")).where("draws > 0").select("key", F.explode(F.sequence(F.lit(1).cast("long"), "draws")))
    cuts = drawn.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    return sorted(set(cuts or []))


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending splitters are at or below the key, by bisection."""
    known = F.lit(splitters) if splitters else F.array().cast("array<bigint>")
    jumps = [1 << i for i in reversed(range(len(splitters).bit_length()))] or [1]
    return F.aggregate(
        F.lit(jumps),
        F.lit(0),
        lambda at, jump: F.when(F.try_element_at(known, (at + jump).cast("int")) <= key, (at + jump).cast("int")).otherwise(at),
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder per shard, in the order of the slots.

    ``placed`` comes from ``assign_shards``.  A row delivered twice takes one
    of its slots each time; documents without doc_id are refused.
    """
    if not docs.where("doc_id is null").isEmpty():
        raise ValueError("documents without doc_id cannot be followed into their shard")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_crc32", "shard", "slot")).alias("copy")
    slots = placed.select("doc_id", "shard", "slot", copy)
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.crc32(filled("text").cast("binary")))).alias("copy")
    rows = docs.drop("shard", "slot", "copy").select("*", number).join(slots, ["doc_id", "copy"]).drop("copy")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
