import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from riskframe.llm.sharding import _range_of, assign_shards, write_shards
from tests.llm.rows import documents, empty


def check(docs, shards):
    """Every row is placed once, slots have no gaps, and no shard is off by more than the largest document and a small group."""
    rows = assign_shards(docs, shards).collect()
    total, by_shard, slots = sum(r["size"] for r in rows), defaultdict(int), defaultdict(list)
    for r in rows:
        by_shard[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(map(str, (r.doc_id for r in rows))) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(by_shard) <= set(range(shards))
    largest = max(r["size"] for r in rows)
    assert all(abs(by_shard[s] - total / shards) <= 2 * largest + 0.02 * total / shards for s in range(shards))
    return rows


def test_odd_documents(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in check(docs, 3):
        text = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))


def test_sizes_are_near_equal_and_small_groups_stay_together(spark):
    rows = check(documents(spark, [f"{i // 2} " + "word " * (i // 2 % 40) for i in range(4000)]), 7)
    shard = {r.doc_id: r.shard for r in rows}
    assert all(shard[6 * i] == shard[6 * i + 3] for i in range(2000))


def test_a_text_that_holds_most_rows_is_split(spark):
    docs = documents(spark, ["the same text"] * 3000 + [f"other {i}" for i in range(500)])
    check(docs, 10)
    one_row = documents(spark, ["delivered again"], False)
    check(one_row.select("*", F.explode(F.sequence(F.lit(1), F.lit(2000)))), 10)
    check(one_row.withColumn("doc_id", F.lit(None).cast("long")), 1)


def test_empty_table(spark):
    assert assign_shards(empty(spark), 4).collect() == []


def test_range_is_the_number_of_splitters_at_or_below_the_key(spark):
    for cuts in ([], [5], [-3, 0, 7], list(range(0, 40, 3))):
        got = spark.range(-5, 50).select("id", _range_of(F.col("id"), cuts).alias("range")).collect()
        assert all(r.range == sum(c <= r.id for c in cuts) for r in got)


def test_written_shards_hold_the_documents(spark, tmp_path):
    docs = documents(spark)
    write_shards(docs, assign_shards(docs, 3), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    assert back.select("shard", "slot").distinct().count() == docs.count()
