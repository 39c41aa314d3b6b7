"""Exact text de-duplication with an index of live digests that can grow and shrink."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.text import SPACE, filled
from riskframe.session import materialize

#: Digests that a bucket is meant to hold, and four-slot cells of its filter, a power of two.
BUCKET_DIGESTS, CELLS = 20_000, 8192
FILTERS, TEXTS = "bucket int, slots binary", "digest binary, doc_id long, copies long"
#: Stands for a null doc_id inside the index, so that every other one is smaller.
NO_ID = (1 << 63) - 1
SLOTS = 4
MAX_MOVES = 200


class CuckooFilter:
    """Set membership in two bytes a key: no false negatives, rare false positives, keys can be removed."""

    def __init__(self, size: int, slots: bytes | None = None):
        """``size``: number of four-slot cells, a power of two."""
        self.mask = size - 1
        self.slots = array("H", slots if slots is not None else bytes(2 * SLOTS * size))

    def _places(self, digest: bytes) -> tuple[int, int]:
        tag = int.from_bytes(digest[:2], "little") or 1
        return tag, int.from_bytes(digest[2:10], "little") & self.mask

    def _other(self, tag: int, cell: int) -> int:
        return (cell ^ (tag * 0x5BD1E995)) & self.mask

    def _cell(self, cell: int) -> array:
        return self.slots[SLOTS * cell : SLOTS * cell + SLOTS]

    def __contains__(self, digest: bytes) -> bool:
        tag, cell = self._places(digest)
        return tag in self._cell(cell) or tag in self._cell(self._other(tag, cell))

    def add(self, digest: bytes) -> bool:
        """Whether there was room; after False the filter must be rebuilt larger from the stored keys."""
        tag, cell = self._places(digest)
        for move in range(MAX_MOVES):
            for at in (cell, self._other(tag, cell)):
                here = self._cell(at)
                if 0 in here:
                    self.slots[SLOTS * at + here.index(0)] = tag
                    return True
            spot = SLOTS * cell + move % SLOTS
            tag, self.slots[spot] = self.slots[spot], tag
            cell = self._other(tag, cell)
        return False

    def discard(self, digest: bytes) -> None:
        tag, cell = self._places(digest)
        for at in (cell, self._other(tag, cell)):
            here = self._cell(at)
            if tag in here:
                self.slots[SLOTS * at + here.index(tag)] = 0
                return


class DigestIndex(NamedTuple):
    """The live texts: one cuckoo filter per bucket of digests, and the stored keys that back them.

    ``filters`` holds (bucket, slots) and ``texts`` (digest, doc_id, copies),
    one row or more for every document that has the text.  To keep an index,
    write both tables and remember ``buckets``.
    """

    filters: DataFrame
    texts: DataFrame
    buckets: int


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 of the text with every run of white space replaced by one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(filled(text), f"{SPACE}+", " "), 256))


def new_index(spark: SparkSession, buckets: int = 1) -> DigestIndex:
    """An index without texts.  ``buckets`` is a start: it grows once a filter is full."""
    return DigestIndex(spark.createDataFrame([], FILTERS), spark.createDataFrame([], TEXTS), buckets)


def insert(index: DigestIndex, keyed: DataFrame) -> tuple[DigestIndex, DataFrame]:
    """The index with the rows of ``keyed`` (doc_id, digest) added, and the digests among them that it now holds more than once.

    The filters are asked first.  Only keys that they may hold are read from
    the stored ones, to tell true repeats from false alarms.  A full filter
    has all filters built anew from the stored keys, in more buckets.
    """
    came = _held(keyed)
    texts = index.texts.unionByName(came)
    changed = materialize(_admitted(came, index))
    repeats = changed.where("digest is not null").select("digest")
    buckets = index.buckets
    while not changed.where("slots is null and digest is null").isEmpty():
        buckets = max(2 * buckets, texts.select("digest").distinct().count() // BUCKET_DIGESTS + 1)
        changed = materialize(_admitted(texts, new_index(keyed.sparkSession, buckets)))
        repeats = changed.where("digest is not null").select("digest").join(came, "digest", "left_semi")
    return DigestIndex(changed.where("slots is not null").select("bucket", "slots"), texts, buckets), repeats


def remove(index: DigestIndex, keyed: DataFrame) -> DigestIndex:
    """The index without the rows of ``keyed`` (doc_id, digest).

    A text stays live as long as other rows hold it.  Rows that the index
    does not hold are ignored.
    """
    asked = _held(keyed).groupBy("digest", "doc_id").agg(F.sum("copies").alias("gone"))
    asked = materialize(asked.join(_possible(asked, index), "digest", "left_semi"))
    held = index.texts.groupBy("digest", "doc_id").agg(F.sum("copies").alias("copies")).join(asked, ["digest", "doc_id"], "left")
    texts = materialize(
        held.withColumn("copies", F.col("copies") - F.coalesce("gone", F.lit(0))).where("copies > 0").select("digest", "doc_id", "copies")
    )
    dead = asked.select("digest").distinct().join(index.texts, "digest", "left_semi").join(texts, "digest", "left_anti")

    def cleared(key: tuple, gone: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        for at, slots in enumerate(state["slots"]):
            live = CuckooFilter(CELLS, slots)
            for digest in gone["digest"]:
                live.discard(digest)
            state.at[at, "slots"] = live.slots.tobytes()
        return state

    dealt = dead.withColumn("bucket", _bucket(index.buckets)).groupBy("bucket")
    filters = dealt.cogroup(index.filters.groupBy("bucket")).applyInPandas(cleared, FILTERS)
    return DigestIndex(materialize(filters), texts, index.buckets)


def _held(keyed: DataFrame) -> DataFrame:
    return keyed.select("digest", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.lit(1).cast("long").alias("copies"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _dealt(rows: DataFrame, buckets: int) -> DataFrame:
    """(digest, copies, bucket), where copies met before the shuffle, so a text that fills a third of the corpus sends few rows."""

    def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby("digest", as_index=False)["copies"].sum()

    return rows.select("digest", "copies").mapInPandas(combined, "digest binary, copies long").withColumn("bucket", _bucket(buckets))


def _possible(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """The digests of ``rows`` that the filters may hold; all others are certainly not live."""

    def asked(key: tuple, came: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        filters = [CuckooFilter(CELLS, slots) for slots in state["slots"]]
        return pd.DataFrame({"digest": [d for d in came["digest"].unique() if any(d in f for f in filters)]})

    dealt = rows.select("digest").distinct().withColumn("bucket", _bucket(index.buckets))
    return dealt.groupBy("bucket").cogroup(index.filters.groupBy("bucket")).applyInPandas(asked, "digest binary")


def _admitted(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """(bucket, slots, digest): the filters with the digests of ``rows`` added, and a row for each digest held more than once.

    Both slots and digest are null for a bucket whose filter is full.
    """
    state = index.filters.withColumn("digest", F.lit(None).cast("binary"))
    if not index.filters.isEmpty():
        known = index.texts.select("digest").join(_possible(rows, index), "digest", "left_semi").distinct()
        state = state.unionByName(known.select(_bucket(index.buckets).alias("bucket"), F.lit(None).cast("binary").alias("slots"), "digest"))

    def admitted(key: tuple, came: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        live = CuckooFilter(CELLS, next(iter(state["slots"].dropna()), None))
        stored, repeated = set(state["digest"].dropna()), set()
        for digest, copies in zip(came["digest"], came["copies"], strict=True):
            held = digest in live and digest in stored
            if held or copies > 1:
                repeated.add(digest)
            if not held:
                stored.add(digest)
                if not live.add(digest):
                    return pd.DataFrame({"bucket": [key[0]], "slots": [None], "digest": [None]})
        return pd.DataFrame(
            {"bucket": key[0], "slots": [live.slots.tobytes(), *[None] * len(repeated)], "digest": [None, *repeated]}
        )

    dealt = _dealt(rows, index.buckets).groupBy("bucket")
    return dealt.cogroup(state.groupBy("bucket")).applyInPandas(admitted, f"{FILTERS}, digest binary")


def live_texts(index: DigestIndex) -> DataFrame:
    """(digest, keep_id, group_size) of every live text; keep_id is null if no copy has a doc_id."""
    return _groups(index.texts)


def _groups(texts: DataFrame) -> DataFrame:
    sizes = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.sum("copies").alias("group_size"))
    return sizes.select("digest", F.nullif("first", F.lit(NO_ID)).alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document.

    Texts are equal if they are identical once every run of white space is
    one space; null counts as empty.  Of equal texts the row with the
    smallest doc_id stays.  A row delivered twice, doc_id included, counts
    twice and stays or goes as one.  A null doc_id comes after all others, so
    rows without one stay only if no copy has one, and then all do.  Other
    columns are ignored.

    Texts that the index finds only once need no grouping.
    """
    keyed = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")))
    index, repeats = insert(new_index(docs.sparkSession, keyed.count() // BUCKET_DIGESTS + 1), keyed)
    groups = _groups(index.texts.join(repeats, "digest", "left_semi"))
    judged = keyed.join(groups.withColumn("repeated", F.lit(True)), "digest", "left")
    keep_id = F.when(F.col("repeated"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return judged.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
