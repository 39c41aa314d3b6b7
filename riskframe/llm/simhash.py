"""Near-duplicate documents by SimHash, linked through an inverted index of positional fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.text import filled, small_batches
from riskframe.session import materialize

HASH_SEED = 42
#: Documents whose texts a worker holds at once.
ROWS_AT_ONCE = 500
BYTES = 8
#: Shingles whose bits are counted at once.
VOTES_AT_ONCE = 1 << 16
#: Postings of more fingerprints are linked through shared neighbours instead of pair by pair.
PAIRED_POSTING = 16


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint: each bit is set if it is set in over half the hashes of the text's word shingles."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, VOTES_AT_ONCE):
        part = hashes[i : i + VOTES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a signed long, 0 for a text without words."""
    table = docs.select("doc_id", filled("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ROWS_AT_ONCE):
            found = np.array([simhash(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return table.mapInArrow(run, f"doc_id {table.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_distance`` (0 to 2)
    bits are linked; component_id is the smallest doc_id that links reach.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay, each with the same result; other columns are ignored.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    prints = materialize(fingerprints(docs, shingle_words))
    holders = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("holder")))
    groups = connected_components(_links(holders, max_distance)).select(
        F.col("node").alias("holder"), F.col("component").alias("component_id")
    )
    classes = holders.join(groups, "holder", "left").select(
        "fingerprint", F.coalesce("component_id", "holder").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(holders: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between the holders of fingerprints within the distance, enough to connect them all.

    At most ``max_distance`` bytes of two such fingerprints differ, so at
    least 8 - max_distance positional bytes are shared.  A posting keyed by a
    single byte would hold 1/256 of all fingerprints; the bytes are therefore
    dealt into max_distance + 2 blocks, of which two stay equal in every pair
    sought, and postings are keyed by the bytes of two blocks.  Pairs that
    meet in a posting are tallied byte by byte, kept if they reach the
    guaranteed minimum, and verified bit by bit.
    """
    blocks = [range(i, BYTES, max_distance + 2) for i in range(max_distance + 2)]
    keys = [
        F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(_mask((*x, *y)))).alias("bytes"))
        for k, (x, y) in enumerate(combinations(blocks, 2))
    ]
    postings = holders.select("fingerprint", "holder", F.explode(F.array(*keys)).alias("key"))
    shared = materialize(postings.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    met = materialize(postings.join(shared, "key"))

    few = met.where(F.col("members") <= PAIRED_POSTING)
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    matches = sum(
        (F.when(differing.bitwiseAND(F.lit(_mask((i,)))) == 0, 1).otherwise(0) for i in range(BYTES)), F.lit(0)
    )
    paired = (
        few.alias("x")
        .join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.holder") < F.col("y.holder")))
        .where(matches >= BYTES - max_distance)
        .where(F.bit_count(differing) <= max_distance)
        .select(F.col("x.holder").alias("a"), F.col("y.holder").alias("b"))
    )
    return paired.unionByName(_crowded(met.where(F.col("members") > PAIRED_POSTING), max_distance))


def _crowded(members: DataFrame, max_distance: int) -> DataFrame:
    """The links among fingerprints of large postings, without forming their pairs.

    Two fingerprints are within two bits of each other exactly if some value
    is within one bit of both.  Every fingerprint names those 65 values; at
    most 65 fingerprints can name the same one, and they are all linked.  For
    a distance of one the shared value leaves out the bit in question.
    """
    bits = F.array(*[F.lit(_signed(1 << i)) for i in range(64)])
    own = F.col("fingerprint")
    if max_distance == 2:
        near = F.concat(F.array(F.lit(0).cast("long")), bits)
        points = F.transform(near, lambda b: F.struct(F.lit(0).cast("long").alias("bit"), own.bitwiseXOR(b).alias("value")))
    else:
        near = bits if max_distance else F.array(F.lit(0).cast("long"))
        points = F.transform(near, lambda b: F.struct(b.alias("bit"), own.bitwiseAND(F.bitwise_not(b)).alias("value")))
    named = members.select("fingerprint", "holder").distinct().select("holder", F.explode(points).alias("point"))
    return (
        named.groupBy("point")
        .agg(F.min("holder").alias("a"), F.collect_set("holder").alias("all"))
        .where(F.size("all") > 1)
        .select("a", F.explode("all").alias("b"))
        .where("a <> b")
    )


def _mask(positions: tuple[int, ...]) -> int:
    return _signed(sum(0xFF << (8 * i) for i in positions))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def hex_digits(fingerprint: str | Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
