"""Prefix trie of conversations: the openings they share and the words that a shared opening saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ranking import global_rank, running_totals
from riskframe.llm.text import filled, word_count
from riskframe.session import materialize

#: Depths in one band: a node passes its values on to at most this many ancestors at a time.
BAND = 16
#: What is summed over the subtree of every node.
SUMS = ("n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for a sequence of d turns, each its role and
    text, that at least one conversation starts with; the root has depth 0.
    conv_id is the smallest conversation that starts so, parent_conv_id that
    of the opening without its last turn (null for the root).  n_convs counts
    the conversations, n_children the nodes that continue the opening by one
    turn, n_leaves the nodes of the subtree without children.  saved_tokens
    sums (n_convs - 1) times the words of the last turn over the subtree: what
    need not be stored or computed again if openings are shared.  ends_sha256
    is the digest of the ids of the conversations that end here, ascending
    and joined by commas.

    Turns are ordered by ``turn``, null first; equal numbers are put in an
    order of their own that depends only on role and text.  Null role and text
    count as empty, rows without conv_id are ignored, a row delivered twice
    is two turns, and other columns are ignored.  ``conversations`` (conv_id)
    adds conversations that may have no turns; they end at the root.  Without
    any conversation there is no node.
    """
    steps = materialize(_steps(turns, conversations))
    held = steps.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    held = materialize(held)
    children = held.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(
        held.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    )
    places = steps.select("conv_id", "depth", "node")
    totals = _subtree_sums(nodes.select("node", "conv_id", "depth", *SUMS), places, band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop(*SUMS)
        .join(totals, "node")
        .join(_ends(places), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, words) of every conversation at each of its openings, the empty one included.

    An opening is known by two sums of hashes of its turns, each hashed with
    its position.  Sums, unlike a chain of hashes, can be added up in slices,
    so a conversation that holds a large share of all turns is no single task.
    """
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    said = [F.xxhash64(F.lit(seed), filled("role"), filled("text")).alias(f"said{seed}") for seed in (1, 2)]
    told = materialize(turns.select("conv_id", "turn", word_count("text").alias("words"), *said))
    placed = global_rank(told, ["conv_id"], [F.col("turn"), F.col("said1"), F.col("said2")], "depth")
    own = {f"own{i}": F.xxhash64("depth", f"said{i}").cast("decimal(20,0)") for i in (1, 2)}
    summed = running_totals(placed.withColumns(own), ["conv_id"], [F.col("depth")], {f"sum{i}": F.col(f"own{i}") for i in (1, 2)})
    steps = summed.select(
        "conv_id",
        "depth",
        _node(F.col("depth"), F.col("sum1"), F.col("sum2")).alias("node"),
        _node(F.col("depth") - 1, F.col("sum1") - F.col("own1"), F.col("sum2") - F.col("own2")).alias("parent"),
        "words",
    )
    members = told.select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    start = members.distinct().select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        _node(F.lit(0), F.lit(0), F.lit(0)).alias("node"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("words"),
    )
    return steps.unionByName(start)


def _node(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", *[p.cast("string") for p in parts])))


def _subtree_sums(nodes: DataFrame, places: DataFrame, band: int, stride: int = 1) -> DataFrame:
    """(node, *SUMS): the values of ``nodes`` (node, conv_id, depth, *SUMS) summed over the subtree of each.

    Depths, which are multiples of ``stride``, are cut into bands.  Every node
    adds its values to its ancestors within its band.  The uppermost nodes of
    the bands then form a tree of their own, lower by the factor ``band``,
    which is summed in the same way; their complete totals go to the
    ancestors in the band above.  A trie of depth d takes log d such rounds.
    """
    height = band * stride
    above = F.col("depth") % height
    within = _lifted(nodes, places, F.col("depth") - above, F.col("depth"), stride)
    if (nodes.agg(F.max("depth")).first()[0] or 0) < height:
        return within
    within = materialize(within)
    tops = materialize(nodes.where(above == 0).select("node", "conv_id", "depth").join(within, "node"))
    complete = tops.drop(*SUMS).join(_subtree_sums(tops, places, band, height), "node").where("depth > 0")
    carried = _lifted(complete, places, F.col("depth") - height, F.col("depth") - stride, stride)
    return _summed(within.unionByName(carried))


def _lifted(nodes: DataFrame, places: DataFrame, first: Column, last: Column, stride: int) -> DataFrame:
    """The values of the nodes summed at their ancestors from depth ``first`` to ``last``."""
    rows = nodes.select("conv_id", F.explode(F.sequence(first, last, F.lit(stride).cast("long"))).alias("depth"), *SUMS)
    return _summed(rows.join(places, ["conv_id", "depth"]))


def _summed(rows: DataFrame, sums: Sequence[str] = SUMS) -> DataFrame:
    return rows.groupBy("node").agg(*[F.sum(s).alias(s) for s in sums])


def _ends(places: DataFrame) -> DataFrame:
    """(node, ends_sha256) of every node at which a conversation ends.

    The ids are dealt by ranges, joined batch by batch, and the joined pieces
    are hashed in order as they stream by, so no list of ids is ever held whole.
    """
    last = places.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("last.node", "conv_id")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            runs = [(node, [i for _, i in run]) for node, run in groupby(rows, itemgetter(0))]
            columns = [pa.array([n for n, _ in runs], pa.binary()), pa.array([i[0] for _, i in runs], pa.int64()), pa.array([",".join(map(str, i)) for _, i in runs])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if at == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(node, digest.hexdigest())])

    pieces = (
        last.repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(joined, "node binary, first long, ids string")
    )
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())], ["node", "ends_sha256"]
    )
