"""Random forests of fully grown trees, grown branch by branch on tables of any size.

Features are coded as bin numbers and kept in packed blocks of rows, of which
every tree draws its own bootstrap sample.  A node with more rows than one
task should hold is split by counts that all tasks gather.  The rows of each
smaller node are brought together once, and the whole branch below it grows
inside one task, so deep levels need no further pass over the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

#: Sampled rows of a node, at most, whose branch grows inside one task.
BRANCH_ROWS = 3_000_000
#: Counts per candidate feature that a branch holds at once; few enough to stay in the processor's cache.
COUNTS_AT_ONCE = 1 << 17
#: Pieces of samples that a task hands on together.
PARTS_AT_ONCE = 100
#: A node with at least so many rows is counted and split on its own, smaller ones of a level together.
ROWS_ALONE = 4_000
#: Rows of a large node are copied once they are fewer than one in so many of those they lie among.
SPREAD = 6
#: More than the sampled rows that one task counts; a power of two, so that sums stay exact.
BAD = 2.0**26
#: A row goes to node ``left`` if its code of ``feature`` is at most ``cut``, else to the node after it; leaves have feature -1.
NODE = np.dtype([("feature", "<i2"), ("cut", "<i2"), ("left", "<i4"), ("bad_share", "<f4")])


@dataclass
class Coding:
    """Bin numbers of feature values: numbers by ascending bounds, text levels by ascending share of bads.

    Codes are kept by feature and row, since a split reads one feature of many rows.
    """

    numeric: dict[str, list[float]]
    text: dict[str, list[int]]

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.text]

    @property
    def bins(self) -> int:
        return max(2, *[len(b) + 1 for b in self.numeric.values()], *[len(places) for places in self.text.values()])

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(np.uint8 if self.bins <= 256 else np.uint16)

    def __call__(self, columns: Sequence[pd.Series]) -> np.ndarray:
        numbers = [np.searchsorted(b, c) for b, c in zip(self.numeric.values(), columns)]
        levels = [np.asarray(p)[c.to_numpy(int)] for p, c in zip(self.text.values(), columns[len(self.numeric):])]
        return np.array([*numbers, *levels], self.dtype)


def fit_coding(rows: DataFrame, numeric: Sequence[str], levels: dict[str, int], bins: int) -> Coding:
    """Every value of a number has its own bin if there are at most about ``bins`` of them, else quantiles bound the bins.

    ``levels`` names the indexed text columns with their number of levels.
    """
    sizes = rows.agg(*[F.approx_count_distinct(c) for c in numeric]).first()
    few = [c for c, n in zip(numeric, sizes) if n <= bins]
    many = [c for c in numeric if c not in few]
    values = dict(zip(few, rows.agg(*[F.collect_set(c) for c in few]).first())) if few else {}
    values |= dict(zip(many, rows.approxQuantile(many, [i / bins for i in range(bins + 1)], 0.001))) if many else {}
    bounds = {c: np.unique(np.asarray(values[c], float)) for c in numeric}
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("level")) for c in levels])
    shares = rows.select("label", F.explode(pairs).alias("kv")).groupBy("kv.column", "kv.level").agg(F.avg("label").alias("share"))
    known = {(r.column, r.level): r.share for r in shares.collect()}
    order = {c: np.argsort([known.get((c, i), 0.0) for i in range(n)], kind="stable") for c, n in levels.items()}
    return Coding(
        {c: ((b[1:] + b[:-1]) / 2).tolist() for c, b in bounds.items()},
        {c: np.argsort(o).tolist() for c, o in order.items()},
    )


def best_splits(n: np.ndarray, bads: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the candidate, the last bin of its left part and the fall in Gini impurity times rows; no fall: no split.

    ``n`` and ``bads`` count rows by node, candidate and bin.
    """
    n_left, bads_left = n.cumsum(2)[:, :, :-1], bads.cumsum(2)[:, :, :-1]
    n_all, bads_all = n[:, :1].sum(2, keepdims=True), bads[:, :1].sum(2, keepdims=True)
    n_right = n_all - n_left
    purity = bads_left**2 / np.maximum(n_left, 1) + (bads_all - bads_left) ** 2 / np.maximum(n_right, 1)
    purity[(n_left < least) | (n_right < least)] = -1.0
    purity = purity.reshape(len(n), -1)
    best = purity.argmax(1)
    gain = 2.0 * (purity[np.arange(len(n)), best] - (bads_all**2 / n_all).ravel())
    gain[gain <= 1e-12 * bads_all.ravel()] = 0.0
    return *np.divmod(best, n.shape[2] - 1), np.maximum(gain, 0.0)


def leaves(nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The leaf that each row falls into."""
    feature, cut, left = (np.ascontiguousarray(nodes[name]) for name in ("feature", "cut", "left"))
    flat, width = codes.ravel(), codes.shape[1]
    found, rows, node = np.empty(width, np.intp), np.arange(width), np.zeros(width, np.intp)
    while rows.size:
        tested = feature.take(node)
        inner = tested >= 0
        if not inner.all():
            found[rows.compress(~inner)] = node.compress(~inner)
            rows, node, tested = rows.compress(inner), node.compress(inner), tested.compress(inner)
        node = left.take(node) + (flat.take(tested * np.intp(width) + rows) > cut.take(node))
    return found


def weighed(weight: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """How often each row is sampled, and how often as a bad, in one number, so that one sum counts both."""
    return weight * (1.0 + BAD * bad)


def parted(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled rows and bads of sums over ``weighed`` rows."""
    bads = np.floor(sums / BAD)
    return sums - BAD * bads, bads


@dataclass(frozen=True)
class Part:
    """The rows of a large node: the columns ``held`` of ``codes``, with their weights."""

    codes: np.ndarray
    #: Where the branch has the columns of ``codes``.
    places: np.ndarray
    held: np.ndarray
    weights: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return self.places.take(self.held)

    def split(self, feature: int, cut: int) -> list[Part]:
        right = self.codes[feature].take(self.held) > cut
        return [Part(self.codes, self.places, self.held.compress(side), self.weights.compress(side)).packed() for side in (~right, right)]

    def packed(self) -> Part:
        """Few rows that lie far apart are copied, as they are read many times below this node."""
        if not ROWS_ALONE <= len(self.held) < self.codes.shape[1] // SPREAD:
            return self
        return Part(self.codes.take(self.held, 1), self.rows, np.arange(len(self.held)), self.weights)


@dataclass(frozen=True)
class Growth:
    """How trees grow: ``candidates`` features are tried per split, and a leaf holds at least ``least`` sampled rows."""

    features: int
    bins: int
    candidates: int
    least: int
    max_depth: int
    seed: int

    def sample(self, tree: int, block: int, n: int) -> np.ndarray:
        """How often the tree's bootstrap sample holds each row of a block; the same on every call."""
        return np.random.default_rng([self.seed, 0, tree, block]).poisson(1.0, n)

    def draws(self, tree: int, node: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, 1, tree, node])

    def drawn(self, rng: np.random.Generator, nodes: int) -> np.ndarray:
        """Candidate features of each node."""
        return rng.random((nodes, self.features)).argsort(1)[:, : self.candidates]

    def counts(self, codes, weights, drawn, alone, rows, node) -> tuple[np.ndarray, np.ndarray]:
        """Sampled rows and bads by node, candidate and bin.

        ``alone`` has the large nodes; ``rows`` and ``node`` are those of all others.
        """
        sums = np.zeros((*drawn.shape, self.bins))
        if rows.size:
            held = weights.take(rows)
            for j, feature in enumerate(drawn.T):
                cell = node * self.bins + codes.ravel().take(feature.take(node) * codes.shape[1] + rows)
                sums[:, j] = np.bincount(cell, held, len(drawn) * self.bins).reshape(-1, self.bins)
        for v, part in alone.items():
            for j, feature in enumerate(drawn[v]):
                sums[v, j] = np.bincount(part.codes[feature].take(part.held), part.weights, self.bins)
        return parted(sums)

    def branch(self, codes: np.ndarray, weights: np.ndarray, depth: int, rng) -> tuple[np.ndarray, np.ndarray]:
        """All nodes below and including one at ``depth`` that holds these rows, and each feature's part in the fall of impurity."""
        found, gains, size, none = [], np.zeros(self.features), 1, np.zeros(0, np.intp)
        every = np.arange(codes.shape[1])
        todo = [(np.zeros(1, np.intp), {0: Part(codes, every, every, weights)}, none, none, depth)]
        while todo:
            ids, alone, rows, node, depth = todo.pop()
            if len(ids) > 1 and len(ids) * self.bins > COUNTS_AT_ONCE:
                half = len(ids) // 2
                low = node < half
                todo.append((ids[half:], {v - half: p for v, p in alone.items() if v >= half}, rows[~low], node[~low] - half, depth))
                todo.append((ids[:half], {v: p for v, p in alone.items() if v < half}, rows[low], node[low], depth))
                continue
            sums = np.bincount(node, weights.take(rows), len(ids))
            for v, part in alone.items():
                sums[v] = part.weights.sum()
            n, b = parted(sums)
            nodes = np.zeros(len(ids), NODE)
            nodes["feature"], nodes["bad_share"] = -1, b / n
            found.append((ids, nodes))
            growing = np.flatnonzero((n >= 2 * self.least) & (b > 0) & (b < n) & (depth < self.max_depth))
            if not growing.size:
                continue
            place = np.full(len(ids), -1)
            place[growing] = np.arange(len(growing))
            alone = {place[v]: part for v, part in alone.items() if place[v] >= 0}
            node = place.take(node)
            rows, node = rows.compress(node >= 0), node.compress(node >= 0)
            drawn = self.drawn(rng, len(growing))
            candidate, cut, gain = best_splits(*self.counts(codes, weights, drawn, alone, rows, node), self.least)
            feature = drawn[np.arange(len(growing)), candidate]
            split = np.flatnonzero(gain)
            gains += np.bincount(feature[split], gain[split], self.features)
            inner = growing[split]
            nodes["feature"][inner], nodes["cut"][inner] = feature[split], cut[split]
            nodes["left"][inner] = size + 2 * np.arange(len(split))
            child = np.full(len(growing), -1)
            child[split] = 2 * np.arange(len(split))
            split_on = child.take(node) >= 0
            rows, node = rows.compress(split_on), node.compress(split_on)
            right = codes.ravel().take(feature.take(node) * codes.shape[1] + rows) > cut.take(node)
            large, small = {}, [(rows, child.take(node) + right)]
            for v in alone.keys() & split.tolist():
                for at, part in enumerate(alone[v].split(feature[v], cut[v]), child[v]):
                    if len(part.held) >= ROWS_ALONE:
                        large[at] = part
                    else:
                        small.append((part.rows, np.full(len(part.held), at)))
            rows, node = (np.concatenate(x) for x in zip(*small))
            todo.append((np.arange(size, size + 2 * len(split)), large, rows, node, depth + 1))
            size += 2 * len(split)
        out = np.empty(size, NODE)
        for ids, nodes in found:
            out[ids] = nodes
        return out, gains


def _blocks(rows: DataFrame, coding: Coding) -> DataFrame:
    """The rows' codes and, last, their labels, packed by the batch."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for i, batch in enumerate(batches):
            codes = coding([batch[c] for c in coding.names])
            rows = np.vstack([codes, batch["label"].to_numpy(codes.dtype)])
            yield pd.DataFrame({"block": [TaskContext.get().partitionId() << 32 | i], "rows": [rows.tobytes()]})

    blocks = rows.select("label", *coding.names).mapInPandas(packed, "block long, rows binary")
    return materialize(blocks.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism))


class _Tops:
    """The upper nodes of every tree; ``large`` ones are still to be split, ``closed`` ones are leaves for good."""

    def __init__(self, trees: int, features: int, large: bool):
        self.nodes = [np.array([(-1, 0, 0, 0.0)], NODE) for _ in range(trees)]
        self.depth = {(t, 0): 0 for t in range(trees)}
        self.large = set(self.depth) if large else set()
        self.closed: set[tuple[int, int]] = set()
        self.gains = np.zeros((trees, features))

    def split(self, r, max_depth: int) -> None:
        """Apply the best split that was found for a large node."""
        at = (r.tree, r.node)
        self.large.remove(at)
        nodes = self.nodes[r.tree]
        nodes["bad_share"][r.node] = r.bads / r.n
        if not r.gain or self.depth[at] >= max_depth:
            self.closed.add(at)
            return
        nodes[r.node] = (r.feature, r.cut, len(nodes), r.bads / r.n)
        self.gains[r.tree, r.feature] += r.gain
        for child, n in ((len(nodes), r.n_left), (len(nodes) + 1, r.n - r.n_left)):
            self.depth[r.tree, child] = self.depth[at] + 1
            if n > BRANCH_ROWS:
                self.large.add((r.tree, child))
        self.nodes[r.tree] = np.append(nodes, np.array([(-1, 0, 0, 0.0)] * 2, NODE))


def _samples(batches: Iterator[pd.DataFrame], growth: Growth, tops: _Tops, dtype: np.dtype, nodes: dict[int, list[int]]):
    """(tree, codes and labels of a block, weights in the tree's sample, sampled rows of each of its ``nodes``)."""
    for batch in batches:
        for block, packed in zip(batch["block"], batch["rows"]):
            rows = np.frombuffer(packed, dtype).reshape(growth.features + 1, -1)
            for tree, wanted in nodes.items():
                weight = growth.sample(tree, block, rows.shape[1])
                leaf = np.where(weight > 0, leaves(tops.nodes[tree], rows), -1)
                yield tree, rows, weight, [np.flatnonzero(leaf == v) for v in wanted]


def _split_large(blocks: DataFrame, growth: Growth, tops: _Tops, dtype: np.dtype) -> None:
    """Split all large nodes once, by counts over the whole table."""
    by_tree: dict[int, list[int]] = {}
    for tree, node in sorted(tops.large):
        by_tree.setdefault(tree, []).append(node)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        drawn = {t: np.vstack([growth.drawn(growth.draws(t, v), 1) for v in nodes]) for t, nodes in by_tree.items()}
        for tree, rows, weight, held in _samples(batches, growth, tops, dtype, by_tree):
            weights, every = weighed(weight, rows[-1]), np.arange(len(weight))
            large = {i: Part(rows, every, h, weights.take(h)) for i, h in enumerate(held)}
            found = np.stack(growth.counts(rows, weights, drawn[tree], large, every[:0], every[:0]))
            totals[tree] = totals.get(tree, 0) + found
        for tree, found in totals.items():
            yield pd.DataFrame({"tree": tree, "node": by_tree[tree], "counts": [found[:, i].tobytes() for i in range(found.shape[1])]})

    def chosen(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        n, bads = sum(np.frombuffer(c) for c in parts["counts"]).reshape(2, 1, growth.candidates, growth.bins)
        (candidate,), (cut,), (gain,) = best_splits(n, bads, growth.least)
        feature = growth.drawn(growth.draws(*key), 1)[0, candidate]
        sums = n[0, 0].sum(), bads[0, 0].sum(), n[0, candidate, : cut + 1].sum()
        return pd.DataFrame([(*key, feature, cut, gain, *sums)])

    schema = "tree int, node int, feature int, cut int, gain double, n double, bads double, n_left double"
    counts = blocks.mapInPandas(counted, "tree int, node int, counts binary")
    for r in sorted(counts.groupBy("tree", "node").applyInPandas(chosen, schema).collect()):
        tops.split(r, growth.max_depth)


def _branches(blocks: DataFrame, growth: Growth, tops: _Tops, dtype: np.dtype) -> DataFrame:
    """Bring the rows of every open leaf of the upper nodes together and grow the branch below it."""
    by_tree = {t: [v for v in np.flatnonzero(nodes["feature"] < 0).tolist() if (t, v) not in tops.closed] for t, nodes in enumerate(tops.nodes)}

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, names = [], ["tree", "node", "rows"]
        for tree, rows, weight, held in _samples(batches, growth, tops, dtype, by_tree):
            parts += [(tree, v, np.vstack([rows.take(h, 1), weight.take(h).astype(dtype)]).tobytes()) for v, h in zip(by_tree[tree], held) if h.size]
            if len(parts) >= PARTS_AT_ONCE:
                yield pd.DataFrame(parts, columns=names)
                parts = []
        yield pd.DataFrame(parts, columns=names)

    def grown(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(p, dtype).reshape(growth.features + 2, -1) for p in parts["rows"]], 1)
        nodes, gains = growth.branch(rows, weighed(rows[-1], rows[-2]), tops.depth[key], growth.draws(*key))
        return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "nodes": [nodes.tobytes()], "gains": [gains]})

    pieces = blocks.mapInPandas(dealt, "tree int, node int, rows binary")
    return pieces.groupBy("tree", "node").applyInPandas(grown, "tree int, node int, nodes binary, gains array<double>")


def fit(
    rows: DataFrame, numeric: Sequence[str], levels: dict[str, int], bins: int,
    trees: int, candidates: int, least: int, max_depth: int, seed: int,
) -> ForestModel:
    """Fit a forest to ``label`` (1: bad); ``levels`` names the indexed text columns with their number of levels.

    Only the finished trees reach the driver; ``least`` sampled rows per leaf bound their size.
    """
    coding = fit_coding(rows, numeric, levels, bins)
    growth = Growth(len(coding.names), coding.bins, min(candidates, len(coding.names)), least, max_depth, seed)
    blocks = _blocks(rows, coding)
    tops = _Tops(trees, growth.features, rows.count() > BRANCH_ROWS)
    while tops.large:
        _split_large(blocks, growth, tops, coding.dtype)
    parts: list[list[np.ndarray]] = [[nodes] for nodes in tops.nodes]
    sizes = [len(nodes) for nodes in tops.nodes]
    for r in sorted(_branches(blocks, growth, tops, coding.dtype).collect(), key=lambda r: (r.tree, r.node)):
        nodes = np.frombuffer(r.nodes, NODE).copy()
        nodes["left"][nodes["feature"] >= 0] += sizes[r.tree] - 1
        tops.nodes[r.tree][r.node] = nodes[0]
        parts[r.tree].append(nodes[1:])
        sizes[r.tree] += len(nodes) - 1
        tops.gains[r.tree] += r.gains
    shares = tops.gains / np.maximum(tops.gains.sum(1, keepdims=True), 1e-300)
    return ForestModel(coding, [np.concatenate(p) for p in parts], (shares.sum(0) / max(shares.sum(), 1e-300)).tolist())


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest.

    Adds ``bad_votes``, the share of trees whose leaf holds more bads than
    goods, and from the mean of the leaves' shares of bads ``probability`` and
    ``prediction``.
    """

    def __init__(self, coding: Coding, trees: list[np.ndarray], importances: list[float]):
        super().__init__()
        self.coding, self.trees, self.importances = coding, trees, importances

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        return sum(map(len, self.trees))

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast((self.coding, self.trees))

        @F.pandas_udf("votes double, share double")
        def judged(*columns: pd.Series) -> pd.DataFrame:
            coding, trees = shared.value
            codes = coding(columns)
            votes, share = np.zeros((2, codes.shape[1]))
            for nodes in trees:
                bad = nodes["bad_share"][leaves(nodes, codes)]
                votes += bad > 0.5
                share += bad
            return pd.DataFrame({"votes": votes / len(trees), "share": share / len(trees)})

        rows = dataset.withColumn("judged", judged(*self.coding.names))
        share = F.col("judged.share")
        return rows.withColumns({
            "bad_votes": F.col("judged.votes"),
            "probability": array_to_vector(F.array(1.0 - share, share)),
            "prediction": (share > 0.5).cast("double"),
        }).drop("judged")

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    """Writes one row per node, and the coding with the model's metadata."""

    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        more = {"coding": asdict(self.model.coding), "importances": self.model.importances}
        DefaultParamsWriter.saveMetadata(self.model, path, spark, extraMetadata=more)
        shared = spark.sparkContext.broadcast(self.model.trees)

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree in (t for batch in batches for t in batch["id"]):
                nodes = shared.value[tree]
                yield pd.DataFrame(nodes).assign(tree=tree, node=np.arange(len(nodes)))

        table = spark.range(len(self.model.trees)).mapInPandas(rows, "tree int, node int, feature short, cut short, left int, bad_share float")
        table.write.parquet(f"{path}/nodes")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(f"{path}/nodes").orderBy("tree", "node").toArrow()
        nodes = np.empty(len(table), NODE)
        for name in NODE.names:
            nodes[name] = table[name].to_numpy()
        starts = np.flatnonzero(table["node"].to_numpy() == 0)
        model = ForestModel(Coding(**metadata["coding"]), np.split(nodes, starts[1:]), metadata["importances"])
        model._resetUid(metadata["uid"])
        return model
