"""Mixing documents of overlapping sources to target weights."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
#: Bits of a document's place in the seeded order, and those by which one pass over the documents narrows a cut down.
RANK_BITS, PASS_BITS = 56, 8
#: Membership patterns up to which their table is broadcast.
BROADCAST_PATTERNS = 100_000


def weighted_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> dict[str | None, float]:
    """The share of each source in the total size, by weight.

    Sources take the weights in code-point order, null last.  No source gets
    more than ``most`` times its size; what is left over is shared again by
    weight among the others.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(ordered)
    while free:
        unit = left / sum(weight[s] for s in free)
        capped = [s for s in ordered if s in free and unit * weight[s] > most * sizes[s]]
        if not capped:
            targets |= {s: unit * weight[s] for s in free}
            break
        for s in capped:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            free.remove(s)
    return targets


def route(capacity: dict[tuple, int], quotas: dict[str | None, float], most: int = MAX_REPEATS) -> dict[tuple, int]:
    """Tokens to take from each membership pattern so that the quotas are met at the least repetition cost.

    A pattern is the tuple of the sources that its documents belong to, with
    their total size.  The first pass over a pattern is free and each further
    one costs more than the one before, alike for all patterns, so flow
    is raised pass by pass: a later pass is opened only for what earlier
    passes cannot serve, after moving earlier flow between sources.
    """
    need = {s: round(q) for s, q in quotas.items()}
    flow: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in capacity}
    users: dict = {}
    for p in capacity:
        for s in p:
            users.setdefault(s, []).append(p)
    taken = dict.fromkeys(capacity, 0)
    for _ in range(most):
        spare = dict(capacity)
        for start in sorted(capacity, key=str):
            while spare[start] > 0 and (path := _path(start, need, flow, users)):
                amount = min([spare[start], need[path[-1][1]], *(flow[p][s] for (_, s), (p, _) in zip(path, path[1:], strict=False))])
                for i, (p, s) in enumerate(path):
                    flow[p][s] += amount
                    if i:
                        flow[p][path[i - 1][1]] -= amount
                need[path[-1][1]] -= amount
                spare[start] -= amount
                taken[start] += amount
    return taken


def _path(start: tuple, need: dict, flow: dict, users: dict) -> list[tuple] | None:
    """The shortest chain of (pattern, source) that ends at a source in need.

    The first pattern is ``start``; each later one gives up as much of the
    source before it as it sends to its own.
    """
    root = object()
    came: dict = {}
    queue, seen = deque([(start, root)]), {start}
    while queue:
        pattern, before = queue.popleft()
        for source in pattern:
            if source in came:
                continue
            came[source] = (pattern, before)
            if need.get(source, 0) > 0:
                path = [(pattern, source)]
                while before is not root:
                    path.append((came[before][0], before))
                    before = came[before][1]
                return path[::-1]
            for other in users[source]:
                if other not in seen and flow[other][source] > 0:
                    seen.add(other)
                    queue.append((other, source))
    return None


def mix(sized: DataFrame, targets=weighted_targets, most: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """(doc_id, size, copies, sources, source_size, target, taken) of every document of ``sized`` (doc_id, size, sources).

    ``sources`` is the array of sources that a document belongs to; null is a
    source of its own.  source_size and target are those of the first source.
    See ``mix_plan`` for how often a document is taken.
    """
    rows = materialize(sized.select("doc_id", F.col("size").cast("long").alias("size"), F.array_sort("sources").alias("sources")))
    return take(rows, mix_plan(rows, targets, most, seed), seed).select(
        "doc_id", "size", "copies", "sources", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_plan(sized: DataFrame, targets=weighted_targets, most: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """(pattern, passes, upto, source_size, target): how often to take the documents of every membership pattern.

    ``targets`` turns the size of each source into its target.  Documents are
    aggregated by membership pattern, tokens are routed from patterns to
    sources, and each pattern then gives whole passes, plus one more for the
    documents that come first in a seeded order, up to the place ``upto``.  The
    order depends on doc_id and seed alone, so reruns agree.  Documents of
    size 0 never add to a total; rows of one doc_id are taken alike.

    Only totals reach the driver: those of the patterns, and in every pass for
    a cut those of at most 256 stretches of the order per pattern.
    """
    ranked = materialize(sized.select(F.col("size").cast("long").alias("size"), *_placed(seed), "sources"))
    totals = ranked.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"))
    patterns = {r.pattern: (tuple(r.sources), r.size) for r in totals.collect()}
    sizes: dict = {}
    for sources, size in patterns.values():
        for s in sources:
            sizes[s] = sizes.get(s, 0) + size
    aims = targets(sizes) if sizes else {}
    routed = route({sources: size for sources, size in patterns.values()}, aims, most)
    passes = {p: divmod(routed[sources], size or 1) for p, (sources, size) in patterns.items()}
    cuts = _cuts(ranked, {p: rest for p, (_, rest) in passes.items() if rest})
    plan = [
        (p, passes[p][0], cuts.get(p, -1), sizes.get(sources[0], 0) if sources else 0, float(aims.get(sources[0], 0.0)) if sources else 0.0)
        for p, (sources, _) in patterns.items()
    ]
    return _small(sized.sparkSession.createDataFrame(plan, "pattern string, passes long, upto long, source_size long, target double"), len(plan))


def take(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` (doc_id, sources, any others) with the columns of their pattern's plan and ``copies``, how often to take them."""
    more = (F.col("place") <= F.col("upto")).cast("long")
    return docs.select("*", *_placed(seed)).join(plan, "pattern").withColumn("copies", F.col("passes") + more)


def _placed(seed: int) -> list:
    """The membership pattern of a document and its place in the seeded order."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - RANK_BITS)
    return [F.to_json(F.array_sort("sources")).alias("pattern"), place.alias("place")]


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_PATTERNS else table


def _cuts(ranked: DataFrame, rests: dict[str, int]) -> dict[str, int]:
    """Per pattern the place up to which its documents hold about ``rests`` words, to half a document.

    Every pass sums the words over equal stretches of the order and goes on
    inside the stretch that holds the cut, so no pattern is ever sorted.
    """
    found: dict[str, int] = {}
    within = dict.fromkeys(rests, (0, 0))
    for shift in range(RANK_BITS - PASS_BITS, -1, -PASS_BITS):
        if not within:
            break
        table = ranked.sparkSession.createDataFrame([(p, at) for p, (at, _) in within.items()], "pattern string, at long")
        inside = ranked.join(_small(table, len(within)), "pattern").where(F.shiftright("place", shift + PASS_BITS) == F.col("at"))
        sums = inside.groupBy("pattern", F.shiftright("place", shift).alias("stretch")).agg(
            F.sum("size").alias("held"), F.min("place").alias("first"), F.max("place").alias("last")
        )
        stretches: dict[str, list] = {}
        for row in sums.collect():
            stretches.setdefault(row.pattern, []).append(row)
        for p, rows in stretches.items():
            before = within.pop(p)[1]
            for row in sorted(rows, key=lambda r: r.stretch):
                if before + row.held < rests[p]:
                    before += row.held
                elif row.first == row.last:
                    found[p] = row.last if 2 * (rests[p] - before) >= row.held else row.last - 1
                    break
                else:
                    within[p] = row.stretch, before
                    break
    return found
