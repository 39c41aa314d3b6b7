import random
from itertools import combinations, product

from riskframe.llm import jobs, mixing
from tests.llm.rows import ODD_TEXTS, documents, empty


def test_targets_are_capped_and_reshared():
    got = mixing.weighted_targets({"b": 100, "a": 10, None: 50, "c": 40})
    # Weights: a 5, b 2, c 1, null 5.  a stops at 30; the other 170 are shared 2 : 1 : 5.
    assert got == {"a": 30.0, "b": 42.5, "c": 21.25, None: 106.25}


def least_cost(capacity, need, most=3):
    """The cheapest way to fill the quotas, found by trying all: the n-th pass over a unit of a pattern costs n."""
    patterns, best = list(capacity), None
    for taken in product(*[range(most * capacity[p] + 1) for p in patterns]):
        if sum(taken) != sum(need.values()) or not servable(dict(zip(patterns, taken, strict=True)), need):
            continue
        cost = sum(sum(min(capacity[p], max(0, t - n * capacity[p])) * n for n in range(most)) for p, t in zip(patterns, taken, strict=True))
        best = cost if best is None else min(best, cost)
    return best


def servable(taken, need):
    """Hall's condition: no set of sources needs more than the patterns that touch it give."""
    sources = list(need)
    return all(
        sum(need[s] for s in some) <= sum(t for p, t in taken.items() if set(p) & set(some))
        for k in range(1, len(sources) + 1) for some in combinations(sources, k)
    )


def test_routing_costs_the_least_of_all_ways():
    draw = random.Random(3)
    tried = 0
    while tried < 40:
        capacity = {p: draw.randrange(1, 4) for p in draw.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)}
        need = {s: draw.randrange(0, 6) for s in "abc"}
        cheapest = least_cost(capacity, need)
        if cheapest is None:
            continue
        tried += 1
        taken = mixing.route(capacity, need)
        assert sum(taken.values()) == sum(need.values()) and servable(taken, need)
        cost = sum(sum(min(capacity[p], max(0, t - n * capacity[p])) * n for n in range(3)) for p, t in taken.items())
        assert cost == cheapest, (capacity, need, taken)


def test_flow_moves_overlap_before_repeating():
    capacity = {("a",): 100, ("a", "b"): 100, ("b", "c"): 50}
    taken = mixing.route(capacity, {"a": 120, "b": 80, "c": 50})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b", "c"): 50}
    taken = mixing.route(capacity, {"a": 20, "b": 0, "c": 150})
    assert taken[("b", "c")] == 150 and taken[("a",)] + taken[("a", "b")] == 20


def test_each_source_comes_near_its_target(spark):
    docs = spark.range(9000).selectExpr(
        "id as doc_id", "cast(pmod(hash(id), 90) as long) as size", "array(if(id % 3 = 0, 'big', if(id % 7 = 0, null, concat('s', id % 4)))) as sources",
        "1 as rank",
    )
    rows = mixing.mix(docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5)).collect()}
    assert {r.doc_id: r.taken for r in rows} == again and len(rows) == 9000
    totals = {}
    for r in rows:
        assert r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size
        part = totals.setdefault(r.sources[0], [0, 0, r.source_size, r.target])
        part[0] += r.taken
        part[1] += r.size
    assert len(totals) == 6
    for taken, size, source_size, target in totals.values():
        assert size == source_size and abs(taken - target) <= 90


def test_overlapping_sources_fill_both(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "10L as size", "if(id % 3 = 0, array('a', 'b'), if(id % 3 = 1, array('a'), array('b'))) as sources")
    rows = mixing.mix(docs, lambda sizes: {"a": 15_000.0, "b": 15_000.0}).collect()
    assert abs(sum(r.taken for r in rows) - 30_000) <= 20 and max(r.copies for r in rows) == 1


def test_odd_documents(spark):
    rows = mixing.mix(jobs.sized(documents(spark))).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in rows)
    assert mixing.mix(jobs.sized(empty(spark))).count() == 0
    assert [r.taken for r in mixing.mix(jobs.sized(documents(spark, [None, ""]))).collect()] == [0, 0, 0]
