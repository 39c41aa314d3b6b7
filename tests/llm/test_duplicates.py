import random
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import exact_dedup, simhash
from riskframe.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, empty, nameless

WHITE = " \t\n\x0b\f\r"


def classes(nodes, linked):
    """Smallest reachable node of each node, by plain search."""
    out = {}
    for start in sorted(nodes):
        queue = [start] if start not in out else []
        while queue:
            node = queue.pop()
            if node not in out:
                out[node] = start
                queue += [x for x in linked(node) if x not in out]
    return out


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 9), (9, 8), (8, 7), (3, 3)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    df = spark.createDataFrame([*links, *links[:5], (None, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == classes(near, near.__getitem__)
    assert connected_components(df.limit(0)).count() == 0


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in WHITE:
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = " ".join(f"w{i}" for i in range(3000))
    texts = [*ODD_TEXTS, base, base + " tail", base.replace("w1500 ", "changed "), base.upper(), "two words three", "two words three"]
    docs = documents(spark, texts)
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = classes(prints, lambda a: [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2])
    rows = simhash.near_duplicates(docs).withColumn("hex", simhash.hex_digits("fingerprint")).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.hex for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_links_of_crowded_postings_miss_nothing(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre}
    for _ in range(400):  # a cloud around one value, most of it sharing its upper half
        values.add(centre ^ sum(1 << rng.randrange(24) for _ in range(rng.randrange(1, 5))))
    for _ in range(50):
        values.add(rng.getrandbits(64))
    held = {v: i for i, v in enumerate(sorted(values))}
    df = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)), i) for v, i in held.items()], "fingerprint long, holder long")
    for distance in (0, 1, 2):
        links = simhash._links(df, distance)
        near = defaultdict(set)
        for a, b in ((r.a, r.b) for r in links.collect()):
            near[a].add(b)
            near[b].add(a)
        ids = {i: v for v, i in held.items()}
        assert all((ids[a] ^ ids[b]).bit_count() <= distance for a in near for b in near[a])
        assert classes(ids, near.__getitem__) == classes(ids, lambda a: [b for b in ids if (ids[a] ^ ids[b]).bit_count() <= distance])


def normal(text):
    out = []
    for c in text or "":
        c = " " if c in WHITE else c
        if not (c == " " and out and out[-1] == " "):
            out.append(c)
    return "".join(out)


def test_exact_duplicates_match_plain_grouping(spark):
    texts = [*ODD_TEXTS, "Two\twords", " Two words", "two words", "one"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[normal(t)].append(i * 3)
    groups[normal(texts[-1])].append(3 * len(texts) - 3)  # delivered twice
    rows = exact_dedup.exact_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        group = next(g for g in groups.values() if r.doc_id in g)
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_documents_without_doc_id_come_last(spark):
    large = 2**62 + 1  # not to be had from a float
    named = documents(spark, ["a", "b"], False).withColumn("doc_id", F.col("doc_id") + large)
    docs = named.unionByName(nameless(spark, ["a", "c", "c"])).coalesce(1)
    got = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(large, large, 2, True), (None, large, 2, False), (large + 3, large + 3, 1, True), *[(None, None, 2, True)] * 2], key=str
    )


def held(index):
    return {bytes(r.digest): (r.keep_id, r.group_size) for r in exact_dedup.live_texts(index).collect()}


def test_index_takes_in_and_gives_up_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 600)
    monkeypatch.setattr(exact_dedup, "CELLS", 256)
    rng = random.Random(9)
    index, rows = exact_dedup.new_index(spark), []

    def frame(batch):
        return spark.createDataFrame(batch, "doc_id long, digest binary")

    def expected():
        groups = defaultdict(list)
        for i, d in rows:
            groups[d].append(i)
        return {d: (min(ids), len(ids)) for d, ids in groups.items()}

    digests = [rng.randbytes(32) for _ in range(2500)]
    batches = [[(1000 * n + i, rng.choice(digests[: 900 * (n + 1)])) for i in range(1000)] for n in range(3)]
    for batch in batches:
        before = {d for _, d in rows}
        rows += batch
        index, repeats = exact_dedup.insert(index, frame(batch))
        counts = {d: n for d, (_, n) in expected().items()}
        assert {bytes(r.digest) for r in repeats.collect()} == {d for _, d in batch if d in before or counts[d] > 1}
        assert held(index) == expected()
    assert index.buckets > 1  # one filter cannot hold them
    for batch in (batches[0], [(5, rng.randbytes(32)), (-1, batches[1][0][1])]):
        index = exact_dedup.remove(index, frame(batch))
        rows = [r for r in rows if r not in set(batch)]
        assert held(index) == expected()
    filters = {r.bucket: exact_dedup.CuckooFilter(exact_dedup.CELLS, r.slots) for r in index.filters.collect()}
    places = frame(rows).select("digest", exact_dedup._bucket(index.buckets).alias("bucket")).collect()
    assert all(bytes(r.digest) in filters[r.bucket] for r in places)
    used = sum(s > 0 for f in filters.values() for s in f.slots)
    assert used == len(expected())  # texts that are gone left no trace


def test_filter_has_no_false_negatives_and_forgets():
    rng = random.Random(1)
    keys = [rng.randbytes(32) for _ in range(800)]
    small = exact_dedup.CuckooFilter(256)
    assert all(map(small.add, keys)) and all(k in small for k in keys)
    for k in keys[:400]:
        small.discard(k)
    assert all(k in small for k in keys[400:])
    assert sum(k in small for k in keys[:400]) < 10
    tight = exact_dedup.CuckooFilter(16)
    assert not all(map(tight.add, keys))
