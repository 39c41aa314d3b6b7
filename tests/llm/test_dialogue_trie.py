import hashlib
import random
from collections import defaultdict

from riskframe.llm.dialogue_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def table(spark, rows):
    """Made-up turns, with extra columns named like the operator's own."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


def expected(conversations):
    """The trie of {conv_id: [(role, text), ...]}, built node by node."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    sums, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves = sum(sums[c][0] for c in children[node]) or 1
        saved = (len(members[node]) - 1) * words + sum(sums[c][1] for c in children[node])
        sums[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_random_conversations_match_a_trie_built_node_by_node(spark):
    draw = random.Random(5)
    said = [("user", "one two"), ("user", "one"), ("assistant", "one two"), ("user", "")]
    conversations = {c: [draw.choice(said[: 2 + c % 3]) for _ in range(draw.choice([1, 2, 3, 9, 23]))] for c in range(-5, 60)}
    conversations[70] = conversations[3]
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    for band in (2, 3, 16):
        trie = prefix_trie(table(spark, rows), band=band)
        assert trie.columns == COLUMNS
        got = [tuple(r) for r in trie.collect()]
        assert len(got) == len(set(got)) and set(got) == expected(conversations), band


def test_nulls_repeated_rows_and_conversations_without_turns(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None),
        (2, 5, "user", "first"), (2, 9, "", ""),
        (None, 0, "user", "of no conversation"),
    ]
    added = spark.createDataFrame([(0,), (2,), (None,), (0,)], "conv_id long")
    got = {tuple(r) for r in prefix_trie(table(spark, rows), added).collect()}
    first, blank = ("user", "first"), ("", "")
    assert got == expected({0: [], 1: [first, blank, blank], 2: [first, blank]})


def test_a_very_long_text_and_a_deep_conversation(spark):
    deep = [("user", f"turn {i}") for i in range(300)]
    rows = [(c, i, *t) for c in (7, 8) for i, t in enumerate(deep)] + [(9, 0, "user", "word " * 200_000)]
    got = {tuple(r) for r in prefix_trie(table(spark, rows), band=4).collect()}
    assert got == expected({7: deep, 8: deep, 9: [("user", "word " * 200_000)]})


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(table(spark, [(1, 0, "user", "a")]).limit(0)).collect() == []
