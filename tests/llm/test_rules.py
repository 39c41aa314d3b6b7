import re

import pytest
from pyspark.sql import functions as F

from riskframe.llm import quality, urls
from tests.llm.rows import ODD_TEXTS, documents, empty


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen, inside = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            inside.update(j for i in places for j in range(i, i + 8))
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside),
        len(words) < 20 or 100 * len(inside) > 30 * len(words),
    )


TEXTS = [
    *ODD_TEXTS,
    "the cat sat on the mat and " * 2 + " ".join(f"w{i}" for i in range(60)),
    " ".join(f"the{i}" if i % 3 else "the" for i in range(50)),
    " ".join(f"w{i}###" if i % 3 else "the" for i in range(50)),
    " ".join(f"W{i}!!" for i in range(50)),
    "a b c d e f g h i " + "x y " * 9 + "a b c d e f g h i",
]


def test_quality_counts_match_plain_code(spark):
    rows = quality.quality_verdicts(documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == plain_counts(TEXTS[r.doc_id // 3]), r.doc_id
    kept = {r.doc_id // 3 for r in rows if r.kept}
    at = len(ODD_TEXTS)
    assert at + 1 in kept and not kept & {0, 1, 2, 3, at + 2, at + 3, at + 4}
    assert quality.quality_verdicts(empty(spark)).count() == 0


def test_thresholds_are_a_table(spark):
    docs = documents(spark, TEXTS)
    open_rules = quality.quality_verdicts(docs, ()).where("kept").count()
    assert open_rules == quality.quality_verdicts(docs, ()).where("not base_failed").count()
    assert quality.quality_verdicts(docs, (quality.Rule("symbols_per_word", least=9.0),)).where("kept").count() == 0


def test_long_texts_may_repeat_fewer_of_their_lines(spark):
    def text(lines, repeats):
        """Lines of their own, with ``repeats`` copies of the first strewn in."""
        own = [f"the note {i} says and that {i}a {i}b {i}c {i}d" for i in range(lines - repeats - 1)]
        return "\n".join(["read more", *(x for i, line in enumerate(own) for x in ([line, "read more"] if i < repeats else [line]))])

    shares = [(6, 2, True), (9, 4, True), (10, 3, True), (10, 4, False), (40, 12, True), (40, 16, False)]
    rows = quality.quality_verdicts(documents(spark, [text(n, again) for n, again, _ in shares], False)).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id // 3: (r.n_dup_lines, r.kept) for r in rows} == {i: s[1:] for i, s in enumerate(shares)}


CASES = [
    (None, "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("http://A.Example.COM/en/x", "a.example.com", "/en/x", "example.com/en/", "block"),
    ("http://www.example.com/en/x?q=/es/", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://net/es/#x", "net", "/es/", "net/es/", "block"),
    ("ftp://a.net?x=://b.com/en/", "a.net", "", None, "allow"),
    ("://x.net/fr/\ny", "x.net", "/fr/\ny", "net/fr/", "block"),
    ("http://x.org/es/", "x.org", "/es/", None, "allow"),
]


def test_longest_rule_decides(spark):
    rows = [(i, u, None, "x", "y") for i, (u, *_) in enumerate(CASES)]
    pages = spark.createDataFrame([*rows, rows[3]], "page_id long, url string, html string, rule string, host string")
    got = urls.judge_urls(pages).collect()
    assert len(got) == len(CASES) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[r.page_id][1:], CASES[r.page_id]
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_aliases_share_block_decisions_but_an_allowed_one_wins(spark):
    link = '<html><head><LINK href="{}" rel="canonical"></head>'
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    pages = [
        (1, "http://a.org/1", link.format("https://b.org/1")),
        (2, "http://b.org/1/", refresh.format("http://bad.net/es/9")),
        (3, "http://bad.net/es/9", None),
        (4, "http://c.org/1", link.format("http://bad.net/fr/8")),
        (5, "http://good.com/1", link.format("http://www.c.org/1?utm=3")),
        (6, "http://bad.net/fr/8", None),
        (7, "http://d.org/1", "<link rel=stylesheet href=http://bad.net/es/9>"),
        (8, "http://e.org/1", None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    log = spark.createDataFrame([("http://e.org/1", "http://a.org/1")], "url string, target string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df, redirects=log).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "block"}


LINKS = [
    ("<link rel=canonical href='/es/1'>", ["http://a.org/es/1"]),
    ('<link href="x?a=1&amp;b=2" rel="canonical">', ["http://a.org/d/x?a=1&b=2"]),
    ('<link rel="canonical" href="//b.org/it\'s">', ["http://b.org/it's"]),
    ('<link rel="canonical" href="?p=2">', ["http://a.org/d/e?p=2"]),
    ('<base href="/f/"><link rel="canonical" href="g">', ["http://a.org/f/g"]),
    ('<meta http-equiv="refresh" content="0; url=/new">', ["http://a.org/new"]),
    ('<META content="0;URL=\'/new\'" http-equiv=Refresh>', ["http://a.org/new"]),
    ('<meta content=3;url=http://b.org/ http-equiv=refresh><link rel=canonical href=/c>', ["http://a.org/c", "http://b.org/"]),
    ('<meta http-equiv="refresh" content="30"><link rel="canonical" href="mailto:x@b.org">', []),
    ('<link rel="canonical" href="#top"><link rel="next" href="/2">', []),
    (None, []),
]


def test_canonical_and_refresh_targets_are_resolved(spark):
    rows = [(i, html) for i, (html, _) in enumerate(LINKS)]
    pages = spark.createDataFrame(rows, "page_id int, html string").selectExpr("*", "'http://a.org/d/e?q=://c.org/#f' as url")
    for r in pages.select("page_id", urls.link_targets(pages.url, pages.html).alias("found")).collect():
        assert r.found == LINKS[r.page_id][1], LINKS[r.page_id]
    nowhere = pages.select(urls.link_targets(F.lit(None).cast("string"), pages.html).alias("found"))
    assert [r.found for r in nowhere.collect() if r.found] == [["http://b.org/"]]


def test_both_links_of_a_page_make_aliases(spark):
    both = '<link rel="canonical" href="../main/"><meta content="0; url=http://bad.net/es/9" http-equiv="refresh">'
    pages = [(1, "http://a.org/x/1", both), (2, "http://a.org/main", None), (3, "http://bad.net/es/9", None), (4, "http://a.org/y", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    log = spark.createDataFrame([("http://a.org/y", "/main")], "url string, target string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df, redirects=log).collect()}
    assert got == dict.fromkeys((1, 2, 3, 4), "block")


def test_pages_told_apart_by_their_query_are_no_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.org/view?id=1", link.format("http://bad.net/es/1")),
        (2, "http://a.org/view?id=2", None),
        (3, "http://a.org/view/?utm_source=x&id=1&gclid=7#top", None),
        (4, "http://a.org/view", None),
        (5, "http://b.org/1", link.format("http://a.org/view?id=1&amp;utm_medium=y")),
        (6, "http://bad.net/es/1", None),
        (7, "http://a.org/view?utm_source=x#?id=1", None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id for r in urls.judge_urls(df).where("verdict = 'block'").collect()}
    assert got == {1, 3, 5, 6}


@pytest.mark.parametrize("least, most, kept", [(None, None, True), (2.0, None, False), (None, 0.5, False), (1.0, 1.0, True)])
def test_bounds_are_inclusive_and_missing_ratios_fail(spark, least, most, kept):
    df = spark.createDataFrame([(1.0,), (None,)], "r double")
    rows = df.select(quality.passes((quality.Rule("r", least, most),)).alias("ok")).collect()
    assert rows[0].ok is kept and rows[1].ok is (least is None and most is None)
