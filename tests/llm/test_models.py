import random

from pyspark.sql import functions as F

from riskframe.llm import language, toxicity
from tests.llm.rows import ODD_TEXTS, documents, empty

PLAIN = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
INSULTS = ["idiot", "moron", "scum"]  # made up texts, real insults
ENGLISH = "the and of to in is was that with for they have from this which there would their".split()
GERMAN = "der die und von zu das mit sich auf für ist im dem nicht ein eine als auch es an".split()


def labelled(spark, n=900):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.15
        words = rng.choices(PLAIN, k=rng.randrange(20, 200))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic), "x", 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, source string, score double").repartition(3)


def test_toxicity_on_held_out_documents(spark):
    docs = labelled(spark)
    got = toxicity.toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).join(docs.select("doc_id", "toxic"), "doc_id")
    rows = got.where("held_out").collect()
    assert 150 < len(rows) < 300 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted != r.toxic for r in rows) <= 2


def test_held_out_labels_are_not_learnt(spark):
    docs = labelled(spark, 200)
    labels = docs.select("doc_id", "toxic")
    flipped = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    first, second = ({r.doc_id: r.score for r in toxicity.toxicity(docs, x).collect()} for x in (labels, flipped))
    assert first == second


def test_toxicity_of_odd_documents(spark):
    labels = labelled(spark, 60).select("doc_id", "toxic")
    rows = toxicity.toxicity(documents(spark), labels).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.toxicity(empty(spark), labels).count() == 0
    assert toxicity.toxicity(documents(spark), labels.limit(0)).where("predicted = 1").count() == 0


def spoken(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words, k=60)), lang) for i in range(80) for lang, words in [(("en", ENGLISH), ("de", GERMAN))[i % 2]]]
    return spark.createDataFrame([*rows, (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")


def test_languages_of_pages(spark):
    rng = random.Random(9)
    pages = []
    for i in range(60):
        lang, words = (("en", ENGLISH), ("de", GERMAN))[i % 2]
        text = " ".join(rng.choices(words, k=30)) if i < 50 else ""  # the last have only the evidence around the text
        pages.append((i, f"http://{lang}{i % 3}.site.{'de' if lang == 'de' else 'uk'}/x", f'<html class=a lang="{lang}"><script>the der</script><p>{text}', "z"))
    pages += [(100, None, None, None), (101, "http://x", "", "z"), (102, "http://en1.site.uk/", "<p>", "z"), pages[0]]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, suffix string")
    got = language.identify(df, spoken(spark))
    rows = {r.page_id: r for r in got.collect()}
    assert got.count() == len(pages) and len(rows) == len(pages) - 1
    assert [rows[i].lang for i in range(60)] == ["en", "de"] * 30
    assert rows[102].lang == "en" and rows[102].declared is None
    assert all(0 < r.probability <= 1 for r in rows.values())
    assert language.identify(df.limit(0), spoken(spark)).count() == 0
    assert language.identify(df, spoken(spark).limit(0)).where("lang is null").count() == len(pages)


def test_a_rare_language_stays_known_in_a_large_corpus(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'the and of' as text", "'en' as lang")
    rare = spark.createDataFrame([(5000, "der die und", "de"), (None, "le la les", "fr")], "doc_id long, text string, lang string")
    known = language.profiles(docs.unionByName(rare), 1)
    assert list(known.columns) == ["de", "en", "fr"]
