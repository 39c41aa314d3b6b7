import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, nameless
from tests.llm.test_models import labelled


def test_every_stage_keeps_the_columns_and_its_decisions_count(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.range(0, 90, 3).selectExpr("id as doc_id", "0 as toxic").write.parquet(f"{folder}/labels.parquet")
    clean = " ".join(f"bal{i} del{i}" for i in range(40))
    texts = [*ODD_TEXTS, clean, clean, clean.upper(), "plain other text of the corpus"]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    at = 3 * len(ODD_TEXTS)
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        path = f"{folder}/{len(counts)}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert at in counts[0] and at + 3 in counts[0]
    assert at in counts[1] and at + 3 not in counts[1] and at + 6 in counts[1]
    assert at in counts[2] and at + 6 not in counts[2]
    assert counts[3] <= counts[2]
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    texts = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as digest").collect()
    assert sorted((r.doc_id, r.decoded_sha256) for r in coded.collect()) == sorted(map(tuple, texts))


def test_documents_without_doc_id_are_judged_one_by_one(spark):
    texts = [" ".join(f"{x}{i}" for i in range(40)) for x in "abc"]
    docs = documents(spark, texts[:1], False).unionByName(nameless(spark, texts)).withColumn("source", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, "")
        assert sorted((r.text, r.doc_id) for r in docs.collect()) == [(texts[0], 0), (texts[1], None), (texts[2], None)]


def test_whole_run(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = labelled(spark, 300)
    docs.select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
    docs.select("doc_id", "text", "source").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > 100


def test_one_row_of_every_text_stays(spark):
    rows = documents(spark, ["again and again", "alone", "again  and again"])
    twice = rows.unionByName(rows.where("doc_id = 0")).unionByName(nameless(spark, ["no id", "no id", "alone"]).withColumn("source", F.lit("y")))
    other = rows.where("doc_id = 3").withColumn("text", F.lit("the same id with another text"))
    got = corpus_pipeline.drop_copies(spark, twice.unionByName(other), "").select("text", "doc_id").collect()
    assert sorted(map(tuple, got)) == [("again and again", 0), ("alone", 3), ("no id", None), ("the same id with another text", 3)]


def test_an_empty_table_gives_no_tokens(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents(spark).limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.range(5).selectExpr("id as doc_id", "0 as toxic").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
