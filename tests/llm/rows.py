"""Small document tables for the tests, all made up, with the rows that tend to break text jobs."""

from pyspark.sql import functions as F

ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r ",
    "one",
    "Two  words",
    "two words",
    "Two words",
    "no break and   are no word ends",
    "é 漢字 🎉 'tis we'll <|endoftext|> <s> \x00 end",
    "a b c d e f g h " * 3,
    "line one\nline two\nline one\n\n\nline one ",
    "x" * 30_000,
    "word and other " * 4_000,
]


def documents(spark, texts=ODD_TEXTS, repeat_last=True):
    """Documents with the given texts, one row delivered twice, and extra columns named like the operators' own."""
    rows = [(i * 3, t, "en", f"src{i % 3}" if i % 4 else None, 0 if t is None else len(t), "x", 1, False) for i, t in enumerate(texts)]
    if repeat_last and rows:
        rows.append(rows[-1])
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, digest string, size int, kept boolean"
    ).repartition(3)


def nameless(spark, texts):
    """Documents with the given texts and without doc_id."""
    return documents(spark, texts, repeat_last=False).withColumn("doc_id", F.lit(None).cast("long"))


def empty(spark):
    return documents(spark, []).limit(0)
