"""Language of web pages, from the text and from what the markup, the address and the host say."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.llm.text import filled
from riskframe.llm.urls import host_of
from riskframe.session import materialize

#: The letters of up to SLICES * SLICE_ROWS labelled documents a language make its profile.  Spark cuts the ranking
#: of a slice short in every task as long as SLICE_ROWS is no more than 1000.
SLICES = 16
SLICE_ROWS = 1_000
CELLS = 1 << 16
SMOOTHING = 0.5
#: Neighbouring letter triples overlap, so a triple counts for less than one observation.
TRIPLE_WEIGHT = 0.2
#: Pages that a parent's share counts for when the counts of a host or address suffix are smoothed.
PARENT_PAGES = 5.0
UNSEEN = "(none)"
HIDDEN = re.compile(r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def triples(text: str) -> np.ndarray:
    """Hashed letter triples of the text in lower case, with one blank between words."""
    line = f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "
    points = np.frombuffer(line.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    if len(points) < 3:
        return np.zeros(0, np.int64)
    mixed = (points[:-2] * np.uint64(31) + points[1:-1]) * np.uint64(0x10001) + points[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def visible(html: str) -> str:
    """The page's text without markup, scripts and styles."""
    return unescape(HIDDEN.sub(" ", html))


def profiles(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> pd.DataFrame:
    """Log-likelihood of each letter triple per language, one column per language of docs (doc_id, text, lang).

    A hash of doc_id deals the documents of each language into ``SLICES``
    slices, and the first ``slice_rows`` of each slice are read, so every
    language is known however rare it is.  Rows that share a doc_id are read
    or left out together.  Documents without language are left out.
    """
    turn = F.xxhash64("doc_id")
    dealt = docs.where("lang is not null").withColumns({"turn": turn, "slice": F.pmod(turn, F.lit(SLICES))})
    place = F.row_number().over(Window.partitionBy("lang", "slice").orderBy("turn"))
    first = dealt.select("lang", "slice", "turn").withColumn("place", place).where(F.col("place") <= slice_rows)
    last = first.groupBy("lang", "slice").agg(F.max("turn").alias("last"))
    rows = dealt.select("lang", "slice", "turn", filled("text").alias("text")).join(F.broadcast(last), ["lang", "slice"])
    rows = rows.where("turn <= last").select("lang", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = sum((np.bincount(triples(t), minlength=CELLS) for t in texts), np.zeros(CELLS, np.int64))
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "cell": used, "n": counts[used]})

    found = rows.mapInPandas(counted, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((CELLS, found["lang"].nunique()), SMOOTHING)
    langs = sorted(found["lang"].unique())
    table[found["cell"], [langs.index(x) for x in found["lang"]]] += found["n"].to_numpy(float)
    return pd.DataFrame(np.log(table / table.sum(axis=0)), columns=langs)


def text_evidence(texts: DataFrame, known: pd.DataFrame) -> DataFrame:
    """The columns of ``texts`` except its column text, with ``likelihood``: one log-likelihood per language of ``known``."""
    shared = texts.sparkSession.sparkContext.broadcast(known.to_numpy(np.float32))
    others = [c for c in texts.columns if c != "text"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            found = [(TRIPLE_WEIGHT * table[triples(visible(t))].sum(axis=0, dtype=float)).tolist() for t in batch["text"].to_pylist()]
            columns = [batch[c] for c in others]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.float64()))], [*others, "likelihood"])

    return texts.mapInArrow(run, f"{kinds}, likelihood array<double>")


def declared_language(html: str | Column) -> Column:
    """Main part of the language that the page's html tag declares, in lower case; null without one."""
    tag = F.regexp_extract(filled(html), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    return F.nullif(F.lower(tag), F.lit(""))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, host, declared, text_lang, lang, probability) of every page.

    ``docs`` (doc_id, text, lang) teaches the languages.  Four kinds of
    evidence are multiplied: the text's likelihood, how often pages of a
    language declare the language that this one declares, how often they have
    its address suffix, and the share of the language on its host.  Host
    shares are smoothed towards those of the host's domain, and these towards
    the shares among all pages.  All counts are sums of the text's
    probabilities over all pages; a page's own part in its host's is taken
    out again.

    Null pages and urls count as empty and are judged by the evidence left.
    Ties go to the language first in alphabetical order.  Repeated rows are
    judged alike; other columns are ignored.  Without labelled documents there
    are no languages, and lang and probability are null.
    """
    known = profiles(docs)
    langs = list(known.columns)
    if not langs:
        empty = F.lit(None).cast("string")
        return pages.select(
            "page_id", host_of(F.col("url")).alias("host"), declared_language("html").alias("declared"),
            empty.alias("text_lang"), empty.alias("lang"), empty.cast("double").alias("probability"),
        )
    host = host_of(F.col("url"))
    labels = F.split("host", r"\.")
    read = (
        pages.select("page_id", host.alias("host"), F.coalesce(declared_language("html"), F.lit(UNSEEN)).alias("declared"), filled("html").alias("text"))
        .withColumn("suffix", F.element_at(labels, -1))
        .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))
    )
    judged = materialize(text_evidence(read, known).withColumn("part", _normal("likelihood")))
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(len(langs))]
    total = F.array(*[F.col(f"s{i}") for i in range(len(langs))])

    def counted(*by: str, name: str) -> DataFrame:
        return judged.groupBy(*by).agg(*sums).select(*by, total.alias(name))

    everywhere = counted(name="all_pages").first()
    every = F.array(*[F.lit(float(x or 0) + SMOOTHING) for x in (everywhere[0] or [])][: len(langs)])
    given = materialize(counted("declared", name="declaring"))
    ending = materialize(counted("suffix", name="ending"))
    domains = materialize(counted("domain", name="in_domain"))
    hosts = materialize(counted("host", name="on_host"))
    fused = (
        judged.join(given, "declared").join(ending, "suffix").join(domains, "domain").join(hosts, "host")
        .withColumn("own", F.zip_with("on_host", "part", lambda a, b: F.greatest(a - b, F.lit(0.0))))
        .withColumn("wide", _smoothed(F.zip_with("in_domain", "part", lambda a, b: F.greatest(a - b, F.lit(0.0))), _shares(every)))
        .withColumn("prior", _smoothed(F.col("own"), F.col("wide")))
        .withColumn("score", F.transform("likelihood", lambda x, i: x + F.log(F.get("prior", i))
            + F.log((F.get("declaring", i) + SMOOTHING) / F.get(every, i))
            + F.log((F.get("ending", i) + SMOOTHING) / F.get(every, i))))
        .withColumn("chance", _normal("score"))
    )
    names = F.array(*map(F.lit, langs))
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    return fused.select(
        "page_id",
        "host",
        F.nullif("declared", F.lit(UNSEEN)).alias("declared"),
        best("part").alias("text_lang"),
        best("chance").alias("lang"),
        F.array_max("chance").alias("probability"),
    )


def _normal(logs: str) -> Column:
    """Probabilities that add up to one, from an array of logarithms."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return _shares(raised)


def _shares(values: Column) -> Column:
    return F.transform(values, lambda x: x / F.aggregate(values, F.lit(0.0), lambda a, b: a + b))


def _smoothed(counts: Column, parent: Column) -> Column:
    """Shares of the counts after ``PARENT_PAGES`` pages with the parent's shares are added."""
    return _shares(F.zip_with(counts, parent, lambda n, p: n + PARENT_PAGES * p))
