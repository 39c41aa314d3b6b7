"""Quality rules on raw text, compiled from a table of thresholds into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import SPACE, WORD, bound, filled

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on as was he his by at are this not or had from but were "
    "le la les de des du un une et en est que qui pour dans par sur au aux ne se ce il elle avec "
    "der die das und den von zu dem mit sich ist im nicht ein eine auf für an auch als ich es "
    "el los las del y una por con no su para lo al como más o pero sus si ya"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts of at least ``lines`` lines whose ratio lies outside the bounds are rejected; a None bound is open."""

    ratio: str
    least: float | None = None
    most: float | None = None
    lines: int = 0


RULES = (
    Rule("mean_word_length", least=1.5, most=15.0),
    Rule("symbols_per_word", most=0.2),
    Rule("stop_word_ratio", least=0.04),
    Rule("repeated_line_ratio", most=0.5),  # in a text of a few lines, one or two repeats are already a large share
    Rule("repeated_line_ratio", most=0.3, lines=10),
)


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, ratios and verdict for the whole text of every document.

    doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words inside eight-word windows that occur twice or more),
    base_failed (too few words or too many repeated ones), kept, and the
    ratios that the rules refer to.  Null and empty texts have no words and
    fail.  Repeated rows are judged alike; other columns are ignored.
    """
    text = filled("text")
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    measures = F.struct(
        F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
        bound(
            words,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n"),
                F.size(F.filter(x, lambda w: F.lower(w).isin(STOP_WORDS))).alias("stop"),
                repeated_words(x).alias("repeated"),
            ),
        ).alias("words"),
    )
    counted = docs.select("doc_id", F.explode(F.array(measures)).alias("m")).select(
        "doc_id",
        F.col("m.words.n").alias("n_words"),
        "m.word_chars",
        "m.n_symbols",
        F.col("m.lines.all").alias("n_lines"),
        F.col("m.lines.again").cast("long").alias("n_dup_lines"),
        F.col("m.words.repeated").alias("n_repeat_words"),
        F.try_divide("m.word_chars", "m.words.n").alias("mean_word_length"),
        F.try_divide("m.n_symbols", "m.words.n").alias("symbols_per_word"),
        F.try_divide("m.words.stop", "m.words.n").alias("stop_word_ratio"),
        F.try_divide("m.lines.again", "m.lines.all").alias("repeated_line_ratio"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    ratios = [r.ratio for r in rules]
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes(rules)).alias("kept"),
        *dict.fromkeys(ratios),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """Whether every ratio lies within its bounds; a ratio without value, as of an empty text, does not.

    Rules for texts from some number of lines on read the column n_lines.
    """
    held = F.lit(True)
    for rule in rules:
        exempt = F.col("n_lines") < rule.lines if rule.lines else F.lit(False)
        if rule.least is not None:
            held &= exempt | (F.col(rule.ratio) >= rule.least)
        if rule.most is not None:
            held &= exempt | (F.col(rule.ratio) <= rule.most)
    return F.coalesce(held, F.lit(False))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of eight words found at least twice.

    Windows are compared by 64-bit hashes.  Only texts in which hashes repeat
    have them sorted with their places, so equal windows stand side by side;
    the places found are sorted again and each adds the words up to the next.
    """
    marks = F.transform(words, lambda w: F.xxhash64(w))
    windows = bound(
        marks,
        lambda m: F.when(
            F.size(m) >= WINDOW,
            F.transform(F.sequence(F.lit(1), F.size(m) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(m, i, WINDOW))),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    return bound(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            bound(F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), _covered)
        ),
    )


def _covered(ordered: Column) -> Column:
    n = F.size(ordered)
    same = lambda i, j: F.get(ordered, i)["h"] == F.get(ordered, j)["h"]
    again = F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)),
    )
    places = F.array_sort(F.transform(again, lambda i: F.get(ordered, i)["i"]))
    return bound(
        places,
        lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ),
    )
