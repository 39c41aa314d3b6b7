"""Token counts of sentence-piece BPE models, merged on whole arrays of pre-tokens at once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import filled

GAP = "▁"
PRE_TOKEN = re.compile(f"{GAP}*[^{GAP}]+|{GAP}+")
#: Characters of text whose pre-tokens are held at once, and distinct pre-tokens whose counts a task remembers.
CHARS_AT_ONCE = 4_000_000
REMEMBERED = 1_000_000
#: Characters at once in the merging arrays.
MERGED_AT_ONCE = 2_000_000
NO_PAIR = np.iinfo(np.int64).max


class PieceCounter:
    """Counts the tokens of texts as the model's own library gives them, without begin and end tokens."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = sp.vocab_size()
        if not any(sp.is_byte(i) for i in range(count)) or any(sp.is_unused(i) for i in range(count)):
            raise ValueError("a BPE model with byte fallback and without unused pieces is needed")
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)
        pieces = {sp.id_to_piece(i): -sp.get_score(i) for i in range(count) if not special(i)}
        if any(GAP in p.lstrip(GAP) for p in pieces):
            raise ValueError("pieces that span words are not supported")
        letters = sorted({c for p in pieces for c in p})
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*letters, *pieces]))}
        self.letters = np.array([ord(c) for c in letters], np.int64)
        self.cost = np.array([1 if s in pieces else len(s.encode()) for s in symbols], np.int64)
        self.base = len(symbols)
        pairs, touching = {}, set()
        for piece, rank in pieces.items():
            for i in range(1, len(piece)):
                touching.add(symbols[piece[i - 1]] * self.base + symbols[piece[i]])
                if piece[:i] in symbols and piece[i:] in symbols:
                    pairs[symbols[piece[:i]] * self.base + symbols[piece[i:]]] = (rank, symbols[piece])
        self.touching = np.array(sorted(touching), np.int64)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [PRE_TOKEN.findall(self.processor.normalize(t)) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*split).difference(self.known)) if split else []
        part: list[str] = []
        held = 0
        for i, word in enumerate(fresh):
            part.append(word)
            held += len(word)
            if held >= MERGED_AT_ONCE or i == len(fresh) - 1:
                self.known.update(zip(part, self.merge(part).tolist(), strict=True))
                part, held = [], 0
        look = self.known.__getitem__
        return [sum(map(look, words)) for words in split]

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token.

        The symbols of all pre-tokens lie in one array, cut where no piece of
        the model holds both neighbours.  In each step every cut merges all
        places of its own lowest-ranked pair.  Cuts without a pair are done:
        their symbols are counted and leave the array.  Merging all places at
        once is exact, as a piece ranks behind the pieces it is made from.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), lengths)
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        found = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        known = self.letters[found] == points
        total = np.zeros(len(words), np.int64)
        utf8 = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        np.add.at(total, owner[~known], utf8[~known])

        symbol = np.where(known, found, -1)
        first = np.ones(len(symbol), bool)
        pair = symbol[:-1] * self.base + symbol[1:]
        first[1:] = (owner[1:] != owner[:-1]) | ~known[1:] | ~known[:-1] | ~_within(self.touching, pair)[1]
        cut = np.cumsum(first)[known]
        symbol, owner = symbol[known], owner[known]
        while len(symbol):
            at, hit = _within(self.keys, symbol[:-1] * self.base + symbol[1:])
            hit &= cut[1:] == cut[:-1]
            rank = np.full(len(symbol), NO_PAIR)
            rank[:-1][hit] = self.ranks[at[hit]]
            starts = np.flatnonzero(np.r_[True, cut[1:] != cut[:-1]])
            sizes = np.diff(np.r_[starts, len(symbol)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = lowest == NO_PAIR
            if done.any():
                np.add.at(total, owner[done], self.cost[symbol[done]])
            chosen = ~done & (rank == lowest)
            place = np.arange(len(symbol))
            run = place - np.maximum.accumulate(np.where(chosen, -1, place))  # 1, 2, ... within neighbouring choices
            chosen &= run % 2 == 1
            spots = np.flatnonzero(chosen)
            symbol[spots] = self.merged[at[spots]]
            stay = ~done
            stay[spots + 1] = False
            symbol, owner, cut = symbol[stay], owner[stay], cut[stay]
        return total


def _within(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of the whole text of every document.

    ``model`` is the path of a sentence-piece BPE model; its content is sent
    to the tasks.  Null and empty texts have no tokens.  Special strings in a
    text are ordinary text.  Repeated rows are counted alike; other columns
    are ignored.
    """
    with open(model, "rb") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)
    table = docs.select("doc_id", filled("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            counts: list[int] = []
            while len(counts) < len(texts):
                size, end = 0, len(counts)
                while end < len(texts) and (end == len(counts) or size + len(texts[end]) <= CHARS_AT_ONCE):
                    size += len(texts[end])
                    end += 1
                counts += counter.count(texts[len(counts) : end])
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return table.mapInArrow(run, f"doc_id {table.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
