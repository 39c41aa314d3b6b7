"""Byte-level BPE encoding and decoding of whole texts, with long texts encoded in parts and joined exactly."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import filled, small_batches

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more bytes are encoded in parts of about this size by different tasks.
PART_BYTES = 1 << 18
#: Rows whose texts and ids a task holds at once.
ROWS_AT_ONCE = 500
#: Longest text that is encoded in one go.
LEAF_BYTES = 1 << 13
#: First width of the window around a join, in bytes, and tokens on either side that must agree.
WINDOW = 64
AGREE = 4


class ByteBpe:
    """The encoder and decoder of a tokenizer file with a byte-level BPE model."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without normalizer or added leading space is needed")
        byte = {c: b for b, c in enumerate(_letters())}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in added}
        self.codec = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.pieces = [b""] * (1 + max(*ranks.values(), *added.values(), 0))
        for piece, i in (*ranks.items(), *((t.encode(), i) for t, i in added.items())):
            self.pieces[i] = piece
        self.lengths = np.array([len(p) for p in self.pieces])

    def leaf(self, data: bytes) -> np.ndarray:
        return self.codec.encode_to_numpy(data.decode("utf-8"), allowed_special="all").astype("<u4", copy=False)

    def encode(self, data: bytes) -> np.ndarray:
        """Ids of a UTF-8 text: long texts are halved, and the halves' ids joined."""
        if len(data) <= LEAF_BYTES:
            return self.leaf(data)
        middle = _boundary(data, len(data) // 2)
        return self.join(data, middle, self.encode(data[:middle]), self.encode(data[middle:]))

    def join(self, data: bytes, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the whole text, from those of its two parts.

        A window around the join is encoded afresh.  It starts and ends where
        tokens of the parts do, and doubles until its first tokens are those
        of the left part and its last tokens those of the right part.  Every
        pair of neighbouring tokens then also stands in an exact encoding.
        """
        left_ends, right_ends = np.cumsum(self.lengths[left]), middle + np.cumsum(self.lengths[right])
        width = WINDOW
        while True:
            i = int(np.searchsorted(left_ends, middle - width, "right"))
            j = int(np.searchsorted(right_ends, middle + width, "left")) + 1
            while i and _inside(data, int(left_ends[i - 1])):
                i -= 1
            while j < len(right) and _inside(data, int(right_ends[j - 1])):
                j += 1
            begin = int(left_ends[i - 1]) if i else 0
            end = int(right_ends[j - 1]) if j < len(right) else len(data)
            again = self.leaf(data[begin:end]) if end - begin < len(data) else self.leaf(data)
            starts = not i or (i + AGREE <= len(left) and np.array_equal(again[:AGREE], left[i : i + AGREE]))
            stops = end == len(data) or (j >= AGREE and np.array_equal(again[-AGREE:], right[j - AGREE : j]))
            if starts and stops:
                return np.concatenate([left[:i], again, right[j:] if end < len(data) else right[:0]])
            width *= 2

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(0x100)]


def _inside(data: bytes, at: int) -> bool:
    """Whether the position splits a character."""
    return at < len(data) and data[at] & 0xC0 == 0x80


def _boundary(data: bytes, at: int) -> int:
    while _inside(data, at):
        at += 1
    return at


@lru_cache(maxsize=2)
def _coder(spec: str) -> ByteBpe:
    return ByteBpe(spec)


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in the folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, tokenizer: str, part_bytes: int = PART_BYTES, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of every document: token ids of the whole text as little-endian unsigned 32-bit integers.

    With ``decoded``, the column text is added: what ``decode`` gives for the
    ids, found by the same worker, so that only one vocabulary is held a core.

    ``tokenizer`` is the path of a tokenizer file with a byte-level BPE model;
    its content is sent to the tasks.  Texts of more than ``part_bytes`` are
    cut into parts that different tasks encode, and joined per text.  Null
    and empty texts have no ids.  Repeated rows are encoded alike; other
    columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", filled("text").alias("text"))

    shape = f"doc_id {kind}, ids binary" + ", text string" * decoded

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in small_batches(batches, ROWS_AT_ONCE):
            found = [coder.encode(t.encode()) for t in batch["text"].to_pylist()]
            columns = {"doc_id": batch["doc_id"], "ids": pa.array([i.tobytes() for i in found], pa.binary())}
            if decoded:
                columns["text"] = pa.array(map(coder.decode, found), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                data, at, number = row.text.encode(), 0, 0
                while at < len(data):
                    end = _boundary(data, min(len(data), at + part_bytes))
                    yield pd.DataFrame({"doc_id": [row.doc_id], "digest": [row.digest], "part": [number], "data": [data[at:end]]})
                    at, number = end, number + 1

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(shared.value)
        for batch in batches:
            yield batch.assign(ids=[coder.encode(d).tobytes() for d in batch["data"]])

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        coder = _coder(shared.value)
        copies = int((parts["part"] == 0).sum())
        ordered = parts.drop_duplicates("part").sort_values("part")
        row = [(d, np.frombuffer(i, "<u4")) for d, i in zip(ordered["data"], ordered["ids"], strict=True)]
        while len(row) > 1:
            pairs = [(a[0] + b[0], coder.join(a[0] + b[0], len(a[0]), a[1], b[1])) for a, b in zip(row[::2], row[1::2], strict=False)]
            row = pairs + row[2 * len(pairs) :]
        columns = {"doc_id": parts["doc_id"].iloc[0], "ids": row[0][1].tobytes()}
        if decoded:
            columns["text"] = coder.decode(row[0][1])
        return pd.DataFrame([columns] * copies)

    size = F.octet_length("text")
    parts = (
        texts.where(size > part_bytes)
        .withColumn("digest", F.sha2("text", 256))
        .mapInPandas(cut, f"doc_id {kind}, digest string, part int, data binary")
        .repartition("digest", "part")
        .mapInPandas(coded, f"doc_id {kind}, digest string, part int, data binary, ids binary")
    )
    return (
        texts.where(size <= part_bytes)
        .mapInArrow(whole, shape)
        .unionByName(parts.groupBy("doc_id", "digest").applyInPandas(joined, shape))
    )


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows (doc_id, ids) with the text that the ids stand for, special tokens included; null ids give the empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    shared = coded.sparkSession.sparkContext.broadcast(spec)
    table = coded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in small_batches(batches, ROWS_AT_ONCE):
            texts = [coder.decode(np.frombuffer(i, "<u4")) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return table.mapInArrow(run, f"doc_id {table.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
