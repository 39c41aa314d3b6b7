import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskframe.llm import bpe, token_count
from tests.llm.rows import ODD_TEXTS, documents, empty

ALPHABETS = ["ab", "a' s", "a \n", "  \n\t a1!", "'llsreve ", "é漢🎉a ", "<|endoftext|> a", "0123456789", "abcdefghij klmnop'"]


@pytest.fixture(scope="module")
def byte_file():
    return bpe.tokenizer_file(None, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_file():
    return bpe.tokenizer_file(None, "piece_bpe_32k.model")


def random_texts(count, length, seed=11):
    rng = random.Random(seed)
    for i in range(count):
        letters = ALPHABETS[i % len(ALPHABETS)]
        text = "".join(rng.choice(letters) * rng.choice((1, 1, 1, 2, 9)) for _ in range(rng.randrange(length)))
        yield text + rng.choice(("", "<|endoftext|>", "  ", "\n\n")) + text[: rng.randrange(40)]


def test_joined_halves_equal_the_library(monkeypatch, byte_file):
    library = Tokenizer.from_file(byte_file)
    with open(byte_file, encoding="utf-8") as file:
        coder = bpe.ByteBpe(file.read())
    monkeypatch.setattr(bpe, "LEAF_BYTES", 60)
    monkeypatch.setattr(bpe, "WINDOW", 16)
    for text in [t or "" for t in ODD_TEXTS[:-2]] + list(random_texts(900, 500)):
        ids = coder.encode(text.encode())
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert coder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False) == text


def test_decoding_any_ids_equals_the_library(byte_file):
    library = Tokenizer.from_file(byte_file)
    with open(byte_file, encoding="utf-8") as file:
        coder = bpe.ByteBpe(file.read())
    rng = random.Random(2)
    for _ in range(300):
        ids = [rng.randrange(50257) if rng.random() < 0.5 else rng.randrange(256) for _ in range(12)]
        assert coder.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_documents_are_encoded_whole_in_parts_or_not(spark, byte_file):
    library = Tokenizer.from_file(byte_file)
    expected = {
        i * 3: np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for i, t in enumerate(ODD_TEXTS)
    }
    for size in (5_000, 1 << 20):
        rows = bpe.decode(bpe.encode(documents(spark), byte_file, size), byte_file).collect()
        assert len(rows) == len(ODD_TEXTS) + 1
        for r in rows:
            assert hashlib.sha256(r.ids).digest() == hashlib.sha256(expected[r.doc_id]).digest()
            assert r.text == (ODD_TEXTS[r.doc_id // 3] or "")
    assert bpe.encode(empty(spark), byte_file).count() == 0


def test_counts_equal_the_library(piece_file):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    with open(piece_file, "rb") as file:
        counter = token_count.PieceCounter(file.read())
    texts = [t or "" for t in ODD_TEXTS] + list(random_texts(900, 300)) + ["▁a▁▁b ▁", "<0x09> <s></s>"]
    for i in range(0, len(texts), 50):
        part = texts[i : i + 50]
        assert counter.count(part) == [len(x) for x in library.encode(part)]


def test_token_counts_of_documents(spark, piece_file):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    rows = token_count.count_tokens(documents(spark), piece_file).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        text = ODD_TEXTS[r.doc_id // 3] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
    assert token_count.count_tokens(empty(spark), piece_file).count() == 0


def test_vocabulary_folder_may_be_given():
    assert bpe.tokenizer_file("/some/folder", "x.json") == os.path.join("/some/folder", "x.json")
