"""Prefix-wise encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetgrid.llm import bpe_codec
from tests.llm.test_corpus_operators import documents, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def odd_texts():
    rng = random.Random(4)
    texts = ["", None, " ", "\n\n \t x", "a" * 5000, "ab" * 3000, " " * 3000, "<|endoftext|>", "x <|endoftext|><|endoftext|>y", "I'll we've 'S",
             "é é     ﻿", "日本語のテキスト 한국어 العربية", "👩‍👩‍👧 \U00010ffff ퟿", "\x00\x01\x7f\x80", "½ ² ٣ Ⅷ", "Ᲊ Ɤ \U0001e030 x"]
    for _ in range(400):
        pool = rng.choice(["ab", "etaoinshrdlu  ", "0123456789., ", "äöüß éè\n\t '", "".join(map(chr, range(32, 1500)))])
        texts.append("".join(rng.choice(pool) for _ in range(rng.randrange(60))))
    return [*texts, prose(1, 4000), prose(1, 4000)]


def test_ids_equal_the_library(path, library):
    codec = bpe_codec.BpeCodec(path)
    for text in odd_texts():
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]
        assert bpe_codec.decode(codec.encode(text), codec.bytes) == (text or "")


def test_cut_characters_decode_like_the_library(path, library):
    rng, tokens = random.Random(2), bpe_codec.token_bytes(path)
    for _ in range(300):
        ids = [rng.randrange(len(tokens)) for _ in range(rng.randrange(12))]
        assert bpe_codec.decode(np.array(ids, "<u4").tobytes(), tokens) == library.decode(ids, skip_special_tokens=False)


def test_digests_of_stored_documents(spark, path, library, scratch):
    rows = [(k, text, "en", "s") for k, text in enumerate(odd_texts())]
    documents(spark, [*rows, rows[9]]).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = bpe_codec.document_round_trips(spark, scratch, path).collect()
    digest = lambda content: hashlib.sha256(content).hexdigest()
    want = {}
    for k, text, _, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[k] = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids, skip_special_tokens=False).encode()))
    assert len(found) == len(rows) + 1 and {r["doc_id"]: tuple(r)[1:] for r in found} == want
