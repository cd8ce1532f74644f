"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in order of rank leaves one encoding for every prefix of a piece
of text, and so one last token. A token ends a prefix if it is a suffix of it
and goes together with the last token of what comes before: merging the two
tokens' own text would again leave these two. An automaton finds all tokens
that end at a position, and each prefix keeps the one that fits. Following the
kept tokens back from the end gives the ids, in time that grows with the
length of the text, however long a piece is.

Ids are little-endian unsigned 32-bit integers. A null text has no ids and
decodes to an empty text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgrid.functions.stages import fence
from fleetgrid.llm.corpus import read_corpus

TOKENIZER = "byte_bpe_50k.json"
CACHED_PIECES = 150_000
LONGEST_CACHED = 64
ROWS_AT_ONCE = 256
NOTHING = -1

# The pieces that byte-level tokenizers encode one by one.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Up to here all Unicode versions agree on what is a letter or a number.
RECENT_CHARACTER = re.compile(r"[^\x00-\u0557]")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves. The others take the code
    points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of the tokenizer file, by id."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    alphabet, vocabulary = byte_alphabet(), stored["model"]["vocab"]
    found = {token: bytes(alphabet[c] for c in text) for text, token in vocabulary.items()}
    found |= {t["id"]: t["content"].encode() for t in stored["added_tokens"]}
    return [found.get(token, b"") for token in range(1 + max(found))]


def decode(ids: bytes | None, tokens: list[bytes]) -> str:
    """The text of the ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


class Fits(dict):
    """Whether two tokens may follow each other, found once for each pair. Any token may come first."""

    def __init__(self, test):
        super().__init__()
        self.test = test

    def __missing__(self, pair: tuple[int, int]) -> bool:
        fit = self[pair] = pair[0] == NOTHING or self.test(*pair)
        return fit


class BpeCodec:
    """Encodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        size = 1 + max(vocabulary.values())
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # The two parts of each merged token, and the rank of the merge; single bytes have rank -1.
        self.parts, self.rank, self.merged = [(-1, -1)] * size, [-1] * size, {}
        for rank, pair in enumerate(merges):
            first, second = pair.split(" ") if isinstance(pair, str) else pair
            token, parts = vocabulary[first + second], (vocabulary[first], vocabulary[second])
            self.parts[token], self.rank[token], self.merged[parts] = parts, rank, rank
        self.bytes = token_bytes(path)
        # The automaton takes text, so one Latin-1 character stands for each byte.
        self.ends = ahocorasick.Automaton()
        for token in filter(self._is_own_encoding, vocabulary.values()):
            self.ends.add_word(self.bytes[token].decode("latin-1"), (token, len(self.bytes[token])))
        self.ends.make_automaton()
        self.fits = Fits(self._stay_apart)
        self.pieces: dict[str, bytes] = {}

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge before rank ``until`` joins text of two neighbouring tokens.

        Goes back through the merges that made the tokens, the latest first.
        Where equal merges compete, the one further left comes first.
        """
        left_until = right_until = until
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                right_until, right = self.rank[right], self.parts[right][0]
            else:
                return True

    def _is_own_encoding(self, token: int) -> bool:
        """Whether encoding the token's text gives the token."""
        return self.rank[token] < 0 or (self._stay_apart(*self.parts[token], self.rank[token])
                                        and all(map(self._is_own_encoding, self.parts[token])))

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece."""
        text, fits = piece.encode().decode("latin-1"), self.fits
        # The last token of the prefix that ends at each position. The empty prefix ends at -1, the list's last place.
        last = [None] * len(text) + [NOTHING]
        for end, (token, length) in self.ends.iter(text):
            if last[end] is None and fits[last[end - length], token]:
                last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= len(self.bytes[last[at]])
        ids.reverse()
        return pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens; frequent pieces are encoded once."""
        if RECENT_CHARACTER.search(text):
            pieces = [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        else:
            pieces = PIECE.findall(text)
        known, long = self.pieces, {}
        for piece in set(pieces).difference(known):
            (known if len(piece) <= LONGEST_CACHED else long)[piece] = self.encode_piece(piece)
        return b"".join([known[p] if p in known else long[p] for p in pieces] if long else map(known.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; the text of a special token gives that token."""
        for cache in (self.pieces, self.fits):
            if len(cache) > CACHED_PIECES:
                cache.clear()
        found, at = [], 0
        for special in self.special_text.finditer(text or ""):
            found += self._encode_plain(text[at:special.start()]), pack("<I", self.special[special[0]])
            at = special.end()
        return b"".join([*found, self._encode_plain((text or "")[at:])])


@lru_cache(maxsize=1)
def bpe_codec(path: str) -> BpeCodec:
    """One codec for all tasks of a worker process."""
    return BpeCodec(path)


def _by_parts(column: pa.Array, kind: pa.DataType, convert) -> pa.Array:
    """Convert a few rows at a time, so that long texts are not held twice as Python objects."""
    parts = [pa.array(map(convert, column.slice(at, ROWS_AT_ONCE).to_pylist()), kind)
             for at in range(0, len(column), ROWS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def bpe_ids(text: Column, tokenizer: str) -> Column:
    """The ids of each text under the tokenizer file at ``tokenizer``, a path on every machine."""
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _by_parts(batch, pa.binary(), bpe_codec(tokenizer).encode)

    return encode(text)


def bpe_text(ids: Column, tokenizer: str) -> Column:
    """The text of each row's ids."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(tokenizer)
        for batch in batches:
            yield _by_parts(batch, pa.string(), lambda row: decode(row, tokens))

    return texts(ids)


def document_round_trips(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and report digests of both."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", bpe_ids(F.col("text"), path).alias("ids"))
    decoded = fence(documents, ["ids"]).withColumn("decoded", bpe_text(F.col("ids"), path))
    return fence(decoded, ["decoded"]).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
