"""Token ids of documents in a compact file of 64-bit words.

A word holds a selector in its top 4 bits and, in the other 60, as many ids of
one width as fit: 60 of one bit up to a single one of 60 bits. An id of over 60
bits is an escape: its word holds the position in a list of full ids. Ids are
packed in blocks, and no word spans two blocks, so the word offset of each
block lets a reader start at any block and decode all words at once.

The file is a Parquet table with one row per document, in ascending doc_id
order over shards: a null doc_id comes first, rows with equal ids follow each
other in the order of their text. A null text is empty and holds the end id
alone. Long texts are kept whole.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgrid.llm.corpus import read_corpus
from fleetgrid.session import scratch_path

# Ids per word and bits per id, by selector; selector 15 is an escape.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
            (2, 30), (1, 60))
ESCAPE = 15
BLOCK = 1024
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
CACHED_CHUNKS = 1_000_000
GROUP_BYTES = 4_000_000  # of text, encoded at once
# Characters that Unicode normalisation leaves alone, and the parts into which the tokenizer cuts lines of them.
PLAIN = re.compile(r"[!-~¡-˿]+")
PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
PART_END = "</w>"

FILE_COLUMNS = ("shard int, doc_id long, first long, n_tokens long, words binary, block_offsets binary, "
                "escapes binary")


def pack(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``ids`` so that no word spans one of the positions ``ends``, the last of which is the length.

    Returns the words and the position in ``ids`` where each begins. The word
    of an escape is empty but for the selector.
    """
    ids, n = ids.astype(np.uint64), len(ids)
    room = np.minimum(np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n), 60).astype(np.uint8)
    widest = {1: np.frexp(ids.astype(float))[1].astype(np.uint8)}  # bits of the widest of so many ids from each position on
    for count in (2, 4, 8, 16, 32):
        half = widest[count // 2]
        widest[count] = np.maximum(half, np.append(half[count // 2:], np.full(min(n, count // 2), 255, np.uint8)))
    step, selector = np.ones(n, np.uint8), np.full(n, ESCAPE, np.uint8)
    for k in range(len(PACKINGS) - 1, -1, -1):
        count, bits = PACKINGS[k]
        if count > n:
            continue
        part = widest[1 << count.bit_length() - 1]
        ahead = count - (1 << count.bit_length() - 1)
        fits = np.zeros(n, bool)
        fits[:n - ahead] = np.maximum(part[:n - ahead], part[ahead:]) <= bits
        fits &= room >= count
        step[fits], selector[fits] = count, k
    steps, starts, i = step.tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts, dtype=np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k, (count, bits) in enumerate(PACKINGS):
        rows = np.flatnonzero(chosen == k)
        if len(rows):
            first, packed = starts[rows], ids[starts[rows]]
            for slot in range(1, count):
                packed |= ids[first + slot] << np.uint64(slot * bits)
            words[rows] |= packed
    return words, starts


def unpack(words: np.ndarray, escapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in ``words``, all words of a selector at a time, and how many each word holds.

    Escapes are taken in order.
    """
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in PACKINGS] + [0] * (ESCAPE - len(PACKINGS)) + [1])[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), dtype=np.uint64)
    for k, (count, bits) in enumerate(PACKINGS):
        rows = np.flatnonzero(chosen == k)
        if len(rows):
            first, packed = starts[rows], words[rows]
            for slot in range(count):
                ids[first + slot] = packed >> np.uint64(slot * bits) & np.uint64((1 << bits) - 1)
    ids[starts[chosen == ESCAPE]] = escapes
    return ids, counts


def encode_documents(documents: list[np.ndarray]) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Words, word offsets of the blocks, and escapes of each document, as little-endian bytes.

    An escape's word holds its position in the document's list of escapes.
    """
    sizes = [len(d) for d in documents]
    firsts = np.cumsum([0, *sizes])
    blocks = [np.arange(first, first + n, BLOCK) for first, n in zip(firsts, sizes)]
    ends = np.unique(np.concatenate([*blocks, firsts]))[1:]
    ids = np.concatenate(documents)
    words, starts = pack(ids, ends)
    cuts = np.searchsorted(starts, firsts)
    for k, at in enumerate(blocks):
        own, begins = words[cuts[k]:cuts[k + 1]], starts[cuts[k]:cuts[k + 1]]
        escaped = np.flatnonzero(own >= np.uint64(ESCAPE << 60))
        own[escaped] |= np.arange(len(escaped), dtype=np.uint64)
        yield (own.astype("<u8").tobytes(), np.searchsorted(begins, at).astype("<u4").tobytes(),
               ids[begins[escaped]].astype("<u8").tobytes())


def decode_documents(words: list[bytes], escapes: list[bytes]) -> list[np.ndarray]:
    """The ids of each document."""
    ids, counts = unpack(np.frombuffer(b"".join(words), "<u8"), np.frombuffer(b"".join(escapes), "<u8"))
    cuts = np.append(0, np.cumsum(counts))[np.cumsum([0, *(len(w) // 8 for w in words)])]
    return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def decode_block(block: int, words: bytes, offsets: bytes, escapes: bytes) -> np.ndarray:
    """The ids of one block, without decoding those before it."""
    cuts = np.append(np.frombuffer(offsets, "<u4"), len(words) // 8)
    own = np.frombuffer(words, "<u8")[cuts[block]:cuts[block + 1]]
    places = own[own >= np.uint64(ESCAPE << 60)] & np.uint64((1 << 60) - 1)
    return unpack(own, np.frombuffer(escapes, "<u8")[places.astype(np.int64)])[0]


class ChunkEncoder:
    """Encodes texts through the ids of their chunks between blanks and line breaks.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its chunks in order, and frequent chunks are encoded once. A
    new chunk of plain characters is put together from its words and marks,
    most of which are known from other chunks.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks keep all cores busy
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(1 + max(tokens.values()), bool)
        self.ends_part[[token for text, token in tokens.items() if text.endswith(PART_END)]] = True
        self.known: dict[str, bytes] = {}
        self.parts = {"\n": b""}

    def _learn(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if PLAIN.fullmatch(c) and "<|" not in c]
        found = PART.findall("\n".join([*plain, ""]).lower())
        self._learn_parts(list(set(found).difference(self.parts)))
        ids = list(map(self.parts.__getitem__, found))
        # Line breaks alone have no ids. They end a chunk.
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        cuts = [0, *np.cumsum(sizes)[sizes == 0].tolist()]
        joined = b"".join(ids)
        self.known.update(zip(plain, [joined[a:b] for a, b in zip(cuts, cuts[1:])]))
        if len(plain) < len(chunks):
            self._learn_whole(list(set(chunks).difference(plain)))

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode parts in groups, as one text each; the last token of a part says that it ends there."""
        groups = [parts[k:k + 500] for k in range(0, len(parts), 500)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = [0, *(np.flatnonzero(self.ends_part[ids]) + 1).tolist()]
            ids = ids.tobytes()
            self.parts.update((p, ids[4 * a:4 * b]) for p, a, b in zip(group, cuts[:-1], cuts[1:], strict=True))

    def _learn_whole(self, chunks: list[str]) -> None:
        """Encode chunks in groups, as one text each; the offsets tell which chunk an id belongs to."""
        groups = [chunks[k:k + 500] for k in range(0, len(chunks), 500)]
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            starts = np.cumsum([0, *(len(c) + 1 for c in group)])
            cuts = np.searchsorted([a for a, _ in found.offsets], starts).tolist()
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update((c, ids[4 * a:4 * b]) for c, a, b in zip(group, cuts, cuts[1:]))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        if len(self.parts) > CACHED_CHUNKS:
            self.parts = {"\n": b""}
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        # One string cut in Python takes a fraction of the time of a conversion value by value.
        chunks = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py().split(" ")
        self._learn([c for c in chunks if c not in self.known])
        known = list(map(self.known.__getitem__, chunks))
        ends = np.cumsum(np.fromiter(itertools.chain([0], map(len, known)), np.int64, len(known) + 1))
        known = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(known), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(known))])
        _, ends, ids = known.take(coded.indices).buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()] // 4
        ids = np.frombuffer(ids or b"", "<u4", cuts[-1])
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder for all tasks of a worker process."""
    return ChunkEncoder(path)


def text_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in groups of about ``GROUP_BYTES`` of text; a longer text ends its group."""
    filled = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64) // GROUP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def write_token_file(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``documents`` (doc_id, text) and write them to ``path`` in ascending doc_id order."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = chunk_encoder(tokenizer), 0
        for batch in batches:
            for part in text_groups(batch):
                rows: dict[str, list] = {k: [] for k in ("first", "n_tokens", "words", "block_offsets", "escapes")}
                found = [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(part.column("text"))]
                for ids, coded in zip(found, encode_documents(found)):
                    for key, value in zip(rows, (first, len(ids), *coded)):
                        rows[key].append(value)
                    first += len(ids)
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("shard"), part.column("doc_id"), *(pa.array(v, k) for v, k in zip(rows.values(), kinds))],
                    names=["shard", "doc_id", *rows])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(encode, FILE_COLUMNS).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The file's rows with ``start``, the number of ids in all documents before.

    Only one total per shard is added up in order.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "shard").withColumn("start", F.col("base") + F.col("first")).drop("base")


def token_digests(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the decoded ids of each document."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = decode_documents(part.column("words").to_pylist(), part.column("escapes").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("start"), pa.array([len(x) for x in found], pa.int64()),
                     pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in found], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (rows.select("doc_id", "start", "words", "escapes")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Write every document's ids to a token file and report them from what the file holds."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    documents = read_corpus(spark, data_dir, "documents")
    path = path or scratch_path(spark, "token-file")
    write_token_file(documents, path, tokenizer)
    return token_digests(read_token_file(spark, path))
