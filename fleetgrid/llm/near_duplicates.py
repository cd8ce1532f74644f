"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. Each document's distinct word shingles are hashed once. The hash range is
   dealt into bins, and the smallest hash of each bin is kept. An empty bin
   takes the value of another one, chosen by an order of its own that is the
   same for all documents (optimal densification).
2. Bins are banded. Documents that agree in a whole band share a bucket. In
   each bucket a document becomes the centre of a star and takes in all that
   resemble it; the next one left over becomes the next centre. So a bucket
   compares documents with few centres, not in pairs, and gives each document
   one edge at most.
3. Stars that touch form a cluster. One bucket may give two similar documents to
   different stars, but they share many buckets, and in one that lacks those
   centres they meet. Only inside clusters are full shingle sets compared, in
   blocks.

Documents with equal sets are treated as one until the end, so a large group of
copies costs no more than one document. Documents without words link with
nothing. A null doc_id can be linked but never names a component. The number of
bands follows from the threshold: two documents at it share no bucket with a
chance of about 2 in 10 million.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.stages import temp_name
from fleetgrid.llm.components import connected_components, local_components
from fleetgrid.llm.corpus import read_corpus
from fleetgrid.sources.tables import stored

SHINGLE = 5
PERCENT = 85
ROWS = 5
MISSED = 2.5e-7
BUCKET_PART = 4096
BLOCK = 1024
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ODD = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_count(percent: int) -> int:
    """Bands of ``ROWS`` bins that leave two sets at the threshold without a common one with a chance of ``MISSED``."""
    apart = 1 - (percent / 100) ** ROWS
    return max(1, math.ceil(math.log(MISSED) / math.log(apart))) if apart > 0 else 1


def least_alike(percent: int) -> float:
    """The share of equal bins from which sets may reach the threshold; below it by 4.8 deviations, since bins only estimate."""
    share = percent / 100
    return share - 4.8 * math.sqrt(share * (1 - share) / (band_count(percent) * ROWS))


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of all runs of five words; of the whole text if it has fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    runs = len(words) - width + 1
    total = np.full(runs, width, np.uint64)
    for k in range(width):
        total += _scatter(hashes[k:k + runs] + _ODD[k]) * _ODD[k]
    return np.unique(_scatter(total))


@lru_cache(maxsize=4)
def _stand_ins(bins: int) -> np.ndarray:
    """For each bin, all bins in the order in which they stand in for it."""
    rng = np.random.default_rng(11)
    return np.array([rng.permutation(bins) for _ in range(bins)])


def signature(found: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash of each of ``bins`` bins of a non-empty shingle set."""
    own = (found % np.uint64(bins)).astype(np.int64)
    out, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[own[::-1]] = found[::-1]  # in falling order, so the smallest stays
    full[own] = True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _stand_ins(bins)[empty]
        out[empty] = out[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return out


def _band_keys(values: np.ndarray) -> np.ndarray:
    band = np.arange(len(values) // ROWS, dtype=np.uint64)
    mixed = _scatter(values.reshape(-1, ROWS) + band[:, None])
    return _scatter((mixed * _ODD[:ROWS]).sum(axis=1, dtype=np.uint64) + band).view(np.int64)


def sketch_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): shingle count, set fingerprint, band keys and a byte per bin."""
    bins = band_count(percent) * ROWS
    kinds = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.binary()),
                       ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                if len(found):
                    values = signature(found, bins)
                    out.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), _band_keys(values),
                                (_scatter(values) & np.uint64(255)).astype(np.uint8).tobytes()))
                else:
                    out.append((0, None, None, None))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"),
                                              *(pa.array(list(c), k.type) for c, k in zip(columns, list(kinds)[2:]))], schema=kinds)

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>, sketch binary")


def stars(bucket: np.ndarray, sketches: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Star edges (row, centre) in each bucket; rows are sorted by bucket.

    All buckets advance together: each takes its first row that no centre has
    yet as the next centre, which takes in rows with at least the share ``least``
    of equal bins. A centre's edge to itself is included.
    """
    rows, waiting = np.arange(len(bucket)), np.ones(len(bucket), bool)
    a, b = [], []
    while waiting.any():
        _, first = np.unique(bucket[waiting], return_index=True)
        centres = np.flatnonzero(waiting)[first]
        at = np.searchsorted(bucket[centres], bucket[rows])
        at[at == len(centres)] = 0
        open_ = bucket[centres[at]] == bucket[rows]
        rows, at = rows[open_], at[open_]
        alike = np.zeros(len(rows), bool)
        for cut in range(0, len(rows), 50_000):
            part = slice(cut, cut + 50_000)
            alike[part] = (sketches[rows[part]] == sketches[centres[at[part]]]).mean(axis=1) >= least
        a.append(rows[alike])
        b.append(centres[at[alike]])
        waiting[rows[alike]] = False
    return np.concatenate([*a, rows[:0]]), np.concatenate([*b, rows[:0]])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of at least ``least`` rows that never cut a group of equal ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.num_rows for x in held) >= least:
            table = pa.Table.from_batches(held)
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def star_edges(members: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Edges a, b that join what touching stars join in each bucket of ``members`` (bucket, node, sketch).

    Stars of one bucket that share a member count as one: each node of it gets
    a single edge, to the smallest. Each centre also keeps an edge to itself.
    """
    bins, least = band_count(percent) * ROWS, least_alike(percent)
    kinds = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("bucket", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "bucket", 10_000):
            bucket, node = table.column("bucket").to_numpy(), table.column("node").combine_chunks()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, bins)
            a, b = stars(bucket, sketches, least)
            centres, smallest = a[a == b], local_components(len(bucket), a, b)
            joined = np.flatnonzero(smallest != np.arange(len(bucket)))
            a, b = np.concatenate([centres, joined]), np.concatenate([centres, smallest[joined]])
            yield from pa.table([node.take(pa.array(a)), node.take(pa.array(b)), pa.array(bucket[a])], schema=kinds).to_batches()

    # Fingerprints order every bucket alike, so documents that share many buckets mostly get the same edge in each.
    return (members.select("bucket", "node", "sketch").repartition("bucket")
            .sortWithinPartitions("bucket", "node").mapInArrow(run, "a binary, b binary, bucket long"))


def candidate_edges(spark: SparkSession, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Star edges between the distinct shingle ``sets`` (node, bands, sketch) that share a bucket.

    A crowded bucket is dealt into parts, and the centres of its parts meet in
    the whole bucket.
    """
    keys = sets.select("node", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = keys.join(shared, "bucket").join(sets.select("node", "sketch"), "node")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BUCKET_PART))
    members = stored(spark, members.withColumn("whole", F.col("bucket")).withColumn(
        "bucket", F.when(F.col("n") > BUCKET_PART, F.xxhash64("bucket", part)).otherwise(F.col("bucket"))), "bucket-members")
    edges = stored(spark, star_edges(members, percent).distinct(), "star-edges")
    centres = members.filter(F.col("n") > BUCKET_PART).join(
        edges.filter("a = b").select(F.col("a").alias("node"), "bucket"), ["node", "bucket"], "left_semi")
    between = star_edges(centres.select(F.col("whole").alias("bucket"), "node", "sketch"), percent)
    return edges.union(between).filter("a <> b").select("a", "b").distinct()


def similar_sets(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.bincount(column, minlength=len(values)) > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(sets), len(sets)))
    for cut in range(0, int(common.sum()), 2048):
        a, b = np.searchsorted(column, (cut, cut + 2048))
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[a:b], column[a:b] - cut] = 1
        both += held @ held.T
    alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
    return np.nonzero(np.triu(alike, 1))


def confirmed_links(texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Compare full sets inside each group of ``texts`` (task, node, text); a spanning set of links as a, b."""
    kinds = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "task", 1):
            task = table.column("task").to_numpy()
            cuts = np.flatnonzero(np.diff(task, prepend=task[0] - 1))
            for a, b in zip(cuts, [*cuts[1:], len(task)]):
                group = table.slice(a, b - a)
                node = group.column("node").to_pylist()
                rows = list({n: k for k, n in enumerate(node)}.values())
                pairs = similar_sets([shingles(group.column("text")[k].as_py()) for k in rows], percent)
                label = local_components(len(rows), *pairs)
                joined = np.flatnonzero(label != np.arange(len(rows)))
                yield pa.RecordBatch.from_arrays([pa.array([node[rows[k]] for k in joined], pa.binary()),
                                                  pa.array([node[rows[label[k]]] for k in joined], pa.binary())], schema=kinds)

    return texts.select("task", "node", "text").repartition("task").sortWithinPartitions("task").mapInArrow(run, "a binary, b binary")


def _comparisons(clusters: DataFrame) -> DataFrame:
    """Deal the nodes of each cluster (node, root) into blocks, and each block into a task with every other."""
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (clusters.join(sizes, "root").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("node", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task")))


def link_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id of every row of ``documents`` (doc_id, text).

    Rows are linked when their shingle sets overlap by ``percent``;
    ``component_id`` is the smallest doc_id reachable over links.
    """
    spark = documents.sparkSession
    sketched = stored(spark, sketch_documents(documents, percent), "document-sketches")
    sets = sketched.filter("n_shingles > 0").dropDuplicates(["node"])
    loose = connected_components(spark, candidate_edges(spark, sets, percent))
    clusters = loose.union(loose.select("root", "root").distinct())
    where = sketched.filter("n_shingles > 0").groupBy("node").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("at"))
    wanted = (_comparisons(clusters).join(where, "node")
              .select("task", "node", F.coalesce("at.doc_id", F.lit(-1)).alias("key"), F.col("at.text_hash").alias("hash")))
    texts = documents.select(F.coalesce("doc_id", F.lit(-1)).alias("key"), F.xxhash64("text").alias("hash"), "text")
    links = stored(spark, confirmed_links(wanted.join(texts, ["key", "hash"]), percent), "document-links")
    roots = connected_components(spark, links)

    labelled = (where.select("node", F.col("at.doc_id").alias("first_id")).join(roots, "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "root").select("node", "component_id")
    return (sketched.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates, that with the smallest doc_id."""
    key, hash_ = temp_name("key"), temp_name("hash")
    kept = (link_documents(documents, percent).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.coalesce("doc_id", F.lit(-1)).alias(key), F.col("text_hash").alias(hash_)))
    keyed = documents.withColumns({key: F.coalesce("doc_id", F.lit(-1)), hash_: F.xxhash64("text")})
    return keyed.join(kept, [key, hash_], "left_semi").dropDuplicates([key, hash_]).select(documents.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document; the one with the smallest id of each is kept."""
    return (link_documents(read_corpus(spark, data_dir, "documents")).drop("text_hash")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
