"""Mixing sources to target weights in blocks of fixed length.

The words of a source's documents form one stream, cut into blocks of equal
length. Each output shard draws how many blocks it takes from every source,
multinomially by what the sources still owe, so that the totals meet the
targets; inside a shard, the sources' blocks are interleaved. A source's slots run through a pseudorandom permutation of its block
numbers, again from the start once all are used; a block therefore repeats at
most as often as the target exceeds the source, rounded up. Everything depends
on the seed and the data alone.

Documents without words are in no block. Null sources form one source, ordered
last. Rows that share a doc_id are separate documents. An empty table gives an
empty mix.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.corpus import WORD, read_corpus
from fleetgrid.llm.running_total import running_total
from fleetgrid.sources.tables import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 65_536
OUTPUT_SHARDS = 64
RUN_SLOTS = 65_536  # slots that are numbered in one go
SEED = 17


def source_key(source: Column) -> Column:
    """A name that is never null, ordered by code point with null last."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("~"))


def targets(sizes: dict[str, int], weights: dict[str, float], most: float = MOST_REPEATS) -> dict[str, float]:
    """Share the sum of ``sizes`` by weight; what a source can't fill in ``most`` passes goes to the others."""
    left, open_, done = float(sum(sizes.values())), dict(weights), {}
    while open_:
        share = left / sum(open_.values())
        full = [s for s in open_ if share * open_[s] > most * sizes[s]]
        if not full:
            return done | {s: share * w for s, w in open_.items()}
        for s in full:
            done[s] = float(most * sizes[s])
            left -= done[s]
            del open_[s]
    return done


def draw_counts(owed: np.ndarray, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> np.ndarray:
    """Blocks per output shard and source; the columns add up to ``owed``."""
    rng, left, shards = np.random.default_rng(seed), owed.astype(np.int64), []
    while (total := left.sum()) > shard_blocks:
        drawn = np.minimum(rng.multinomial(shard_blocks, left / total), left)
        while short := shard_blocks - drawn.sum():  # what a nearly used-up source could not give
            room = left - drawn
            drawn += np.minimum(rng.multinomial(short, room / room.sum()), room)
        shards.append(drawn)
        left = left - drawn
    return np.array([*shards, left])


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` below its ``size`` by a permutation that ``key`` selects.

    A four-round Feistel network permutes the next larger square of a power of
    two; values that fall outside are permuted again until they are inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, key = index.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def plan_mix(sizes: dict[str, int], weights: dict[str, float], block_words: int = BLOCK_WORDS,
             seed: int = SEED) -> pd.DataFrame:
    """For each source: size, target, number of blocks, blocks owed to the mix, and permutation key."""
    goal, names = targets(sizes, weights), sorted(sizes)
    plan = pd.DataFrame({"source_key": names, "source_size": [sizes[s] for s in names], "target": [goal[s] for s in names]})
    plan["blocks"] = -(-plan["source_size"] // block_words)
    plan["owed"] = (plan["target"] * plan["blocks"] / plan["source_size"].clip(lower=1)).round().astype("int64")
    plan["permutation"] = [zlib.crc32(f"{seed}:{s}".encode()) for s in names]
    return plan


def draw_blocks(spark: SparkSession, plan: pd.DataFrame, shards: int = OUTPUT_SHARDS, seed: int = SEED) -> DataFrame:
    """The mix: the block (source_key, block) in every slot of every output shard.

    Slots count from 0 in each shard. The driver holds one row per shard and
    source, whatever the size of the corpus.
    """
    @F.pandas_udf("long")
    def permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute((index % size).to_numpy(), size.to_numpy(), key.to_numpy()))

    counts = draw_counts(plan["owed"].to_numpy(), max(1, -(-int(plan["owed"].sum()) // shards)), seed)
    starts = np.cumsum(counts, axis=0) - counts  # by source, over the shards before
    places = np.cumsum(counts, axis=1) - counts  # by shard, over the sources before
    rows = [(shard, s.source_key, int(s.blocks), int(s.permutation), int(starts[shard, k]), int(counts[shard, k]),
             int(places[shard, k]), int(counts[shard].sum()))
            for shard in range(len(counts)) for k, s in enumerate(plan.itertuples()) if counts[shard, k]]
    runs = spark.createDataFrame(rows, "out_shard int, source_key string, blocks long, permutation long, first long, "
                                       "n long, place long, shard_blocks long")
    parts = runs.withColumn("from", F.explode(F.expr(f"sequence(0L, n - 1, {RUN_SLOTS}L)"))).repartition("out_shard", "source_key", "from")
    drawn = parts.withColumn("k", F.explode(F.expr(f"sequence(from, least(from + {RUN_SLOTS}, n) - 1)")))
    return drawn.select("out_shard", permuted(F.col("place") + F.col("k"), "shard_blocks", F.col("out_shard").cast("long")).alias("slot"),
                        "source_key", permuted(F.col("first") + F.col("k"), "blocks", "permutation").alias("block"))


def place_documents(documents: DataFrame, n_rows: int) -> DataFrame:
    """Add ``first_word``, a document's position in the word stream of its source."""
    return running_total(documents, "source_key", ["doc_id", "text_hash"], F.col("size"), "first_word", n_rows)


def _sized(documents: DataFrame, *more: str) -> DataFrame:
    return documents.select(
        "doc_id", source_key(F.col("source")).alias("source_key"), F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *more)


def _planned(sized: DataFrame, weights: tuple[float, ...], block_words: int, seed: int) -> tuple[pd.DataFrame, int]:
    """The plan of the mix and the number of documents. Only a total per source reaches the driver."""
    totals = sized.groupBy("source_key").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source_key"]: r["size"] for r in totals}
    by_source = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes))}
    return plan_mix(sizes, by_source, block_words, seed), sum(r["n"] for r in totals)


def pack_blocks(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words of every block (source_key, block, words), from placed documents with their text."""
    @F.pandas_udf("array<struct<block: long, at: int, words: string>>")
    def cut(texts: pd.Series, first_words: pd.Series) -> pd.Series:
        pieces = []
        for text, first in zip(texts, first_words):
            words, block, at = re.findall(WORD, text), first // block_words, first % block_words
            ends = [0, *range(block_words - at, len(words), block_words), len(words)]
            pieces.append([{"block": block + k, "at": 0 if k else at, "words": " ".join(words[a:b])}
                           for k, (a, b) in enumerate(zip(ends, ends[1:]))])
        return pd.Series(pieces)

    pieces = placed.where("size > 0").select("source_key", F.inline(cut("text", "first_word")))
    in_order = F.sort_array(F.collect_list(F.struct("at", "words")))  # no more pieces than a block has words
    return pieces.groupBy("source_key", "block").agg(F.array_join(in_order["words"], " ").alias("words"))


def mixed_blocks(spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = SEED) -> DataFrame:
    """The mix itself: out_shard, slot, source and words of each block, the words joined by spaces."""
    plan, n_rows = _planned(_sized(documents), weights, block_words, seed)
    packed = pack_blocks(place_documents(_sized(documents, "text"), n_rows), block_words)
    source = F.when(F.col("source_key") != "~", F.expr("substring(source_key, 2)"))
    return (draw_blocks(spark, plan, shards, seed).hint("merge").join(packed, ["source_key", "block"])
            .select("out_shard", "slot", source.alias("source"), "words"))


def write_mix(mixed: DataFrame, path: str) -> None:
    """Write a folder for each output shard, its files in the order of the slots."""
    (mixed.repartitionByRange("out_shard", "slot").sortWithinPartitions("out_shard", "slot")
     .write.partitionBy("out_shard").parquet(path))


def mixed_words(spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How many words ``mixed_blocks`` takes from each document of ``documents`` (doc_id, source, text).

    Sources, in order of their names, take the ``weights`` in turn. Returns
    doc_id, text_hash, size, source_size, target and taken, one row per input row.
    """
    sized = stored(spark, _sized(documents), "document-sizes")
    plan, n_rows = _planned(sized, weights, block_words, seed)
    times = draw_blocks(spark, plan, seed=seed).groupBy("source_key", "block").agg(F.count("*").alias("times"))

    placed = place_documents(sized, n_rows)
    last = F.greatest(F.col("first_word"), F.expr("first_word + size - 1"))
    pieces = placed.withColumn("block", F.explode(F.sequence(F.expr(f"first_word div {block_words}"),
                                                             F.floor(last / block_words))))
    overlap = (F.least(F.expr("first_word + size"), F.expr(f"(block + 1) * {block_words}"))
               - F.greatest(F.col("first_word"), F.expr(f"block * {block_words}")))
    row = ["source_key", "doc_id", "text_hash", "first_word", "size"]
    # The planner can't see how many slots a run holds, and would broadcast all drawn blocks.
    taken = (pieces.join(times.hint("merge"), ["source_key", "block"], "left").groupBy(*row)
             .agg(F.sum(overlap * F.coalesce("times", F.lit(0))).cast("long").alias("taken"),
                  F.count_if(F.expr(f"block = first_word div {block_words}")).alias("rows")))
    # Documents without words share a position; each of them is a row again here.
    goals = spark.createDataFrame(plan[["source_key", "source_size", "target"]], "source_key string, source_size long, target double")
    return (taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).join(goals, "source_key")
            .select("doc_id", "text_hash", "size", "source_size", "target", "taken"))


def copies(taken: Column, size: Column, *key: Column) -> Column:
    """Whole copies of a document that stand for ``taken`` words; a hash of ``key`` settles the fraction."""
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / (1 << 30)
    return F.when(size > 0, F.floor(taken / size + chance)).otherwise(0)


def mix_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, each left out, kept or repeated as the mix takes its words."""
    times = (mixed_words(spark, documents)
             .groupBy(F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"))
             .agg(F.max(copies(F.col("taken"), F.col("size"), F.col("doc_id"), F.col("text_hash"))).alias("mix_copies"))
             .filter("mix_copies > 0"))
    names = documents.columns
    joined = documents.join(times, documents["doc_id"].eqNullSafe(times["mix_id"])
                            & (F.xxhash64(documents["text"]) == times["mix_hash"]))
    return joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select(
        *[documents[c] for c in names])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all stored documents takes from each of them."""
    return (mixed_words(spark, read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))
