"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

Occurrences are kept as relations, one per phrase length, sorted by piece and
position: a row says which phrase begins where. Joining the relation of one
length with itself at neighbouring positions of a piece gives the next longer
phrases. They are counted, and only those that are frequent are joined again.
A relation is stored in blocks of about two million positions. Each block numbers
its own phrases, so a position takes four bytes, and the cluster only counts
each distinct phrase of a block, however often it occurs. Frequent phrases have
ids, and a longer phrase is counted by the ids of the two that overlap in it.

Blocks deal their longer phrases into parts by these ids, packed in one row per
part. All that blocks hold of a phrase meets in its part. It is counted there
and gets its id in the same step, so that counts need not be joined with the
blocks again. The number of parts grows with the text, their size does not.

Texts are lower-cased from A to Z, cut into pieces at punctuation and line
breaks and into words at blanks and tabs. Languages are kept apart; a null
language counts as ``und``, a null text as empty. A table without words gives
no phrases.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm.corpus import read_corpus
from fleetgrid.session import prepare
from fleetgrid.sources.tables import discard, stored

UNKNOWN = "und"
LONGEST = 5
LEAST_COUNT = 100
COVERED_PERCENT = 100
TOP = 2000
# Bytes of text in a block, and those that a task holds until a language has enough for one.
BLOCK_BYTES = 12_000_000
HELD_BYTES = 32_000_000
ROWS_AT_ONCE = 10_000
# Longer phrases are counted in parts, one for so many words of text. A part holds fewer phrases than that.
PART_WORDS = 2_000_000
# The texts of up to so many frequent phrases are sent to every executor. More are joined by shuffling.
BROADCAST_PHRASES = 500_000

# A block of words has one row for each of them, numbered from 1 on, with the number ``n`` of its occurrences. Row 0 holds the
# ``places``: for every position the number of the phrase that begins there, or 0 if there is none or a piece ends.
BLOCKS = "block long, lang string, number int, word string, n long, places binary"
BLOCK_FIELDS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("number", pa.int32()), ("word", pa.string()),
                          ("n", pa.int64()), ("places", pa.binary())])
# A block of longer phrases has one row with its places, and one for each part with the phrases that belong there, numbered from
# ``first`` on: packed, the ids of the two phrases that overlap in each, and its occurrences.
LONGER_BLOCKS = "block long, lang string, places binary, part int, first int, left binary, right binary, n binary"
LONGER_FIELDS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("places", pa.binary()), ("part", pa.int32()),
                           ("first", pa.int32()), ("left", pa.binary()), ("right", pa.binary()), ("n", pa.binary())])
# A part gives one row for each frequent phrase, and one for each block with the numbers and ids of those that the block holds.
COUNTED = "left long, right long, count long, id long, block long, kept array<struct<number:int,id:long>>"
KEPT = pa.list_(pa.struct([("number", pa.int32()), ("id", pa.int64())]))
COUNTED_FIELDS = pa.schema([*((name, pa.int64()) for name in ("left", "right", "count", "id", "block")), ("kept", KEPT)])

# Bytes that end a piece become a line break, and a tab a blank.
PREPARED = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def pack_places(places: np.ndarray, width: int = 4) -> bytes:
    """The number of bytes, then compressed the lowest byte of each place, the next of each, and so on.

    High bytes are mostly 0, and frequent phrases repeat the same low ones.
    Ids and counts are packed in the same way, with a ``width`` of 8 bytes.
    """
    planes = places.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack_places(packed: bytes, width: int = 4) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(width, -1).T.copy().view(f"<i{width}").ravel()


def _block(block: int, lang: str, places: np.ndarray, words: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    pa.default_memory_pool().release_unused()  # else a worker keeps what its largest block took
    yield pa.RecordBatch.from_pylist([{"block": block, "lang": lang, "number": 0, "places": pack_places(places)}], schema=BLOCK_FIELDS)
    for at in range(0, len(words), ROWS_AT_ONCE):
        n = min(ROWS_AT_ONCE, len(words) - at)
        yield pa.RecordBatch.from_arrays([
            pa.repeat(block, n), pa.repeat(lang, n), pa.array(range(at + 1, at + n + 1), pa.int32()), words.slice(at, n),
            pa.array(counts[at:at + n], pa.int64()), pa.nulls(n, pa.binary())], schema=BLOCK_FIELDS)


def word_places(texts: Iterable[str | None]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Words of ``texts``, their counts and places, cut at the end of a piece after ``BLOCK_BYTES``."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode().translate(PREPARED).replace(b"\n", b" \n ") + b" \n ")
        size += len(held[-1])
        while size >= BLOCK_BYTES:
            whole = b"".join(held)
            cut = 2 + whole.index(b"\n", BLOCK_BYTES - 2)
            yield _numbered(whole[:cut])
            held, size = [whole[cut:]], size - cut
    if size:
        yield _numbered(b"".join(held))


def _numbered(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = pc.split_pattern(pa.array([text], pa.binary()), b" ").flatten()
    coded = words.filter(pc.not_equal(words, b"")).dictionary_encode()
    places, found = coded.indices.to_numpy() + 1, coded.dictionary
    ends = pc.index(found, b"\n").as_py() + 1
    places = np.where(places == ends, 0, places - (places > ends))
    kept = found.filter(pc.not_equal(found, b"\n")).cast(pa.string())
    return kept, np.bincount(places, minlength=len(kept) + 1)[1:], places


def join_neighbours(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that are one word longer: each place whose phrase goes on at the next place of its piece.

    Returns the numbers of the two phrases that overlap in each, its count, and the places.
    """
    here = np.flatnonzero((places[:-1] > 0) & (places[1:] > 0))
    size = int(places.max(initial=0)) + 1
    pairs, numbers, counts = np.unique(places[here].astype(np.int64) * size + places[here + 1], return_inverse=True, return_counts=True)
    joined = np.zeros(len(places), np.int32)
    joined[here] = numbers + 1
    return pairs // size, pairs % size, counts, joined


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, texts, sizes = TaskContext.get().partitionId() << 32, {}, Counter()
    for batch in itertools.chain(batches, [None]):
        for lang in batch.column("lang").unique().to_pylist() if batch else []:
            own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            texts.setdefault(lang, []).append(own)
            sizes[lang] += own.nbytes
        # Texts wait for others of their language, so that blocks are few and full.
        while sizes and (batch is None or sizes.total() > HELD_BYTES):
            lang = sizes.most_common(1)[0][0]
            del sizes[lang]
            for words, counts, places in word_places(text.as_py() for own in texts.pop(lang) for text in own):
                yield from _block(block, lang, places, words, counts)
                block += 1


def _longer_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            # Phrases that are not frequent lose their places, and the others are numbered anew.
            places = unpack_places(row["places"])
            numbers = np.zeros(places.max() + 1, np.int32)
            numbers[row["frequent"]] = np.arange(1, len(row["frequent"]) + 1)
            left, right, counts, places = join_neighbours(numbers[places])
            if len(counts):
                ids = np.array([0, *row["ids"]], np.int64)
                rows = deal_phrases(ids[left], ids[right], counts, places, parts)
                pa.default_memory_pool().release_unused()
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "lang": row["lang"]} | r for r in rows], schema=LONGER_FIELDS)


def deal_phrases(left: np.ndarray, right: np.ndarray, counts: np.ndarray, places: np.ndarray, parts: int) -> Iterator[dict]:
    """The rows of a block: its places, and its phrases by part. Those of one part get successive numbers."""
    part = (left * 1_000_003 + right) % parts
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    numbers = np.zeros(len(order) + 1, np.int32)
    numbers[order + 1] = np.arange(1, len(order) + 1)
    yield {"places": pack_places(numbers[places])}
    ends = np.cumsum(np.bincount(part, minlength=parts)).tolist()
    for k, (start, end) in enumerate(itertools.pairwise([0, *ends])):
        if start < end:
            own = order[start:end]
            yield {"part": k, "first": start + 1} | {
                name: pack_places(values[own], 8) for name, values in (("left", left), ("right", right), ("n", counts))}


def _counter(least_count: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the phrases of a part over all blocks, and gives an id to those that occur ``least_count`` times."""
    def count(rows: pa.Table) -> pa.Table:
        left, right, n = (np.concatenate([unpack_places(v.as_py(), 8) for v in rows[name]]) for name in ("left", "right", "n"))
        sizes = [int.from_bytes(v.as_py()[:8], "little") // 8 for v in rows["n"]]
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        starts = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
        total = np.add.reduceat(n[order], starts)
        frequent = total >= least_count
        ids = np.where(frequent, (rows["part"][0].as_py() << 32) + np.cumsum(frequent), 0)
        found = [values[frequent] for values in (left[starts], right[starts], total, ids)]

        own = np.empty(len(order), np.int64)
        own[order] = np.repeat(ids, np.diff(starts, append=len(order)))
        kept, begins = np.flatnonzero(own), np.cumsum([0, *sizes])
        numbers = kept + np.repeat(rows["first"].to_numpy() - begins[:-1], sizes)[kept]
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, begins), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(own[kept])], fields=list(KEPT.value_type)))
        phrases = pa.table(found, names=["left", "right", "count", "id"])
        blocks = pa.table({"block": rows["block"], "kept": lists.cast(KEPT)})
        return pa.concat_tables([phrases, blocks], promote_options="default").select(COUNTED_FIELDS.names).cast(COUNTED_FIELDS)
    return count


def frequent_phrases(spark: SparkSession, documents: DataFrame, longest: int = LONGEST,
                     least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with their counts, and the number of words per language.

    Phrases (lang, length, phrase, count) occur at least ``least_count`` times.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    blocks = stored(spark, texts.mapInArrow(_word_blocks, BLOCKS), "phrase-places")
    sizes = stored(spark, blocks.filter("number > 0").groupBy("lang").agg(F.sum("n").alias("n")), "phrase-words")
    # A word has a row in nearly every block, so its rows are counted and numbered where they meet instead of being joined again.
    same = Window.partitionBy("lang", "word")
    words = blocks.filter("number > 0").select("lang", "word", "block", "number", "n", F.monotonically_increasing_id().alias("row"))
    words = words.withColumns({"count": F.sum("n").over(same), "id": F.min("row").over(same)}).filter(F.col("count") >= least_count)
    words = stored(spark, words.drop("n"), "phrase-places")
    found = words.filter("row = id").select("lang", F.lit(1).alias("length"), F.col("word").alias("phrase"), "count", "id")
    frequent = [stored(spark, found, "phrase-counts")]
    counted, kept = words, words.groupBy("block").agg(F.collect_list(F.struct("number", "id")).alias("kept"))
    parts = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // PART_WORDS
    for length in range(2, longest + 1):
        joined = blocks.filter("places IS NOT NULL").select("block", "lang", "places").join(kept, "block")
        joined = joined.select("block", "lang", "places", F.col("kept.number").alias("frequent"), F.col("kept.id").alias("ids"))
        longer = stored(spark, joined.mapInArrow(partial(_longer_blocks, parts=parts), LONGER_BLOCKS), "phrase-places")
        discard(blocks)
        discard(counted)
        blocks = longer

        dealt = blocks.filter("part IS NOT NULL").select("part", "block", "first", "left", "right", "n")
        counted = stored(spark, dealt.groupBy("part").applyInArrow(_counter(least_count), COUNTED), "phrase-places")
        kept = counted.filter("block IS NOT NULL").groupBy("block").agg(F.flatten(F.collect_list("kept")).alias("kept"))
        few = frequent[-1].count() <= BROADCAST_PHRASES
        texts = [frequent[-1].select(F.col("id").alias(side), F.col("phrase").alias(f"{side}_phrase"), *more)
                 for side, more in (("left", ["lang"]), ("right", []))]
        left, right = (F.broadcast(text) if few else text for text in texts)
        phrase = F.concat_ws(" ", "left_phrase", F.substring_index("right_phrase", " ", -1))
        found = counted.filter("id IS NOT NULL").join(left, "left").join(right, "right").select(
            "lang", F.lit(length).alias("length"), phrase.alias("phrase"), "count", "id")
        frequent.append(stored(spark, found, "phrase-counts"))
    discard(blocks)
    discard(counted)
    return reduce(DataFrame.unionByName, [f.select("lang", "length", "phrase", "count") for f in frequent]), sizes


def _words(first: Column | int, n: Column) -> Column:
    """``n`` words of the phrase from word ``first`` on."""
    return F.array_join(F.slice("words", first, n), " ")


def score_phrases(spark: SparkSession, counts: DataFrame, sizes: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Each phrase with its weakest cut, without phrases that a longer one covers.

    Cutting a phrase that occurs ``a`` times among ``n`` words in two parts that
    occur ``l`` and ``r`` times gives the score 1000 * a * n / (l * r), rounded
    down. The lowest score counts, that of the first cut if several are equal.
    A phrase is covered by a longer one that holds it and has at least
    ``covered_percent`` of its occurrences.
    """
    phrases = counts.filter("length > 1").select("lang", "length", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    lengths = F.sequence(F.lit(2), F.col("length") - 1)
    within = phrases.filter("length > 2").select("lang", "words", "length", "a", F.explode(lengths).alias("part"))
    within = within.select("lang", "words", "part", "a", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("part") + 1)).alias("at"))
    longer = within.select("lang", _words(F.col("at"), F.col("part")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("within") < covered_percent * F.col("a"), F.lit(True))))

    cuts = kept.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("head"),
                       _words(F.col("k") + 1, F.col("length") - F.col("k")).alias("tail"))
    part = lambda text, n: counts.select("lang", F.col("phrase").alias(text), F.col("count").alias(n))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(sizes, "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    # The products have up to 38 digits; div is exact, whatever their size.
    cuts = cuts.withColumns({"above": wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), "below": wide["l"] * wide["r"]})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "a", "n"))
    return cuts.groupBy("lang", "phrase").agg(weakest.alias("cut")).select("lang", "phrase", *[f"cut.{c}" for c in ("a", "l", "r", "n", "score")])


def collocations(spark: SparkSession, documents: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Every collocation of each language with its counts and score."""
    prepare(spark)
    counts, sizes = frequent_phrases(spark, documents, longest, least_count)
    return score_phrases(spark, counts, sizes, covered_percent)


def document_collocations(spark: SparkSession, data_dir: str, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language in the documents."""
    found = collocations(spark, read_corpus(spark, data_dir, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
