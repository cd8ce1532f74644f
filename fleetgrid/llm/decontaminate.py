"""Finding benchmark passages in documents, also edited ones.

Texts are compared by their letters and digits in lower case. An item has a
window for each run of 13 words, and windows of 120 letters that start no
further apart than the edits they allow; so an excerpt is found wherever it
begins. Two strings within ``k`` edits share at
least ``m + 1 - q * (k + 1)`` q-grams, where m is the shorter length, and these
lie on neighbouring diagonals (text position less window position). So shared
q-grams are gathered in overlapping bands of diagonals, windows that reach the
count in a band are kept, and a banded alignment confirms that the edits stay
within the budget.

An item is found when any of its windows is: 13 words are too many to recur by
chance. Each copy in a document is reported once, by its best window. Items of
under 30 letters are found where all their words follow each other unchanged,
unless they are too short to tell from ordinary text (``SHORTEST``; 0 searches
for all). Null and empty texts hold nothing. Long texts are searched whole, a
stretch at a time. Stretches are shorter where a text repeats itself, so memory
stays bounded; a run of one repeated character may then count as several copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.corpus import read_corpus
from fleetgrid.sources.tables import stored

Q = 8
WINDOW = 120
RUN_WORDS = 13
EDIT_SHARE = 0.1
BAND = int(WINDOW * EDIT_SHARE) + 1  # neighbouring diagonals that a window within its edits can use
LEAST_LETTERS = 30
INDEX_LETTERS = 4_000_000
STRETCH = 500_000
HITS_AT_ONCE = 1_000_000  # shared q-grams listed at a time
SHORTEST = 8  # letters of the shortest item searched for
TRIED = 256  # windows aligned at a time
_ANY, _NONE = 0xFFFFFFFE, 0xFFFFFFFF  # no characters: one fits all texts, one fits no window
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEPS = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]
_FILTER_BITS = 22


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each character of the basic plane: whether it counts, and its lower case."""
    chars = [chr(c) for c in range(0x10000)]
    return np.array([c.isalnum() for c in chars]), np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in chars], np.uint32)


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of ``text`` as lower-case code points, and their positions."""
    counts, lower = _letters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    basic = codes < 0x10000
    if basic.all():
        at = np.flatnonzero(counts[codes])
        return lower[codes[at]], at
    at = np.flatnonzero(~basic | counts[np.where(basic, codes, 0)])
    codes = codes[at]
    return np.where(codes < 0x10000, lower[np.where(codes < 0x10000, codes, 0)], codes), at


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A hash of the eight characters from each position on."""
    found, span = codes.astype(np.uint64) * _MIX, 1
    for step in _STEPS:
        if len(found) <= span:
            return found[:0]
        found = (found[:-span] * step + found[span:]) ^ (found[span:] >> np.uint64(31))
        span *= 2
    return found


def windows(text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The letters of a benchmark item and the start and end of each of its windows."""
    codes, at = letters(text)
    size = len(codes)
    if size < LEAST_LETTERS:
        return codes, []
    last = max(0, size - WINDOW)
    found = {(k, min(size, k + WINDOW)) for k in [*range(0, last, BAND - 1), last]}
    gaps = np.cumsum([c.isspace() for c in text])[at]
    starts = np.flatnonzero(np.diff(gaps, prepend=-1))
    ends = np.append(starts[1:], size)[RUN_WORDS - 1:]
    found.update((a, b) for a, b in zip(starts.tolist(), ends.tolist()) if LEAST_LETTERS <= b - a < WINDOW)
    return codes, sorted(found)


def words_of(text: str) -> tuple[str, np.ndarray]:
    """The letters of each word of ``text`` with blanks between and around, and the position of each character."""
    codes, at = letters(text)
    spaces = np.cumsum([c.isspace() for c in text])[at] if len(at) else at
    first = np.flatnonzero(np.diff(spaces, prepend=-1))
    places = np.append(np.insert(at, first, at[first]), len(text))
    return np.append(np.insert(codes, first, 32), 32).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass"), places


class PassageIndex:
    """The letters of some benchmark items in one row, with their windows and q-grams."""

    def __init__(self, items: list[tuple[int, str]], shortest: int = SHORTEST):
        rows, grams, places, spans, self.items, size = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], [], 0
        self.short: dict[str, list[int]] = {}
        self.short_ends = None
        for item_id, text in items:
            codes, own = windows(text)
            if own:
                # Windows of equal text count once, so an item that repeats itself has few.
                own = np.array(sorted({codes[a:b].tobytes(): (a, b) for a, b in own}.values()))
                edges = np.zeros(len(codes) + 1, np.int64)
                np.add.at(edges, own[:, 0], 1)
                np.add.at(edges, own[:, 1] + 1 - Q, -1)
                inside = np.flatnonzero(np.cumsum(edges) > 0)
                rows.append(codes)
                grams.append(qgrams(codes)[inside])
                places.append(inside + size)
                spans.append(own + size)
                self.items += [item_id] * len(own)
                size += len(codes)
            elif len(codes) >= max(shortest, 1):
                self.short.setdefault(words_of(text)[0], []).append(item_id)
        self.codes = np.concatenate(rows)
        self.item_at = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
        self.start, self.end = np.concatenate([*spans, np.zeros((0, 2), np.int64)]).astype(np.int64).T.copy()
        sizes = self.end - self.start
        self.edits = np.minimum(sizes * EDIT_SHARE, (sizes - 2 * Q) // Q).astype(np.int64)
        self.needed = sizes + 1 - Q * (self.edits + 1)
        found = np.concatenate(grams)
        order = np.argsort(found, kind="stable")
        self.grams, first = np.unique(found[order], return_index=True)
        self.first = np.append(first, len(found))
        self.place_of = np.concatenate(places)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slots(self.grams)] = True

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams * _MIX >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def _hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the q-grams that ``codes`` share with the items, their row in the index, and how often items have them."""
        grams = qgrams(codes)
        at = np.flatnonzero(self.filter[self._slots(grams)])
        row = np.searchsorted(self.grams, grams[at])
        row[row == len(self.grams)] = 0
        real = self.grams[row] == grams[at]
        at, row = at[real], row[real]
        return at, row, self.first[row + 1] - self.first[row]

    def _candidates(self, at: np.ndarray, row: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that share enough q-grams with a text in a band, and the band's lowest diagonal; most shared first."""
        each = np.repeat(self.first[row] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        place = self.place_of[each]
        diagonal = np.repeat(at, counts) - place
        size = len(self.codes)
        band = (diagonal + size) // BAND + 1  # not negative, nor is the one below
        hits = np.sort(np.concatenate([band * size + place, (band - 1) * size + place]))
        # A hit can only open a window if enough others follow within a window's length.
        others = int(self.needed.min()) - 1
        opens = np.flatnonzero(hits[others:] - hits[:-others] <= WINDOW - Q)
        band, place = hits[opens] // size, hits[opens] % size
        # Each window belongs to the first hit in it.
        before = np.where(opens > 0, hits[opens - 1] - band * size, -1)
        low = np.searchsorted(self.start, np.maximum(before, place - WINDOW), side="right")
        counts = np.maximum(np.searchsorted(self.start, place, side="right") - low, 0)
        window = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        first, band = np.repeat(opens, counts), np.repeat(band, counts)
        shared = np.searchsorted(hits, band * size + self.end[window] - Q, side="right") - first
        kept = np.flatnonzero(shared >= self.needed[window])
        kept = kept[np.lexsort((window[kept], -shared[kept]))]
        return window[kept], (band[kept] - 1) * BAND - size

    def _aligned(self, window: np.ndarray, low: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each window with its fewest edits in the band from diagonal ``low`` on, and where it ends in ``codes``."""
        start, end = self.start[window, None], self.end[window, None]
        place = start + np.arange((end - start).max(initial=0))
        texts = np.where(place < end, self.codes[np.minimum(place, len(self.codes) - 1)], np.uint32(_ANY))
        edits, last = align(texts, codes, low + start[:, 0] - BAND, 4 * BAND)
        return zip(window.tolist(), edits.tolist(), last.tolist())

    def _stretches(self, size: int, at: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, slice]]:
        """Start and end of overlapping stretches of a text of ``size`` letters, and the hits in each."""
        total, begin = np.append(0, np.cumsum(counts)), 0
        while begin < max(1, size - 2 * WINDOW):
            first = np.searchsorted(at, begin)
            full = np.searchsorted(total, total[first] + HITS_AT_ONCE)
            room = at[full] - begin - 2 * WINDOW if full < len(at) else STRETCH
            step = int(min(STRETCH, max(room, WINDOW)))
            end = begin + step + 2 * WINDOW
            yield begin, end, slice(first, np.searchsorted(at, end - Q + 1))
            begin += step

    def _copies(self, window: np.ndarray, low: np.ndarray) -> np.ndarray:
        """A number for each candidate's copy: windows of one item on diagonals that follow each other."""
        order = np.lexsort((low, self.item_at[window]))
        new = (np.diff(self.item_at[window][order], prepend=-1) != 0) | (np.diff(low[order], prepend=0) > 2 * BAND)
        copy = np.empty(len(window), np.int64)
        copy[order] = np.cumsum(new)
        return copy

    def _found(self, text: str | None) -> Iterator[tuple[int, int, int, int, int]]:
        """item_id, diagonal, start, end and edits of each copy; one that lies in two stretches may come twice."""
        if not text or not self.items:
            return
        codes, at = letters(text)
        hits = self._hits(codes)
        for begin, end, own in self._stretches(len(codes), hits[0], hits[2]):
            part = codes[begin:end]
            window, low = self._candidates(hits[0][own] - begin, hits[1][own], hits[2][own])
            copy, settled = self._copies(window, low), set()
            # The best window of each copy first; it mostly settles the copy.
            _, best = np.unique(copy, return_index=True)
            for turn in (best, np.setdiff1d(np.arange(len(window)), best)):
                turn = turn[~np.isin(copy[turn], list(settled))]
                for cut in range(0, len(turn), TRIED):
                    tried = turn[cut:cut + TRIED]
                    for k, (w, edits, last) in zip(tried.tolist(), self._aligned(window[tried], low[tried], part)):
                        if edits <= self.edits[w] and copy[k] not in settled:
                            settled.add(copy[k])
                            first = max(0, begin + last - int(self.end[w] - self.start[w]))
                            yield self.items[w], begin + int(low[k]), int(at[first]), int(at[begin + last - 1]) + 1, edits

    def _found_short(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """item_id, start, end and no edits of each copy of a short item."""
        if not text or not self.short:
            return
        if self.short_ends is None:  # built where it is used, as it need not travel
            self.short_ends = ahocorasick.Automaton()
            for words in self.short:
                self.short_ends.add_word(words, words)
            self.short_ends.make_automaton()
        joined, places = words_of(text)
        for last, words in self.short_ends.iter(joined):
            start = int(places[last - len(words) + 2])
            for item_id in self.short[words]:
                yield item_id, start, int(places[last - 1]) + 1, 0

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """item_id, start, end and edits of each copy of an item in ``text``.

        The place is that of a confirmed window, those with most shared q-grams
        first. The end is exact; the start may be off by as many characters as
        there are edits.
        """
        kept, before = list(self._found_short(text)), (None, 0)
        for item_id, diagonal, *place in sorted(self._found(text)):
            if item_id != before[0] or diagonal - before[1] > 2 * BAND:
                kept.append((item_id, *place))
            before = (item_id, diagonal)
        return sorted(kept)

    def holds(self, text: str | None) -> bool:
        """Whether ``text`` holds any item."""
        return any(True for found in (self._found_short, self._found) for _ in found(text))


def align(window: np.ndarray, codes: np.ndarray, low: int | np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits that turn ``window`` into a stretch of ``codes``, and where the stretch ends.

    Only the ``width`` diagonals from ``low`` on are looked at. Several windows
    can be rows of ``window``, each with its own ``low``; ``_ANY`` fills up short ones.
    """
    window, low = window.T, np.asarray(low)
    size, far = len(window), len(window) + width
    column = (-1,) + (1,) * low.ndim
    at = low + np.arange(size + width).reshape(column)
    stretch = np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], np.uint32(_NONE))
    slope = np.arange(width, dtype=np.int32).reshape(column)
    cost = np.full((width + 1, *low.shape), far, np.int32)  # the last one stands for all diagonals above
    cost[:-1][(slope + low >= 0) & (slope + low <= len(codes))] = 0
    for i in range(size):
        differs = (stretch[i:i + width] != window[i]) & (window[i] != _ANY)
        step = np.minimum(cost[:-1] + differs, cost[1:] + 1)
        cost[:-1] = np.minimum.accumulate(step - slope, axis=0) + slope  # characters that only the text has
    ends = slope + low + (window != _ANY).sum(axis=0)
    cost = np.where((ends > 0) & (ends <= len(codes)), cost[:-1], far)
    best = cost.argmin(axis=0)
    return cost.min(axis=0), np.take_along_axis(ends, best[None], axis=0)[0]


def passage_indexes(spark: SparkSession, benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast indexes that cover ``benchmark`` (item_id, text), each of a bounded number of letters.

    Items arrive a partition at a time, so a benchmark of any size is never
    held whole.
    """
    items, size = [], 0
    for item in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        items.append((item["item_id"], item["text"]))
        size += len(item["text"])
        if size >= INDEX_LETTERS:
            yield spark.sparkContext.broadcast(PassageIndex(items))
            items, size = [], 0
    if items:
        yield spark.sparkContext.broadcast(PassageIndex(items))


MATCH = "doc_id long, item_id long, start long, end long, edits int"


def _matches(documents: DataFrame, index: Broadcast) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                           ("edits", pa.int32())])
        for batch in batches:
            rows = [(doc.as_py(), *found) for doc, text in zip(batch.column("doc_id"), batch.column("text"))
                    for found in index.value.search(text.as_py())]
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r)) for r in rows], kinds)

    return documents.select("doc_id", "text").mapInArrow(search, MATCH)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items in each row of ``documents`` (doc_id, text), with place and edits."""
    spark = documents.sparkSession
    found = spark.createDataFrame([], MATCH)
    for index in passage_indexes(spark, benchmark):
        found = found.union(_matches(documents, index))
    return found


def holds_passage(text: Column, index: Broadcast) -> Column:
    """Whether a text holds an item of ``index``."""
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.holds(t) for t in texts], dtype=bool)

    return holds(text)


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark item."""
    spark = documents.sparkSession
    for nth, index in enumerate(passage_indexes(spark, benchmark)):
        if nth:  # one index at a time in a task's memory
            documents = stored(spark, documents, "decontaminated")
        documents = documents.filter(~holds_passage(F.col("text"), index))
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that holds a benchmark item, with the item, place and edits."""
    return find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
