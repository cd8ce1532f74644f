"""Benchmark passages against a search of every window at every place, and texts that repeat themselves."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from fleetgrid.llm import decontaminate
from tests.llm.test_corpus_operators import prose


def holds_window(item: str, text: str) -> bool:
    """Aligns each window of the item with the whole text."""
    codes, _ = decontaminate.letters(text)
    row, spans = decontaminate.windows(item)
    for a, b in spans:
        allowed = int(min((b - a) * decontaminate.EDIT_SHARE, (b - a - 16) // 8))
        if decontaminate.align(row[a:b], codes, a - b, len(codes) + 2 * (b - a))[0] <= allowed:
            return True
    return False


def test_search_equals_alignment_everywhere():
    rng, found = random.Random(8), 0
    for case in range(60):
        item = prose(case, rng.randrange(8, 30))
        cut = rng.randrange(len(item) // 2)
        part = list(item[cut:cut + rng.randrange(40, 200)])
        for _ in range(rng.randrange(14)):
            k = rng.randrange(len(part))
            part[k] = rng.choice(["", "x", "yz", part[k]])
        text = f"{prose(case + 100, 15)} {''.join(part)} {prose(case + 200, 15)}"
        index = decontaminate.PassageIndex([(1, item)])
        want = holds_window(item, text)
        assert bool(index.search(text)) == index.holds(text) == want, case
        found += want
    assert 10 < found < 55


def test_each_copy_is_reported():
    item, other = prose(1, 30), prose(2, 25)
    index = decontaminate.PassageIndex([(1, item), (2, other)])
    text = f"{prose(3, 40)} {item} {other} {item} {item} {prose(4, 40)}"
    rows = index.search(text)
    assert [r[0] for r in rows] == [1, 1, 1, 2]
    starts = [text.index(item), text.index(item, text.index(item) + 1), text.rindex(item)]
    assert all(a <= start < end <= a + len(item) for a, (_, start, end, _) in zip(starts, rows))


def test_short_items_need_all_their_words():
    index = decontaminate.PassageIndex([(1, "Capital of Peru?"), (2, "12 + 30"), (3, "capital of peru")], shortest=0)
    text = "The capital\tof PERU! capital of peru; 12 + 30, capital of Perugia, 112 + 30"
    assert [(i, text[a:b]) for i, a, b, _ in index.search(text)] == [
        (1, "capital\tof PERU"), (1, "capital of peru"), (2, "12 + 30"), (3, "capital\tof PERU"), (3, "capital of peru")]
    assert decontaminate.PassageIndex([(2, "12 + 30")]).search(text) == [] and not index.holds("peru") and index.search(None) == []


def test_repetitive_texts_take_little_memory():
    index = decontaminate.PassageIndex([(1, f"a list of {'0' * 2000} and more"), (2, "ab" * 400), (3, prose(5, 40))])
    for text, items in (("0" * 500_000, {1}), ("ab" * 100_000, {2}), ("abc" * 100_000, set())):
        tracemalloc.start()
        assert {r[0] for r in index.search(text)} == items
        assert tracemalloc.get_traced_memory()[1] < 500_000_000
        tracemalloc.stop()
        assert index.holds(text) == bool(items)


def test_items_without_letters_are_skipped():
    index = decontaminate.PassageIndex([(1, ""), (2, "?!"), (3, " ")], shortest=0)
    assert index.search("?! and more") == [] and isinstance(index.codes, np.ndarray)
