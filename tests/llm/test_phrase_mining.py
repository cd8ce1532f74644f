"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from fleetgrid.llm import phrase_mining
from tests.llm.test_corpus_operators import DOCUMENT, documents


def brute_force(rows, least_count: int, covered_percent: int, longest: int = 5):
    """(lang, phrase) -> (a, l, r, n, score) of every collocation."""
    counts, sizes, found = Counter(), Counter(), {}
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[k:k + n])) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least_count}
    within = Counter()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                within[lang, words[k:k + n]] = max(within[lang, words[k:k + n]], a)
    for (lang, words), a in frequent.items():
        if 100 * within[lang, words] >= covered_percent * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        scores = [1000 * a * sizes[lang] // (left * right) for left, right in cuts]
        k = scores.index(min(scores))
        found[lang, " ".join(words)] = (a, *cuts[k], sizes[lang], scores[k])
    return found


def chatter(seed: int, count: int):
    """Rows of few words, so that phrases repeat, with all kinds of separators."""
    rng, rows = random.Random(seed), []
    words = ["New", "york", "ÉTÉ", "a", "b", "b", "the", "İ", "x-y", " ", "ß "]
    for k in range(count):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "\x0b", "\x00 "])
                       for _ in range(rng.randrange(60)))
        rows.append((k, text, rng.choice(["en", "de", None, "und"]), "s"))
    return [*rows, (None, None, "en", None), (7, "", "fr", "s"), (7, "b " * 3000, "en", "s"), (7, "b " * 3000, "en", "s")]


@pytest.mark.parametrize("covered", [100, 80])
def test_collocations_equal_brute_force(spark, covered):
    rows = chatter(covered, 80)
    found = phrase_mining.collocations(spark, documents(spark, rows), least_count=4, covered_percent=covered).collect()
    want = brute_force(rows, 4, covered)
    assert {(r["lang"], r["phrase"]): tuple(r)[2:] for r in found} == want and len(found) == len(want) > 50


def test_blocks_end_with_a_piece(monkeypatch):
    texts = [text for _, text, _, _ in chatter(1, 40)]
    (words, counts, _), = phrase_mining.word_places(texts)
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", 150)
    total, blocks = Counter(), list(phrase_mining.word_places(texts))
    for own, n, places in blocks:
        total.update(dict(zip(own.to_pylist(), n.tolist())))
        assert places[-1] == 0
    assert total == dict(zip(words.to_pylist(), counts.tolist())) and len(blocks) > 10


def test_phrases_joined_by_shuffling_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "BROADCAST_PHRASES", 0)
    rows = chatter(3, 60)
    found = phrase_mining.collocations(spark, documents(spark, rows), least_count=3).collect()
    assert {(r["lang"], r["phrase"]): tuple(r)[2:] for r in found} == brute_force(rows, 3, 100)


def test_phrases_counted_in_many_parts_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "PART_WORDS", 100)
    rows = chatter(8, 60)
    found = phrase_mining.collocations(spark, documents(spark, rows), least_count=3).collect()
    assert {(r["lang"], r["phrase"]): tuple(r)[2:] for r in found} == brute_force(rows, 3, 100)


def test_blocks_are_not_joined_with_the_counts_of_their_phrases(spark, monkeypatch):
    """Such a join has a row for each frequent phrase of each block. One for each block and part is enough."""
    tables, stored = [], phrase_mining.stored
    monkeypatch.setattr(phrase_mining, "stored", lambda spark, df, name: tables.append((df, stored(spark, df, name))) or tables[-1][1])
    monkeypatch.setattr(phrase_mining, "discard", lambda table: None)
    phrase_mining.frequent_phrases(spark, documents(spark, chatter(9, 80)), longest=3, least_count=2)
    pairs = next(table for _, table in tables if "part" in table.columns)
    blocks = pairs.filter("places IS NOT NULL").count()
    assert blocks > 3 and pairs.count() == 2 * blocks
    counted = [df for df, _ in tables if "kept" in df.columns]
    assert len(counted) == 2 and not any("Join" in df._jdf.queryExecution().executedPlan().toString() for df in counted)


def test_ranks_of_stored_documents(spark, scratch):
    rows = chatter(5, 80) * 40
    documents(spark, rows).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = phrase_mining.document_collocations(spark, scratch, top=25).collect()
    want, ranked = brute_force(rows, 100, 100), []
    for lang in ("de", "en", "und"):
        own = sorted((-v[4], -v[0], phrase.encode(), v) for (of, phrase), v in want.items() if of == lang)
        ranked += [(lang, k, phrase.decode(), *v) for k, (_, _, phrase, v) in enumerate(own[:25], 1)]
    assert sorted(map(tuple, found)) == sorted(ranked) and len(ranked) == 75


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_019
    counts = spark.createDataFrame([("en", 1, "a", big), ("en", 1, "b", big - 2), ("en", 2, "a b", big - 6)],
                                   "lang string, length int, phrase string, count long")
    sizes = spark.createDataFrame([("en", 10 ** 15 + 7)], "lang string, n long")
    row = phrase_mining.score_phrases(spark, counts, sizes).first()
    assert row["score"] == 1000 * (big - 6) * (10 ** 15 + 7) // (big * (big - 2))


def test_no_documents_give_no_phrases(spark):
    assert phrase_mining.collocations(spark, spark.createDataFrame([], DOCUMENT)).isEmpty()


def test_places_take_less_than_a_byte_each():
    rng = random.Random(6)
    # Made-up text in which few words are frequent, as in any language.
    text = " ".join(f"w{int(rng.paretovariate(0.9))}" for _ in range(200_000))
    (_, _, places), = phrase_mining.word_places([text])
    packed = phrase_mining.pack_places(places)
    assert (phrase_mining.unpack_places(packed) == places).all() and len(packed) < len(places)
