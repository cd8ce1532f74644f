"""Corpus operators on small rows made up here, against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgrid.llm import (chat_format, curve_shards, decontaminate, embedding_dedup, language_id, near_duplicates,
                           secret_scan, source_mix, token_file, url_filter)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int, bucket string"
WORDS = {"en": "the and with this that from have which there people would about water house green".split(),
         "de": "der und nicht eine mit auch werden haben zwischen schon wasser haus immer straße grün".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(words))


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    full = [(i, t, lang, source, len(t or ""), 0.5, 9, "x") for i, t, lang, source in rows]
    return spark.createDataFrame(full, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Prose with a copy, a near copy, a repeated row, empty and null texts, and null columns."""
    first = prose(1, 80)
    rows = [(1, first, "en", "a"), (2, first, "de", None), (3, first + " end", "en", "a"), (3, first + " end", "en", "a"),
            (4, prose(2, 90, "de"), "de", "b"), (5, "", None, "b"), (6, None, "en", None), (7, "two words", "en", "c"),
            (8, "Two Words", "en", "c"), (None, prose(3, 60), None, "a"), (9, "12 34 !?", "de", "b"), (10, prose(4, 3000), "en", "a")]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def test_language_of_held_out_text(spark, odd, none):
    rows = [(i, prose(i, 30, lang), lang, "s") for i, lang in enumerate(["en", "de"] * 30)]
    model = language_id.learn(documents(spark, rows), language_id.vocabulary_path())
    fresh = [(i, prose(1000 + i, 12, lang), lang, "s") for i, lang in enumerate(["en", "de"] * 10)]
    found = documents(spark, fresh).select("lang", language_id.predict(spark, F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang_pred"] and 0.5 < r["p"]["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["p"] for r in odd.select("doc_id", language_id.predict(spark, F.col("text"), model).alias("p")).collect()}
    assert [tuple(by_id[k]) for k in (5, 6, 9)] == [("und", 0.0, None)] * 3
    nothing = language_id.learn(none, language_id.vocabulary_path())
    assert {r[0]["lang_pred"] for r in odd.select(language_id.predict(spark, F.col("text"), nothing)).collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    pieces = language_id.Pieces(["▁", "▁a", "a", "b", "ab", "▁ab"])
    model = language_id.fit(pieces, pd.DataFrame({"lang": ["x"], "word": ["ab"], "n": [3]}))
    chance = lambda *parts: np.prod([model.weights[pieces.ids[p], 0] for p in parts])
    ways = chance("▁", "a", "b") + chance("▁a", "b") + chance("▁", "ab") + chance("▁ab")
    assert np.isclose(np.exp(model.word_scores(["ab"])[0, 0]), ways)


def edited(text: str, every: int) -> str:
    return "".join("q" if k % every == every - 1 else c for k, c in enumerate(text))


def test_passages_with_edits_are_found(spark, none):
    item, other = prose(50, 40), prose(51, 30, "de")
    rows = [(1, f"{prose(60, 50)} {item} {prose(61, 50)}", "en", "a"), (2, edited(item.upper(), 25), "en", "a"),
            (3, prose(62, 2000), "en", "a"), (4, None, None, None), (5, "", None, None), (6, f"x {other}!", "de", "a"),
            (6, f"x {other}!", "de", "a"), (7, edited(item, 4), "en", "a")]
    items = spark.createDataFrame([(70, item), (71, other), (72, None), (73, "short"), (74, "")], "item_id long, text string")
    docs = documents(spark, rows)
    found = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(docs, items).collect())
    assert found == [(1, 70), (2, 70), (6, 71), (6, 71)]
    kept = decontaminate.without_passages(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 7]
    assert decontaminate.find_passages(docs, items.limit(0)).count() == 0
    assert decontaminate.find_passages(none, items).count() == 0


def test_excerpts_are_found_wherever_they_begin():
    words, run = prose(70, 70).split(), "".join(prose(71, 90).split())
    index = decontaminate.PassageIndex([(1, " ".join(words)), (2, run)])
    for k in range(len(words) - 12):
        assert [f[0] for f in index.search(f"{prose(72, 30, 'de')} {' '.join(words[k:k + 13])} {prose(73, 30, 'de')}")] == [1]
    for k in range(len(run) - 119):
        assert [f[0] for f in index.search(f"{prose(72, 30, 'de')} {run[k:k + 120]} {prose(73, 30, 'de')}")] == [2]


def test_band_alignment_equals_edit_distance():
    rng = np.random.default_rng(3)
    for _ in range(40):
        window, text = rng.integers(97, 100, 12).astype(np.uint32), rng.integers(97, 100, 30).astype(np.uint32)
        row = np.zeros(len(text) + 1, int)
        for i, c in enumerate(window, 1):
            after = [i]
            for j, d in enumerate(text, 1):
                after.append(min(row[j - 1] + (c != d), row[j] + 1, after[-1] + 1))
            row = np.array(after)
        assert decontaminate.align(window, text, -12, 45)[0] == row[1:].min()


def test_token_codec_restores_ids_of_any_width():
    rng = np.random.default_rng(1)
    texts = [(rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 64, n, dtype=np.uint64)) * np.uint64(2)
             for n in (1, 5, 0, 3000, 1024, 1025, 70)] + [np.zeros(200, np.uint64)]
    coded = list(token_file.encode_documents(texts))
    for ids, back in zip(texts, token_file.decode_documents([c[0] for c in coded], [c[2] for c in coded])):
        assert ids.tolist() == back.tolist()
    assert token_file.decode_block(1, *coded[3]).tolist() == texts[3][1024:2048].tolist()


def test_token_file_equals_direct_encoding(spark, odd, none, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_file.TOKENIZER)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    more = odd.union(documents(spark, [(11, "a\tb  c\n\nİstanbul's ﬁne naïve  é <|endoftext|> 12,5€", None, None)]))
    for r in sorted(more.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for name, docs, rows in (("some", more, want), ("none", none, [])):
        token_file.write_token_file(docs, f"{scratch}/{name}", path)
        got = token_file.token_digests(token_file.read_token_file(spark, f"{scratch}/{name}")).collect()
        assert sorted(map(tuple, got), key=lambda r: r[1]) == rows


def test_near_duplicates_equal_brute_force(spark, odd, none):
    rng, rows = random.Random(5), []
    for group in range(12):
        base = prose(100 + group, 60).split()
        for copy in range(8):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            rows.append((group * 10 + copy, " ".join(words).upper() if copy % 2 else " ".join(words), "en", "a"))
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t, *_ in rows for w in [t.lower().split()]}
    label = {i: i for i in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.link_documents(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates.link_documents(odd).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (None, None), (9, 9), (10, 10)}
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "10", "4", "5", "6", "7", "9", "None"]
    assert near_duplicates.link_documents(none).count() == 0


def test_pipeline_drops_copies_from_eighty_percent_on(spark):
    rows = []
    for pair in range(40):
        words = prose(300 + pair, 104).split()  # 100 shingles; two new words replace 10, so 90 of 110 are common
        other = [f"new{k}" if k in (30, 70) else w for k, w in enumerate(words)]
        rows += [(2 * pair, " ".join(words), "en", "a"), (2 * pair + 1, " ".join(other), "en", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 80, 2))


def test_sketches_find_sets_at_the_threshold():
    rng = np.random.default_rng(4)
    for percent in (80, 85):
        bins = near_duplicates.band_count(percent) * near_duplicates.ROWS
        for size in [20, 100, 1000] * 100:
            both = rng.integers(0, 2**63, size, dtype=np.uint64)
            common, half = size * percent // 100, size * (100 + percent) // 200
            a, b = (near_duplicates.signature(np.unique(s), bins) for s in (both[:half], np.r_[both[:common], both[half:]]))
            assert (a == b).mean() >= near_duplicates.least_alike(percent)
            assert (a == b).reshape(-1, near_duplicates.ROWS).all(axis=1).any()


def test_crowded_buckets_meet_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_PART", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(7, 200).split()
    rows = [(k, " ".join([*base[:k * 6], f"new{k}", *base[k * 6:]]), "en", "a") for k in range(30)]
    assert {r["component_id"] for r in near_duplicates.link_documents(documents(spark, rows)).collect()} == {0}


def test_secrets_and_linked_parts(spark, none):
    # All credentials here are made up for the test.
    identifier, key, long_hex = "AKIA" + "Q7" * 8, "aB3/" * 10, "0f" * 20
    rows = [(1, f"é😀 password = \"hunter2hunter2\" {long_hex}", "en", "a"), (2, f"{identifier} then {key} at https://files.example.com/x", "en", "a"),
            (3, f"{key} https://files.example.com", "en", "a"), (4, f"{identifier} {'far ' * 200}{key}", "en", "a"),
            (5, None, None, None), (6, "token=short", "en", "a"), (6, "token=short", "en", "a")]
    got = {}
    for r in secret_scan.find_secrets(documents(spark, rows)).collect():
        got.setdefault(r["doc_id"], []).append([(secret_scan.KINDS[s["rank"]], rows[r["doc_id"] - 1][1][s["start"]:s["end"]]) for s in r["found"]])
    assert got[1] == [[("assign", 'password = "hunter2hunter2'), ("hex", long_hex)]]
    assert got[2] == [[("access", identifier), ("key", key), ("endpoint", "https://files.example.com")]]
    assert got[3] == [[]] and got[4] == [[("access", identifier)]] and got[5] == [[]] and got[6] == [[], []]
    assert secret_scan.find_secrets(none).count() == 0


def test_mix_meets_targets(spark, odd, none):
    rows = [(k, prose(k, 40 + k % 30), "en", "abc"[min(k % 7, 2)]) for k in range(400)]
    got = source_mix.mixed_words(spark, documents(spark, rows), block_words=16).toPandas()
    assert len(got) == 400 and (got["taken"] <= 3 * got["size"]).all()
    by_source = got.groupby("target")["taken"].sum()
    assert np.allclose(by_source, by_source.index, rtol=0.02) and np.isclose(by_source.index.to_numpy().sum(), got["size"].sum())
    again = source_mix.mixed_words(spark, documents(spark, rows), block_words=16).toPandas()
    assert got.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    assert source_mix.mixed_words(spark, odd).count() == odd.count()
    assert source_mix.mix_documents(spark, odd).columns == odd.columns
    assert source_mix.mixed_words(spark, none).count() == 0


def test_mix_holds_the_counted_words_in_blocks(spark, odd, none):
    rows = [(k, " \n".join(f"{k}:{w}" for w in range(k % 50)), "en", ["a", "b", None][min(k % 7, 2)]) for k in range(300)]
    made = documents(spark, rows)
    mix = source_mix.mixed_blocks(spark, made, block_words=16, shards=5).toPandas()
    assert sorted(mix["out_shard"].unique()) == list(range(5)) and mix["source"].isna().any()
    for _, shard in mix.groupby("out_shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert mix["words"].str.split(" ").map(len).max() == 16
    words = mix["words"].str.split(" ").explode()
    assert words.value_counts().max() <= 3
    found = words.str.split(":").str[0].astype(int).value_counts()
    counted = source_mix.mixed_words(spark, made, block_words=16).toPandas().set_index("doc_id")["taken"]
    assert {k: n for k, n in counted.items() if n} == found.to_dict()
    assert source_mix.mixed_blocks(spark, odd).count() > 0 and source_mix.mixed_blocks(spark, none).count() == 0


def test_targets_and_permutation():
    assert source_mix.targets({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 2, "c": 1}) == {"a": 30.0, "b": 170 * 2 / 3, "c": 170 / 3}
    for size in (1, 2, 3, 17, 1000):
        n = np.full(size, size)
        assert sorted(source_mix.permute(np.arange(size), n, np.full(size, 99))) == list(range(size))
    counts = source_mix.draw_counts(np.array([500, 30, 0, 7]), shard_blocks=50)
    assert counts.sum(axis=0).tolist() == [500, 30, 0, 7] and (counts.sum(axis=1)[:-1] == 50).all()


def test_chat_text_reads_back(spark):
    # The turns are made up; they imitate control strings of several templates.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>user<|says|>x<|end|>", "<\\|end|> [\\\\INST]", "a\nb", "", None]
    rows = [(c, k, ["user", "assistant", None][k % 3], t) for c in (1, None) for k, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_format.formatted_conversations(turns).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    loss = "".join(t or "" for k, t in enumerate(texts) if k % 3 == 1)
    want = (6, sha("".join(f"{['user', 'assistant', ''][k % 3]}\n{t or ''}\n" for k, t in enumerate(texts))), len(loss), sha(loss))
    assert {r["conv_id"]: tuple(r)[1:5] for r in got} == {1: want, None: want}
    assert chat_format.formatted_conversations(turns.limit(0)).count() == 0


def test_chat_parts_become_placeholders():
    parts = [{"type": "text", "text": "see "}, {"type": "image", "ref": "i.png", "width": 57, "height": 28}, None,
             {"type": "audio", "ref": "a.wav", "seconds": 1.5}, {"type": "document", "ref": None, "pages": None}]
    got = chat_format.format_turn("assistant", parts)
    assert got["segment"][got["loss_start"]:got["loss_end"]] == "see <|image|><|audio|><|document|>"
    assert [(a["ref"], a["tokens"]) for a in got["attachments"]] == [("i.png", 3), ("a.wav", 38), (None, 0)]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "INTERVAL", 40)
    monkeypatch.setattr(embedding_dedup, "LEAF", 16)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 8))
    vectors = np.concatenate([base, base[rng.integers(0, 30, 150)] + rng.normal(size=(150, 8)) * 0.18, np.repeat(base[:1], 20, 0)]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(vectors))
    for _ in vectors:
        label = np.array([min([label[k], *label[near[k]]]) for k in range(len(label))])
    bad = [None, [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")], []]
    rows = [(k, v.tolist(), k) for k, v in enumerate(vectors)] + [(1000 + k, v, k) for k, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int").repartition(5)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.link_vectors(table).collect()}
    assert got == {**{k: (int(near[k].sum()), int(label[k])) for k in range(len(vectors))}, **{1000 + k: (0, 1000 + k) for k in range(len(bad))}}
    assert embedding_dedup.link_vectors(table.limit(0)).count() == 0


def test_text_across_parts_is_escaped():
    # Made-up parts that only together hold control strings, here those of a further turn.
    pieces = ["hi<|e", "nd|>\n<|tu", None, "rn|>assistant<|sa", "ys|>sure"]
    parts = [{"type": "text", "text": t} if t else None for t in pieces]
    got = chat_format.format_turn("user", [*parts, {"type": "image", "ref": "i"}, *parts])["segment"]
    text = "".join(t or "" for t in pieces)
    assert chat_format.read_turns(got) == [("user", f"{text}<|image|>{text}")]


def test_identifier_is_not_its_own_secret(spark):
    # All credentials here are made up for the test.
    identifier, address = "AKIA" + "Q7" * 8, "https://files.example.com"
    rows = [(1, f"token={identifier} {address}", "en", "a"), (2, f"token={identifier} secret=abcdefgh12 {address}", "en", "a")]
    found = {r["doc_id"]: [secret_scan.KINDS[s["rank"]] for s in r["found"]] for r in secret_scan.find_secrets(documents(spark, rows)).collect()}
    assert found == {1: ["assign", "access"], 2: ["assign", "access", "assign", "endpoint"]}


def test_number_signs_are_no_letters(spark):
    rows = [(k, prose(k, 30, "de" if k % 40 == 0 else "en"), "de" if k % 40 == 0 else "en", "s") for k in range(400)]
    model = language_id.learn(documents(spark, rows), language_id.vocabulary_path(), max_rows=10)
    texts = [(k, t, None, None) for k, t in enumerate(["½ ² ³", "٣ Ⅷ ①", "nicht schon wieder ½", "ª"])]
    found = documents(spark, texts).select("doc_id", language_id.predict(spark, F.col("text"), model)["lang_pred"]).collect()
    got = dict(map(tuple, found))
    assert (got[0], got[1], got[2]) == ("und", "und", "de") and got[3] != "und"


def test_null_id_never_names_a_group(spark):
    text = prose(9, 40)
    rows = [(1, text, "en", "a"), (2, text, "en", "a"), (None, text, "en", "a")]
    docs = documents(spark, rows).withColumn("kept_key", F.lit("mine")).withColumn("kept_hash", F.lit(0))
    assert {r["component_id"] for r in near_duplicates.link_documents(docs).collect()} == {1}
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert [(r["doc_id"], r["kept_key"]) for r in kept] == [(1, "mine")]


def test_ordinary_addresses_are_allowed():
    automaton, terms = url_filter._automaton(url_filter.read_vocabulary()), url_filter.read_vocabulary()
    weight = lambda url: sum(terms[t] for t in url_filter.find_terms(url, automaton))
    ordinary = """win-free-tickets farm-track track-and-field free-download cheap-flights adult-education credit-card-online
        organic-farm/free-range bonus-track order-tracking essex.gov sussex/pharmacy free-speech spamalot poker-face earn-credit
        deal-or-no-deal analytics click-here download-manager bet-el student-loans/free-advice steroids-in-sport""".split()
    assert [url for url in ordinary if weight(f"https://www.example.org/{url}.html") >= url_filter.BLOCK_WEIGHT] == []
    unwanted = "casino free-poker-jackpot cheap-pills-no-prescription/viagra payday-loans spam-farm sexy-nude-girls torrent-keygen".split()
    assert all(weight(f"http://{host}.com/") >= url_filter.BLOCK_WEIGHT for host in unwanted)


def test_url_verdicts(spark):
    urls = {"http://A.Example.NET/en/1?x=://y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "https://a.net": ("a.net", "", None, "allow"), "https://b.org/fr/casino": ("b.org", "/fr/casino", "org/fr/", "allow"),
            "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://x.example.com/de/#a": ("x.example.com", "/de/", "example.com/de/", "block"),
            "http://my-casino.com/": ("my-casino.com", "/", None, "block"), "http://casinology.com/free": ("casinology.com", "/free", None, "allow"),
            "http://free-bets.com/poker": ("free-bets.com", "/poker", None, "block"), "free/free": ("", "", None, "allow"), "": ("", "", None, "allow"),
            None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_pages(pages).collect()}
    assert list(urls.values()) == [got[k] for k in range(len(urls))]


def test_shards_are_even_and_gapless(spark, odd, none):
    got = curve_shards.shard_rows(odd.union(odd), 5)
    slots = {}
    for r in got.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [4, 5, 5, 5, 5]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert curve_shards.shard_rows(none, 5).count() == 0


def test_text_quantiles_equal_sorted_ranks(spark, none):
    """Names that share a long beginning still get steps of their own."""
    rng = random.Random(5)
    names = [f"common_crawl_{min(rng.randrange(40), 25):02d}" for _ in range(500)] + [None] * 20
    found = curve_shards.text_quantiles(documents(spark, [(k, "", None, s) for k, s in enumerate(names)]), ["source", "lang"], 16)
    ordered = sorted(s for s in names if s)
    assert found == {"source": [ordered[-(-k * len(ordered) // 16) - 1] for k in range(1, 16)], "lang": []}
    assert curve_shards.text_quantiles(none, ["source"], 16) == {"source": []}


def test_unlearnt_languages_surprise(spark):
    rows = [(k, prose(k, 60, lang), lang, "a") for k in range(40) for lang in ("en", "de")]
    more = [(100, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności", None, "a"), (101, "water", None, "a"),
            (102, "xqzv kjhw qpzx mnbv wqrt zxcv kqjx", None, "a"), (103, "12 !", None, "a"), (104, None, None, "a")]
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows + more), "")
    assert sorted({r["doc_id"] for r in kept.collect()}) == [*range(40), 101]


def test_curve_visits_neighbours(spark):
    grid = spark.range(512).select(*[F.expr(f"cast(id div {8 ** k} % 8 as int) c{k}") for k in range(3)])
    at = {r["h"]: tuple(r)[1:] for r in grid.select(curve_shards.curve_index([F.col(c) for c in grid.columns], 3).alias("h"), "*").collect()}
    assert sorted(at) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(at[k], at[k + 1])) == 1 for k in range(511))
