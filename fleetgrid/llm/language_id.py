"""Language identification with piece unigrams, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
found by a forward pass; that of a text is the product over its words. The
piece probabilities are fitted by expectation maximisation on labelled text.

Words are runs of letters in lower case. A text that is null or has no letter
is ``und`` with score 0, and so is every text when there is nothing to learn
from. Equal scores go to the first language by code. Very long texts are
scored whole; a run of over 200 letters counts as several words.

The posterior nears 1 for almost any longer text, also in a language that was
never learnt. Such texts show by their surprise: how much less likely a letter
is than in the text that the predicted language was learnt from.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.corpus import read_corpus

UNKNOWN = "und"
VOCABULARY = "piece_bpe_32k.model"
START = "▁"  # the vocabulary's mark for the start of a word
LETTERS = re.compile(r"[^\W\d_]{1,200}")
# Every segmentation of a word covers the same letters, so a constant factor
# per letter cancels out and keeps products of small probabilities in range.
PER_LETTER = 10.0
CACHED_WORDS = 400_000
# A text may be less likely by this many nats in all before it surprises, so a
# rare word or name does not decide about a short one.
FREE_NATS = 10.0
FIT_WORDS = 8_000  # fitted at a time; bounds the driver's memory


class Pieces:
    """The vocabulary's lower-case letter pieces; other single letters share the last id."""

    def __init__(self, pieces: list[str]):
        self.ids = {p: i for i, p in enumerate(pieces)}
        self.prefixes = {p[:k] for p in pieces for k in range(1, len(p) + 1)}
        self.lengths = np.array([*map(len, pieces), 1])

    @classmethod
    def load(cls, path: str) -> "Pieces":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        return cls(sorted(p for p in found if p == START or re.fullmatch(r"[^\W\d_]+", p.removeprefix(START))
                          and p == p.lower()))

    def edges(self, words: list[str]) -> "Lattice":
        """All pieces that occur in ``words``, as edges between letter positions."""
        ids, prefixes, other = self.ids, self.prefixes, len(self.ids)
        source, target, piece, start, end = [], [], [], [], []
        first, base, lengths = [], 0, []
        for word in words:
            marked = START + word
            n = len(marked)
            for i in range(n):
                for j in range(i + 1, n + 1):
                    part = marked[i:j]
                    k = ids.get(part)
                    if k is None and j == i + 1:
                        k = other
                    if k is not None:
                        source.append(base + i)
                        target.append(base + j)
                        piece.append(k)
                        start.append(i)
                        end.append(j)
                    if part not in prefixes:
                        break
            first.append(base)
            lengths.append(n)
            base += n + 1
        return Lattice(*(np.array(x, dtype=np.int64) for x in (source, target, piece, start, end, first, lengths)),
                       size=base)


@dataclass
class Lattice:
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    size: int

    def _pass(self, level: np.ndarray, read: np.ndarray, write: np.ndarray, begin: np.ndarray,
              weights: np.ndarray, down: bool) -> np.ndarray:
        """Sum weighted paths from ``begin`` onwards, one letter position of all words at a time."""
        sums = np.zeros((self.size, weights.shape[1]))
        sums[begin] = 1.0
        order = np.lexsort((write, -level if down else level))
        read, write, piece, level = read[order], write[order], self.piece[order], level[order]
        cuts = np.flatnonzero(np.diff(level)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(level)]):
            if a == b:
                continue
            to = write[a:b]
            heads = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            sums[to[heads]] += np.add.reduceat(sums[read[a:b]] * weights[piece[a:b]], heads, axis=0)
        return sums

    def forward(self, weights: np.ndarray) -> np.ndarray:
        return self._pass(self.end, self.source, self.target, self.first, weights, down=False)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        return self._pass(self.start, self.target, self.source, self.first + self.lengths, weights, down=True)


@dataclass
class Model:
    pieces: Pieces
    languages: list[str]
    weights: np.ndarray  # piece probability times PER_LETTER per letter, by piece and language
    usual: np.ndarray  # the mean word score per letter of the text that each language was learnt from

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language, up to a constant per letter."""
        lattice = self.pieces.edges(words)
        total = lattice.forward(self.weights)[lattice.first + lattice.lengths]
        return np.log(np.maximum(total, 1e-300))


def fit(pieces: Pieces, counts: pd.DataFrame, rounds: int = 3, smoothing: float = 0.05) -> Model:
    """Fit piece probabilities to word counts (lang, word, n) by expectation maximisation."""
    languages = sorted(counts["lang"].unique())
    words = sorted(counts["word"].unique())
    seen = np.zeros((len(words), len(languages)))
    np.add.at(seen, (pd.Index(words).get_indexer(counts["word"]), pd.Index(languages).get_indexer(counts["lang"])),
              counts["n"])
    letters = seen.T @ np.array([len(START + w) for w in words], dtype=float) if words else np.zeros(len(languages))
    scale = PER_LETTER ** pieces.lengths[:, None].astype(float)
    used = np.zeros((len(pieces.lengths), len(languages)))
    usual = np.zeros(len(languages))

    def weights() -> np.ndarray:
        smooth = used + smoothing
        return smooth / smooth.sum(axis=0) * scale

    for step in range(rounds + 1):
        now, used = weights(), np.zeros_like(used)
        for a in range(0, len(words), FIT_WORDS):
            part = seen[a:a + FIT_WORDS]
            lattice = pieces.edges(words[a:a + FIT_WORDS])
            of_word = np.repeat(np.arange(len(part)), np.diff(np.searchsorted(lattice.source, np.r_[lattice.first, lattice.size])))
            if step == 0:  # start from how often each piece occurs at all
                share = part[of_word]
            else:
                ahead, behind = lattice.forward(now), lattice.backward(now)
                total = np.maximum(ahead[lattice.first + lattice.lengths], 1e-300)
                if step == rounds:
                    usual += (part * np.log(total)).sum(axis=0) / np.maximum(letters, 1)
                share = (part / total)[of_word] * ahead[lattice.source] * now[lattice.piece] * behind[lattice.target]
            for k in range(len(languages)):
                used[:, k] += np.bincount(lattice.piece, share[:, k], minlength=len(used))
    return Model(pieces, languages, weights(), usual)


def word_counts(labelled: DataFrame) -> DataFrame:
    """Letter words per language of ``labelled`` (lang, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch["lang"], batch["text"]):
                found.update((lang, w) for w in LETTERS.findall(text.lower()))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "word", "n"])

    rows = labelled.select("lang", "text").dropna()
    return rows.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, vocabulary: str, max_rows: int = 1000) -> Model:
    """A model from labelled rows (doc_id, lang, text), fitted on about ``max_rows`` of each language.

    The rows are chosen by a hash of doc_id, so the choice is stable and does
    not depend on the table's order, and a rare language is learnt like any
    other. Only a row count per language and the chosen rows' word counts reach
    the driver.
    """
    rows = labelled.select("doc_id", "lang", "text").dropna()
    there = rows.groupBy("lang").agg(F.count("doc_id").alias("there"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * F.lit(float(max_rows)) / F.col("there")
    return fit(Pieces.load(vocabulary), word_counts(rows.join(F.broadcast(there), "lang").filter(chosen)).toPandas())


class Scorer:
    """Scores texts and remembers the words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.known = np.zeros((0, len(self.model.languages) + 1))  # the last column counts letters

    def _rows(self, words: list[str]) -> np.ndarray:
        if new := [w for w in dict.fromkeys(words) if w not in self.index]:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            letters = np.array([len(START + w) for w in new])
            self.known = np.vstack([self.known, np.column_stack([self.model.word_scores(new), letters])])
        return np.fromiter(map(self.index.__getitem__, words), dtype=np.int64, count=len(words))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float | None]]:
        """Language, posterior and surprise of each text."""
        out = []
        for at in range(0, len(texts), 256):
            words = [LETTERS.findall(t.lower()) if t else [] for t in texts[at:at + 256]]
            if len(self.index) > CACHED_WORDS:
                self.clear()
            rows = self._rows([w for ws in words for w in ws])
            ends = np.cumsum([len(ws) for ws in words])
            for ws, end in zip(words, ends):
                # Number signs such as one half also form words, but are no letters.
                if not self.model.languages or not any(c.isalpha() for w in ws for c in w):
                    out.append((UNKNOWN, 0.0, None))
                    continue
                *score, letters = self.known[rows[end - len(ws):end]].sum(axis=0)
                score = np.array(score)
                best = int(score.argmax())
                surprise = self.model.usual[best] - (score[best] + FREE_NATS) / letters
                out.append((self.model.languages[best], float(1 / np.exp(score - score[best]).sum()), max(0.0, surprise)))
        return out


def predict(spark: SparkSession, text: Column, model: Model) -> Column:
    """A struct of the predicted language, its posterior probability and the text's surprise.

    The surprise is in nats per letter, null for a text without a language.

    The broadcast model is as large as the vocabulary times the number of languages.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, surprise double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame(scorer.predict(list(texts)), columns=["lang_pred", "score", "surprise"])

    return languages(text)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_from_documents(documents: DataFrame, vocabulary: str | None = None) -> Model:
    """A model from the labelled documents that are not held out."""
    return learn(documents.filter(~held_out(F.col("doc_id"))), vocabulary or vocabulary_path())


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = predict(spark, F.col("text"), learn_from_documents(documents, vocabulary))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
