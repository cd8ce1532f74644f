"""Judging page addresses by host rules and a weighted vocabulary.

A rule names a host and a path prefix; it fits the host and its subdomains,
and the longest rule that fits decides. Addresses without a rule are searched
for vocabulary terms in one Aho-Corasick pass. A term counts only between
characters that are neither letters nor digits, and once per address. A
strict term weighs as much as the limit, so one is enough to block; soft terms
weigh less and block only together.

Null addresses and those without ``://`` have an empty host and path. They
meet no rule; an address with text is still searched for terms, a null one is
allowed. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.corpus import read_corpus

# (host, path prefix, verdict)
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

BLOCK_WEIGHT = 4  # an address is blocked from this weight on
VOCABULARY = Path(__file__).with_name("url_terms.txt")

VERDICT = "rule string, verdict string, terms array<string>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_vocabulary(path: str | Path = VOCABULARY) -> dict[str, int]:
    """Terms and weights from a file with lines such as ``4 casino porn``; ``#`` begins a comment."""
    lines = (line.partition("#")[0].split() for line in Path(path).read_text(encoding="utf-8").splitlines())
    return {term: int(line[0]) for line in lines if line for term in line[1:]}


def url_host(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def find_terms(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """The distinct terms that stand in ``text`` between characters other than letters and digits."""
    found = set()
    for last, term in automaton.iter(text):
        first = last - len(term) + 1
        if (first == 0 or not text[first - 1].isalnum()) and (last + 1 == len(text) or not text[last + 1].isalnum()):
            found.add(term)
    return found


def _automaton(terms: Mapping[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def longest_rule(host: str, path: str, by_host: Mapping[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule that fits, as ``host + path``, and its verdict."""
    best, verdict, labels = None, None, host.split(".")
    for k in range(len(labels)):
        suffix = ".".join(labels[k:])
        for prefix, says in by_host.get(suffix, ()):
            if path.startswith(prefix) and (best is None or len(suffix + prefix) > len(best)):
                best, verdict = suffix + prefix, says
    return best, verdict


def judge(host: Column, path: Column, url: Column, rules: Sequence[tuple[str, str, str]] = HOST_RULES,
          terms: Mapping[str, int] | None = None, block_weight: int = BLOCK_WEIGHT) -> Column:
    """A struct of the deciding rule (or null), the verdict and the distinct terms found.

    ``terms`` are weighted terms in lower case, those of the library's own list if not given.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for name, prefix, says in rules:
        by_host.setdefault(name, []).append((prefix, says))
    terms = read_vocabulary() if terms is None else dict(terms)

    @F.pandas_udf(VERDICT)
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(terms) if terms else None
        for hosts, paths, urls in batches:
            out = []
            for h, p, u in zip(hosts, paths, urls):
                rule, says = longest_rule(h, p, by_host)
                found = find_terms(u.lower(), automaton) if automaton and u else set()
                weight = sum(terms[t] for t in found)
                out.append((rule, says or ("block" if weight >= block_weight else "allow"), sorted(found)))
            yield pd.DataFrame(out, columns=["rule", "verdict", "terms"])

    return verdicts(host, path, url)


def judge_pages(pages: DataFrame, **options) -> DataFrame:
    """page_id, host, path, rule, verdict and terms of every row of ``pages`` (page_id, url)."""
    split = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = split.withColumn("judged", judge(F.col("host"), F.col("path"), F.col("url"), **options))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict", "judged.terms")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every stored page by its address."""
    return judge_pages(read_corpus(spark, data_dir, "pages").select("page_id", "url"))
