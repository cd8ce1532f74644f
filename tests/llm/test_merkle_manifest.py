"""Manifest trees and proofs against a tree folded in plain Python."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from fleetgrid.llm import merkle_manifest
from tests.llm.test_corpus_operators import documents


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    doc_id, text, lang, source = row
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, len(text or ""), text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def fold(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top node, and for each of ``nodes`` its siblings on the way up."""
    proofs, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, members in enumerate(owners):
            run = k // 3 * 3
            for member in members:
                proofs[member] += nodes[run:k] + nodes[k + 1:run + 3]
        owners = [sum(owners[k:k + 3], []) for k in range(0, len(owners), 3)]
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def brute_force(rows):
    """doc_id -> (leaf, subroot, root, digest of the siblings)."""
    key = lambda r: (r[3] is not None, (r[3] or "").encode())
    trees = [sorted(group, key=lambda r: r[0]) for _, group in groupby(sorted(rows, key=key), key)]
    folded = [fold([leaf(r) for r in tree]) for tree in trees]
    root, above = fold([top for top, _ in folded])
    return {r[0]: (leaf(r), top, root, digest(*own, *up))
            for tree, (top, proofs), up in zip(trees, folded, above) for r, own in zip(tree, proofs)}


def corpus():
    """Sources with 1 to 60 documents, and one whose tree is higher than a page."""
    sizes = {None: 5, "": 1, "a": 3, "b": 4, "é": 27, "z": 28, "\U0001f600": 2, "￮": 9, "big": 800}
    ids = iter(range(-20, 100_000))
    return [(next(ids), [None, "", f"line\n{source}\n", "plain"][k % 4], ["en", None][k % 2], source)
            for source, n in sizes.items() for k in range(n)]


def test_proofs_equal_brute_force(spark, scratch):
    rows = corpus()
    docs = documents(spark, rows)
    merkle_manifest.write_manifest(docs, os.path.join(scratch, "manifest"))
    # Made-up tampering: line breaks are deleted.
    tampered = docs.withColumn("text", F.translate("text", "\n", ""))
    found = (merkle_manifest.verify_documents(tampered, os.path.join(scratch, "manifest"))
             .withColumn("proof", merkle_manifest.proof_digest(F.col("before"), F.col("after"))).collect())
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found} == brute_force(rows)
    broken = {r[0] for r in rows if "\n" in (r[1] or "")}
    assert {r["doc_id"] for r in found if not r["verified"]} == broken
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_one_document_is_its_own_root(spark, scratch):
    docs = documents(spark, [(1, "x", "en", "a")])
    merkle_manifest.write_manifest(docs, os.path.join(scratch, "one"))
    row = merkle_manifest.verify_documents(docs, os.path.join(scratch, "one")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf((1, "x", "en", "a")) and row["verified"]


def test_odd_and_missing_rows(spark, scratch):
    """Repeated rows and null ids have places; unknown documents are not verified; no documents have no root."""
    rows = [(1, "x", "en", "a"), (1, "x", "en", "a"), (2, "y", None, None), (None, None, None, None)]
    merkle_manifest.write_manifest(documents(spark, rows), os.path.join(scratch, "odd"))
    found = merkle_manifest.verify_documents(documents(spark, [*rows, (9, "new", "en", "a")]), os.path.join(scratch, "odd")).collect()
    assert {(r["doc_id"], r["verified"]) for r in found} == {(1, True), (2, True), (None, True), (9, False)} and len(found) == 4
    merkle_manifest.write_manifest(documents(spark, []), os.path.join(scratch, "none"))
    assert [r["verified"] for r in merkle_manifest.verify_documents(documents(spark, rows[:1]), os.path.join(scratch, "none")).collect()] == [False]
    assert merkle_manifest.verify_documents(documents(spark, []), os.path.join(scratch, "odd")).isEmpty()
