"""A content-addressed manifest of a corpus, and proofs that a document belongs to it.

Each row is a leaf, the digest of its fields. Per source, leaves are ordered by
doc_id, and every three neighbours become one node, level by level, until one
is left. The sources' top nodes, ordered by source, are joined in the same way
to the root. The manifest stores, for each node, its digest and those of its
children. Nodes are grouped in pages of six levels, so a task builds or
searches a page on its own and a tree of a billion leaves takes four steps.

A request for a leaf descends from the root. The digits of the leaf's rank in
base 3 choose a child at each node, and the children not chosen are collected.
Read from the leaf up, they are the proof: with them, the root can be computed
again from the document's own content.

Digests are SHA-256 in lowercase hexadecimal. A null field counts as ``-``.
Null sources form one tree, before the others. Rows with equal doc_ids are
ordered by their digests; equal rows take neighbouring places. A request names
a leaf by source and doc_id. If several rows have that doc_id, or it is null,
the first of them is meant. An empty table has no root and no rows.
"""

from __future__ import annotations

import itertools
import os
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.session import prepare
from fleetgrid.sources.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
PAGE_LEVELS = 6
PAGE = FAN_OUT ** PAGE_LEVELS
HIGHEST = 39  # a long can't hold a higher power of three

NODES = "page string, digest string, children array<string>, tree string, rank long, height int"
NODE_TYPES = {"page": pa.string(), "digest": pa.string(), "children": pa.list_(pa.string()), "tree": pa.string(),
              "rank": pa.int64(), "height": pa.int32()}
PATH = "digest string, before array<string>, after array<string>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: each field's length in bytes, a colon and its text."""
    parts = []
    for name in fields:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def tree_key(source: Column) -> Column:
    """Never null, and ordered like the sources with null first."""
    return F.coalesce(F.concat(F.lit("s"), source), F.lit(""))


def _ranked(spark: SparkSession, leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``rank`` in each ``tree`` and the ``height`` of the tree.

    Leaves are written in order over range partitions. A rank is a leaf's place
    among those of its tree in the partition, after all in the partitions before.
    """
    rows = (leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
            .withColumn("at", F.monotonically_increasing_id()))
    rows = stored(spark, rows, "manifest-order").withColumn("shard", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "shard").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.filter(F.array(*[F.lit(FAN_OUT ** k) for k in range(HIGHEST + 1)]), lambda power: power < F.col("size"))
    bases = (parts.withColumn("size", F.sum("n").over(whole))
             .select("tree", "shard", F.size(lower).alias("height"),
                     (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("base")))
    return (rows.join(bases, ["tree", "shard"]).withColumn("rank", F.col("base") + F.col("at"))
            .drop("shard", "base", "at"))


def page_nodes(digests: list[str], levels: int) -> list[tuple[str, list[str]]]:
    """The nodes above consecutive ``digests`` with their children, lowest level first."""
    nodes = []
    for _ in range(levels):
        runs = [digests[k:k + FAN_OUT] for k in range(0, len(digests), FAN_OUT)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        nodes += zip(digests, runs)
    return nodes


def _build_page(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("rank")
    nodes = page_nodes(rows["digest"].to_pylist(), rows["levels"][0].as_py())
    # The page's top node comes last. It alone names its tree and its place there.
    others = [None] * (len(nodes) - 1)
    values = {"page": [nodes[-1][0]] * len(nodes), "digest": [d for d, _ in nodes], "children": [c for _, c in nodes],
              "tree": [*others, rows["tree"][0].as_py()], "rank": [*others, rows["rank"][0].as_py() // PAGE],
              "height": [*others, rows["height"][0].as_py()]}
    return pa.table([pa.array(v, NODE_TYPES[k]) for k, v in values.items()], names=list(values))


def _read_step(spark: SparkSession, path: str, step: int) -> DataFrame:
    return spark.read.schema(NODES).parquet(os.path.join(path, f"step={step}"))


def _build_trees(spark: SparkSession, leaves: DataFrame, path: str) -> DataFrame:
    """Write the nodes above ``leaves`` (tree, rank, height, digest), six levels a step; returns the top of each tree."""
    level, tops = leaves.select("tree", "rank", "height", "digest"), []
    for step in itertools.count():
        below = step * PAGE_LEVELS
        tops.append(level.filter((F.col("height") <= below) & (F.col("rank") == 0)).select("tree", "height", "digest"))
        open_ = level.filter(F.col("height") > below)
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, tops)
        (open_.withColumn("levels", F.least(F.col("height") - below, F.lit(PAGE_LEVELS)))
         .groupBy("tree", F.expr(f"rank div {PAGE}")).applyInArrow(_build_page, NODES)
         .write.parquet(os.path.join(path, f"step={step}")))
        # Trees that were done at an earlier step are not among these nodes.
        level = _read_step(spark, path, step).filter("tree is not null")


def write_manifest(documents: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> None:
    """Write the manifest of ``documents`` to the new folder ``path``.

    It holds ``leaves`` and ``nodes`` of the sources' trees, ``sources`` with
    the top of each, ``source_nodes`` above these, and ``root``.
    """
    spark = prepare(documents.sparkSession)
    leaves = documents.select(tree_key(F.col("source")).alias("tree"), "doc_id", leaf_digest(fields).alias("digest"))
    _ranked(spark, leaves, ["doc_id", "digest"]).write.parquet(os.path.join(path, "leaves"))
    tops = _build_trees(spark, spark.read.parquet(os.path.join(path, "leaves")), os.path.join(path, "nodes"))
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest",
                           F.col("height").alias("source_height"))
    _ranked(spark, subroots, ["source_tree"]).write.parquet(os.path.join(path, "sources"))
    root = _build_trees(spark, spark.read.parquet(os.path.join(path, "sources")), os.path.join(path, "source_nodes"))
    root.write.parquet(os.path.join(path, "root"))


def _descend_page(requests: pa.Table, nodes: pa.Table) -> pa.Table:
    """Follow each request from the top of its page to its place, collecting the siblings on the way."""
    children, starts = {}, {}
    for node in nodes.to_pylist():
        if node["children"] is None:
            starts[node["tree"], node["above"]] = node
        else:
            children[node["digest"]] = node["children"]
    found: dict[str, list] = {"digest": [], "before": [], "after": []}
    for tree, above, place in zip(*(requests[c].to_pylist() for c in ("tree", "above", "place"))):
        start = starts[tree, above]
        digest, before, after = start["page"], [], []
        for level in reversed(range(start["levels"])):
            digit, run = place % PAGE // FAN_OUT ** level % FAN_OUT, children[digest]
            before.append("".join(run[:digit]))
            after.append("".join(run[digit + 1:]))
            digest = run[digit]
        found["digest"].append(digest)
        found["before"].append(before[::-1] + start["before"])
        found["after"].append(after[::-1] + start["after"])
    texts = pa.list_(pa.string())
    for name, kind in (("digest", pa.string()), ("before", texts), ("after", texts)):
        requests = requests.append_column(name, pa.array(found[name], kind))
    return requests.drop_columns(["page", "above"])


def _descend(spark: SparkSession, starts: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """The way from the top of a tree to each requested leaf.

    ``starts`` holds tree, height, digest, and the siblings ``before`` and
    ``after`` each node above. ``requests`` holds tree, place and further
    columns, and gets the leaf's digest and all siblings from the leaf up.
    Requests of a page travel together, so the nodes above are sent once a page.
    """
    starts = stored(spark, starts, "manifest-starts")
    whole = starts.filter("height = 0").drop("height")
    found = requests.join(whole, "tree")
    highest = starts.agg(F.max("height")).first()[0] or 0
    above = None
    for step in reversed(range(-(-highest // PAGE_LEVELS))):
        below = step * PAGE_LEVELS
        pages = starts.filter(F.col("height").between(below + 1, below + PAGE_LEVELS)).select(
            "tree", F.lit(0).cast("long").alias("above"), F.col("digest").alias("page"),
            (F.col("height") - below).alias("levels"), "before", "after")
        pages = pages if above is None else stored(spark, pages.unionByName(above), "manifest-pages")
        wanted = requests if step == 0 else requests.select("tree", F.expr(f"place div {PAGE ** step}").alias("place")).distinct()
        wanted = (wanted.withColumn("above", F.expr(f"place div {PAGE}"))
                  .join(pages.select("tree", "above", "page"), ["tree", "above"]))
        nodes = _read_step(spark, path, step).select("page", "digest", "children").unionByName(pages, allowMissingColumns=True)
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema if f.name not in ("page", "above"))
        ways = wanted.groupBy("page").cogroup(nodes.groupBy("page")).applyInArrow(_descend_page, f"{kinds}, {PATH}")
        above = ways.select("tree", F.col("place").alias("above"), F.col("digest").alias("page"),
                            F.lit(PAGE_LEVELS).alias("levels"), "before", "after") if step else None
    return found.unionByName(ways) if highest else found


def fold(digest: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify_documents(documents: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check ``documents`` against the manifest at ``path``.

    Returns, for each distinct document, its doc_id and source, the ``leaf``
    stored for it, the ``subroot`` of its source, the ``root``, the siblings
    ``before`` and ``after`` each node from the leaf up, the ``folded_root``
    that follows from the document as it is now, and whether it is ``verified``.
    A document without a leaf has nulls and is not verified.
    """
    spark = prepare(documents.sparkSession)
    read = lambda name: spark.read.parquet(os.path.join(path, name))
    now = documents.select("doc_id", "source", tree_key(F.col("source")).alias("tree"), leaf_digest(fields).alias("now")).distinct()
    known = read("leaves").groupBy("tree", "doc_id").agg(F.min("rank").alias("place")).withColumnRenamed("tree", "of")
    placed = now.join(known, (now["tree"] == known["of"]) & now["doc_id"].eqNullSafe(known["doc_id"]), "left").select(
        now["doc_id"], "source", now["tree"], "now", "place")
    requests = placed.filter("place is not null")

    nothing = F.array().cast("array<string>")
    root = read("root").select("tree", "height", "digest", nothing.alias("before"), nothing.alias("after"))
    sources = read("sources").select("tree", F.col("rank").alias("place"), "source_tree", "source_height")
    starts = (_descend(spark, root, sources, os.path.join(path, "source_nodes"))
              .select(F.col("source_tree").alias("tree"), F.col("source_height").alias("height"), "digest", "before", "after"))
    starts = stored(spark, starts, "manifest-subroots")
    ways = _descend(spark, starts, requests, os.path.join(path, "nodes"))
    root_digest = F.lit((read("root").first() or {"digest": None})["digest"]).cast("string")
    found = (ways.join(starts.select("tree", F.col("digest").alias("subroot")), "tree")
             .withColumn("folded_root", fold(F.col("now"), F.col("before"), F.col("after")))
             .select("doc_id", "source", F.col("digest").alias("leaf"), "subroot", root_digest.alias("root"), "before", "after",
                     "folded_root", (F.col("folded_root") == root_digest).alias("verified")))
    missing = placed.filter("place is null").select("doc_id", "source", F.lit(False).alias("verified"))
    return found.unionByName(missing, allowMissingColumns=True)


def proof_digest(before: Column, after: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf's up, left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)
