"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each
other. Vectors are put on a grid of that cell size along the leading principal
axes and sorted by cell. The order is cut into intervals; pairs of intervals
are halved recursively, and pairs whose bounding boxes lie further apart are
skipped. The remaining vectors are compared exactly in double precision.

Equal vectors are compared once and counted as often as they occur. Vectors
that are null, zero, or hold null or non-finite components link with nothing.
Shorter vectors count as padded with zeros. Rows that repeat are separate
vectors, also with one vec_id; null ids are allowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.components import connected_components, local_components
from fleetgrid.llm.corpus import read_corpus
from fleetgrid.sources.tables import stored

AXES = 6
INTERVAL = 4096
LEAF = 512
SAMPLE = 10_000
SLACK = 1e-6  # covers rounding, so that no pair at the limit is skipped


def usable(vector: Column) -> Column:
    """Whether a vector can be compared."""
    ordinary = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & ordinary & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """A list column as rows of length one in double precision, padded to ``size`` components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True).clip(min=5e-324)
    return out / np.linalg.norm(out, axis=1, keepdims=True).clip(min=5e-324)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading axes of about ``SAMPLE`` vectors. They set the order, never the result."""
    share = min(1.0, SAMPLE / max(vectors.count(), 1))
    chosen = vectors.filter(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = unit_rows(chosen.select("embedding").toArrow().column(0).combine_chunks(), size)
    _, axes = np.linalg.eigh(rows.T @ rows)
    return axes[:, ::-1][:, :AXES]


def close_pairs(low: np.ndarray, high: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Pairs of intervals of a sequence whose boxes are within ``reach``, each with itself too."""
    lows, highs = [low], [high]
    while len(lows[-1]) > 1:  # boxes of twice as many intervals each
        cuts = np.arange(0, len(lows[-1]), 2)
        lows.append(np.minimum.reduceat(lows[-1], cuts))
        highs.append(np.maximum.reduceat(highs[-1], cuts))
    pairs = np.zeros((min(1, len(low)), 2), np.int64)
    for level in range(len(lows) - 1, -1, -1):
        a, b = pairs.T
        gap = np.maximum(0, np.maximum(lows[level][a] - highs[level][b], lows[level][b] - highs[level][a]))
        pairs = pairs[np.linalg.norm(gap, axis=1) <= reach]
        if level:
            pairs = (2 * pairs[:, None] + np.array([(0, 0), (0, 1), (1, 0), (1, 1)])).reshape(-1, 2)
            pairs = np.unique(pairs[(pairs[:, 0] <= pairs[:, 1]) & (pairs[:, 1] < len(lows[level - 1]))], axis=0)
    return [tuple(map(int, p)) for p in pairs]


def links(rows: np.ndarray, places: np.ndarray, apart: np.ndarray | None, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``rows`` with cosine of at least ``least``, leaf by leaf.

    With ``apart``, by which rows are then sorted, only pairs that differ in it count.
    """
    cuts = np.arange(0, len(rows), LEAF)
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    for i, j in close_pairs(np.minimum.reduceat(places, cuts), np.maximum.reduceat(places, cuts), reach):
        left, right = slice(cuts[i], cuts[i] + LEAF), slice(cuts[j], cuts[j] + LEAF)
        if apart is not None and apart[left][0] == apart[right][-1]:
            continue
        near = rows[left] @ rows[right].T >= least
        if i == j:
            near = np.triu(near, 1)
        if apart is not None:
            near &= apart[left][:, None] != apart[right]
        a, b = np.nonzero(near)
        if len(a):
            yield a + cuts[i], b + cuts[j]


def _grid(vectors: DataFrame, axes: np.ndarray, reach: float, size: int) -> DataFrame:
    """Add each vector's coordinates on ``axes`` and its grid cell."""
    @F.pandas_udf("places array<double>, cell array<int>")
    def locate(column: pd.Series) -> pd.DataFrame:
        places = unit_rows(pa.array(column, pa.list_(pa.float32())), size) @ axes
        return pd.DataFrame({"places": list(places), "cell": list(np.floor(places / reach).astype(np.int32))})

    return vectors.withColumn("at", locate("embedding")).select("*", "at.*").drop("at")


def _compare(least: float, size: int):
    kinds = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("n", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        """Links between the two intervals of a pair: for each vector, how many and the smallest one reached."""
        frame = table.select(["side", "node", "copies", "places", "embedding"]).sort_by([("side", "ascending"), ("node", "ascending")])
        node, copies, side = (frame.column(c).to_numpy() for c in ("node", "copies", "side"))
        rows = unit_rows(frame.column("embedding").combine_chunks(), size)
        places = frame.column("places").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        found = np.zeros(len(node), np.int64)
        label = np.arange(len(node))
        for a, b in links(rows, places, side if side[0] != side[-1] else None, least):
            np.add.at(found, a, copies[b])
            np.add.at(found, b, copies[a])
            label = local_components(len(node), np.concatenate([np.arange(len(node)), a]), np.concatenate([label, b]))
        linked = np.flatnonzero(found)
        return pa.table([node[linked], node[label[linked]], found[linked]], schema=kinds)

    return run


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Add n_links and component_id to the rows of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows with cosine of at least ``least``;
    ``component_id`` is the smallest vec_id reachable over such links.
    """
    spark, reach = vectors.sparkSession, math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    vectors = vectors.select("vec_id", "embedding", usable(F.col("embedding")).alias("usable"))
    distinct = vectors.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(spark, distinct, "distinct-vectors")
    size = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    intervals = math.ceil(distinct.count() / INTERVAL) or 1
    ordered = (_grid(distinct, principal_axes(distinct, size), reach, size)
               .repartitionByRange(intervals, "cell", "embedding").sortWithinPartitions("cell", "embedding")
               .withColumn("part", F.spark_partition_id()).withColumn("node", F.monotonically_increasing_id()))
    ordered = stored(spark, ordered, "grid-order")

    # One row per part of the order: its size and bounding box.
    box = [f(F.get("places", F.lit(k))) for f in (F.min, F.max) for k in range(min(AXES, size))]
    parts = ordered.groupBy("part").agg(F.count("*"), *box).orderBy("part").toPandas().to_numpy(dtype=float)
    interval = np.floor((np.cumsum(parts[:, 1]) - parts[:, 1]) / INTERVAL).astype(int) if len(parts) else np.zeros(0, int)
    heads = np.flatnonzero(np.diff(interval, prepend=-1))
    low, high = np.split(parts[:, 2:], 2, axis=1)
    members = np.split(parts[:, 0].astype(int), heads[1:])
    near = close_pairs(np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads), reach) if len(heads) else []
    tasks = [(int(p), nth, side) for nth, (a, b) in enumerate(near) for side, k in enumerate(dict.fromkeys((a, b))) for p in members[k]]

    compared = (ordered.select("part", "node", "copies", "places", "embedding")
                .join(spark.createDataFrame(tasks, "part int, pair int, side int"), "part")
                .groupBy("pair").applyInArrow(_compare(least, size), "node long, root long, n long"))
    compared = stored(spark, compared, "vector-links")
    roots = connected_components(spark, compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy("node").agg(F.sum("n").alias("n"))

    classes = (ordered.select("node", "embedding", "first_id", "copies").join(counts, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "root").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = vectors.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return vectors.filter("usable").join(classes, "embedding").select("vec_id", "n_links", "component_id").union(alone)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every stored vector; the one with the smallest id of each component is kept."""
    return link_vectors(read_corpus(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
