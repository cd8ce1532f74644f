"""Sharding along a Hilbert curve, so that files cover small ranges of several columns.

Each metadata column is cut at its quantiles into equally full steps. The steps
are coordinates on a Hilbert curve, rows are ordered by their position on it,
and the order is cut into runs whose row counts differ by one at most. Rows
near each other on the curve are near in every column, so a filter on any of
them skips most files.

Nulls take the first step of a column. Rows at one position are ordered by a
hash, then by the key; fully equal rows are interchangeable. An empty table
gives no rows. A text that repeats may lie in several shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetgrid.functions.stages import temp_name
from fleetgrid.llm.corpus import read_corpus
from fleetgrid.llm.running_total import running_total
from fleetgrid.sources.tables import stored

BITS = 4
DIMENSIONS = ("lang", "source", "n_chars")


def curve_steps(n: int) -> list[int]:
    """The curve's orientation changes for ``n`` dimensions.

    At ``state * 2**n + corner`` lies ``place * states + next state``, where
    corner has one bit per dimension and place is the corner's turn in that
    orientation. A state is an entry corner and a direction.
    """
    size = 1 << n
    rotate = lambda x, k: (x >> k | x << (n - k)) & (size - 1)
    gray = [w ^ w >> 1 for w in range(size)]
    ones = lambda x: (~x & x + 1).bit_length() - 1  # trailing set bits
    steps = []
    for entry in range(size):
        for direction in range(n):
            for corner in range(size):
                turn = (direction + 1) % n
                place = gray.index(rotate(corner ^ entry, turn))
                start = gray[(place - 1) // 2 * 2] if place else 0
                along = ones(place if place % 2 else place - 1) % n if place else 0
                follows = (entry ^ rotate(start, (n - turn) % n)) * n + (direction + along + 1) % n
                steps.append(place * size * n + follows)
    return steps


def curve_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """The position on the Hilbert curve of a point with coordinates of ``bits`` bits."""
    n = len(coordinates)
    states, corners = (1 << n) * n, 1 << n
    steps = F.lit(curve_steps(n))
    levels = F.array(*[sum((F.shiftright(c, bit).bitwiseAND(F.lit(1)) * (1 << k) for k, c in enumerate(coordinates)),
                           F.lit(0)).cast("long") for bit in reversed(range(bits))])

    def descend(done: Column, corner: Column) -> Column:
        step = F.get(steps, ((done % states) * corners + corner).cast("int"))
        return F.floor(done / states) * (corners * states) + step

    return F.floor(F.aggregate(levels, F.lit(0).cast("long"), descend) / states)


def text_quantiles(rows: DataFrame, names: list[str], parts: int) -> dict[str, list[str]]:
    """The values of each text column that end its first, second, ... of ``parts`` equal shares of rows.

    Rows are counted per distinct value, and the counts are added up in the
    values' order, each range of values in its own task. A value with several
    shares is listed once for each; only the listed values reach the driver.
    """
    values = rows.select(F.inline(F.array(*[F.struct(F.lit(d).alias("name"), F.col(d).alias("value")) for d in names])))
    counts = values.dropna().groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Written once, so that every reader sees the same ranges.
    counts = stored(rows.sparkSession, counts.repartitionByRange("name", "value")
                    .withColumn("range", F.spark_partition_id()), "value-counts")
    whole, earlier = Window.partitionBy("name"), Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy("name", "range").agg(F.sum("n").alias("in_range"))
              .select("name", "range", F.sum("in_range").over(whole).alias("all"),
                      F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("name", "range").orderBy("value"))
    ends = (counts.join(ranges, ["name", "range"]).withColumn("upto", upto)
            .select("name", "value", F.expr(f"upto * {parts} div all").alias("share"),
                    F.expr(f"(upto - n) * {parts} div all").alias("last_share")).where("share > last_share"))
    found: dict[str, list[str]] = {d: [] for d in names}
    for r in ends.orderBy("name", "value").collect():
        found[r["name"]] += [r["value"]] * (min(r["share"], parts - 1) - r["last_share"])
    return found


def _steps(rows: DataFrame, dimensions: tuple[str, ...], bits: int) -> tuple[int, list[Column]]:
    """The row count and each dimension's step, from quantiles of the whole table."""
    texts = [d for d in dimensions if isinstance(rows.schema[d].dataType, StringType)]
    numbers = [d for d in dimensions if d not in texts]
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    n, *found = rows.select(F.count(F.lit(1)), *[F.percentile_approx(F.col(d).cast("double"), shares, 10_000) for d in numbers]).first()
    cuts = dict(zip(numbers, found)) | (text_quantiles(rows, texts, 1 << bits) if texts else {})
    steps = [sum((F.when(F.col(d) >= F.lit(cut), 1).otherwise(0) for cut in cuts[d] or []), F.lit(0)) for d in dimensions]
    return n, steps


def shard_rows(rows: DataFrame, shards: int, key: str = "doc_id", dimensions: tuple[str, ...] = DIMENSIONS,
               bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless position in the shard, to ``rows``."""
    rows = rows.drop("shard", "slot")
    n, steps = _steps(rows, dimensions, bits)
    place, within, before, rank = (temp_name(x) for x in ("place", "within", "before", "rank"))
    placed = rows.withColumn(place, curve_index(steps, bits))
    # One row for each position on the curve, whatever the size of the table.
    earlier = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy(place).count().select(place, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    ranked = (running_total(placed, place, [key], F.lit(1), within, n).join(bases, place)
              .withColumn(rank, F.col(before) + F.col(within)))
    shard = F.expr(f"({rank} * {shards}) div {max(n, 1)}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col(rank) - first)
            .drop(place, within, before, rank))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder for each shard; large shards are split into files along the curve."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", *DIMENSIONS, (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(documents, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
