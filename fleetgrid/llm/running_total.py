"""Running totals over groups of any size.

A group that holds a large share of all rows is not ordered in one task: its
rows are dealt into bins by a hash of their order columns, each bin is ordered
on its own, and the bins' totals are added up in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.stages import temp_name

BIN_ROWS = 10_000


def running_total(rows: DataFrame, group: str, order: list[str], value: Column, name: str, n_rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before in the same ``group``.

    ``group`` must not be null. ``n_rows``, about the number of rows, sets the
    number of bins. The order inside a group is that of the bins, then that of
    ``order``; rows that are equal there take any order.
    """
    bin_, total, base, worth = (temp_name(x) for x in ("bin", "total", "base", "worth"))
    binned = rows.withColumn(worth, value).withColumn(bin_, F.pmod(F.xxhash64(*order), F.lit(1 + n_rows // BIN_ROWS)))
    earlier = Window.partitionBy(group).orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
    bases = (binned.groupBy(group, bin_).agg(F.sum(worth).alias(total))
             .select(group, bin_, F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(base)))
    inside = Window.partitionBy(group, bin_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (binned.join(bases, [group, bin_])
            .withColumn(name, F.col(base) + F.coalesce(F.sum(worth).over(inside), F.lit(0)))
            .drop(bin_, base, worth))
