"""Exact time-range aggregates through calendar buckets.

Several jobs need, for each probe, an aggregate over the pings of its key
whose time lies in a range: (-inf, t] for "latest as of t", [lo, hi) for
"activity while a viewport is in effect". Joining a probe with every raw
ping of its key grows with the history, and joining hour buckets still
grows with the length of the range. Instead each ping is folded into one
bucket per calendar level (minute, hour, day, month, year, plus its own
instant as the "raw" level) in a single aggregation, and a range is read the
way a calendar is: whole years, then the months, days, hours and minutes at
its edges, and raw pings only in the partial minutes at its ends.

A bucket is used exactly when it lies wholly inside the range and its parent
at the next level does not. Such a parent holds one end of the range, so a
probe needs at most two parents per level, and each side of a range reads at
most 59 minutes, 23 hours, 30 days and 11 months plus its whole years,
however long the range is. Probes and folded buckets meet in one equi-join
on (key, level, parent): no range join or nested loop is planned, the pings
are folded in one shuffle with map-side partial aggregation, and the join
output is bounded by the groups active in those buckets, not by the number
of pings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Level codes, finest first; a level's parent is the next one. All years
# share one parent, the epoch.
LEVELS = ("raw", "minute", "hour", "day", "month", "year")
_YEAR = len(LEVELS) - 1
HOUR = LEVELS.index("hour")


def _epoch() -> Column:
    return F.lit(0).cast("timestamp")


def _step(unit: str) -> Column:
    return F.expr(f"INTERVAL 1 {unit.upper()}")


def _unit_end(unit: str, start: Column) -> Column:
    return start + _step(unit)


def _by_level(level: Column, per_level: Callable[[int], Column]) -> Column:
    expr = None
    for i in range(len(LEVELS)):
        expr = F.when(level == i, per_level(i)) if expr is None else expr.when(level == i, per_level(i))
    return expr


def fold(rows: DataFrame, keys: Sequence[str], merge: Callable[[Column], Column], top: int = _YEAR) -> DataFrame:
    """(keys..., level, parent, bucket, bucket_end, v): ``merge`` of v per bucket of every level.

    ``rows`` has the key columns, a time ``pt`` and a value ``v``; ``merge``
    (max, sum) is an ordinary aggregate, so Spark combines it map-side. The
    raw level's bucket is the instant itself. Levels above ``top`` are left
    out; ranges shorter than one of their units never read them.
    """
    keys = list(keys)
    pt = F.col("pt")
    levels = F.array(*[F.struct(F.lit(i).alias("level"),
                                (pt if i == 0 else F.date_trunc(LEVELS[i], pt)).alias("bucket"))
                       for i in range(top + 1)])
    folded = rows.select(*keys, "v", F.inline(levels)).groupBy(*keys, "level", "bucket").agg(
        merge(F.col("v")).alias("v"))
    level, bucket = F.col("level"), F.col("bucket")
    parent = _by_level(level, lambda i: _epoch() if i == _YEAR else F.date_trunc(LEVELS[i + 1], bucket))
    end = _by_level(level, lambda i: bucket + F.expr("INTERVAL 1 MICROSECOND") if i == 0
                    else _unit_end(LEVELS[i], bucket))
    return folded.select(*keys, "level", parent.alias("parent"), "bucket", end.alias("bucket_end"), "v")


def join_range(probes: DataFrame, folded: DataFrame, keys: Sequence[str], lo: Column | None,
               hi: Column, top: int = _YEAR) -> DataFrame:
    """Probe rows joined with the folded buckets that tile [lo, hi) exactly.

    ``lo`` None means no lower end. Probes with lo >= hi get no rows. Each
    probe row is expanded to its (level, parent) pairs: for each level below
    a year, the parents holding lo and the last instant before hi, unless
    that parent is itself wholly inside the range; for years, the epoch.
    ``top`` is the one that ``folded`` was made with; below a year, no range
    may hold a whole unit of the next level.
    """
    keys = list(keys)
    last = hi - F.expr("INTERVAL 1 MICROSECOND")
    live = probes if lo is None else probes.where(lo < hi)
    entries = []
    for i in range(min(top + 1, _YEAR)):
        up = LEVELS[i + 1]
        for edge in ([last] if lo is None else [lo, last]):
            parent = F.date_trunc(up, edge)
            whole = _unit_end(up, parent) <= hi
            if lo is not None:
                whole = whole & (parent >= lo)
            entries.append(F.struct(F.lit(i).alias("level"), parent.alias("parent"), whole.alias("whole")))
    if top == _YEAR:
        entries.append(F.struct(F.lit(_YEAR).alias("level"), _epoch().alias("parent"), F.lit(False).alias("whole")))
    expanded = (live.select("*", F.inline(F.array_distinct(F.array(*entries))))
                .where(~F.col("whole")).drop("whole"))
    joined = expanded.join(folded, [*keys, "level", "parent"])
    inside = F.col("bucket_end") <= hi
    if lo is not None:
        inside = inside & (F.col("bucket") >= lo)
    return joined.where(inside)


def upto(probes: DataFrame, folded: DataFrame, keys: Sequence[str], t: str = "t") -> DataFrame:
    """Probe rows joined with the folded buckets that tile (-inf, t]."""
    return join_range(probes, folded, keys, None, F.col(t) + F.expr("INTERVAL 1 MICROSECOND"))
