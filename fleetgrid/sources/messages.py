"""Position messages: JSON text on the feed topic turned into typed pings.

A message value is a JSON object with the wire keys ``id, route_tag,
direction_tag, latitude, longitude, seconds_since_report, predictable,
heading, leading_vehicle_id, a_tag, timestamp``. One ``from_json`` pass reads
every key as text (numbers keep their JSON text, so quoted numbers and plain
numbers read alike); ``predictable``, ``id`` and ``a_tag`` are read as
VARIANT so that the JSON literal ``true`` is told apart from the text "true"
and a JSON null from a missing key. A corrupt-record column
tells malformed text from an empty object.

A message is a ping when latitude, longitude and heading are numbers or
numeric text, latitude is finite and in [-90, 90), longitude is finite and
the timestamp is ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (UTC). Every other
message gets the first reason it fails, in this order: not_json, bad_time,
bad_latitude, bad_longitude, bad_heading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.functions.coords import is_finite, valid_lat, wrap_lon
from fleetgrid.functions.stages import fence
from fleetgrid.functions.text import to_double, to_int, to_timestamp_utc

WIRE_KEYS = ("id", "route_tag", "direction_tag", "latitude", "longitude", "seconds_since_report",
             "predictable", "heading", "leading_vehicle_id", "a_tag", "timestamp")
_CORRUPT = "_corrupt_record"
# Read as VARIANT: a JSON null is then told apart from a missing key, and
# the literal true from the text "true".
_VARIANT_KEYS = ("id", "a_tag", "predictable")

WIRE_SCHEMA = T.StructType(
    [T.StructField(k, T.VariantType() if k in _VARIANT_KEYS else T.StringType()) for k in WIRE_KEYS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

PING_COLUMNS = ("msg_id", "agency", "vehicle_id", "route_tag", "direction_tag", "lat", "lon",
                "heading", "seconds_since_report", "predictable", "leading_vehicle_id", "observed_at")

# What decides whether a message is a ping. The other fields are only computed where they are used.
_CHECKED = ("lat", "lon_raw", "heading", "observed_at", "reason")

REASONS = ("not_json", "bad_time", "bad_latitude", "bad_longitude", "bad_heading")


# Producers write coordinates and headings that are not finite as bare words, which JSON has no place for.
_BARE_WORD = r'("(?:latitude|longitude|heading)"\s*:\s*)[+-]?(?:NaN|Infinity|INF)\b'


def parse_wire(value: Column) -> Column:
    """struct of the wire keys as text (``predictable`` as VARIANT), plus the corrupt text.

    The parser ignores what follows the first complete value. The message is
    therefore read as a list of itself and an end mark. The mark depends on
    the text, so a message can't close the list and bring its own.
    """
    text = F.regexp_replace(value, _BARE_WORD, '$1"NaN"')
    mark = F.xxhash64(value).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"timestamp":"'), mark, F.lit('"}]')), T.ArrayType(WIRE_SCHEMA),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                          "allowNonNumericNumbers": "false"})
    return F.when((F.size(listed) == 2) & (F.get(listed, F.lit(1))["timestamp"] == mark), F.get(listed, F.lit(0)))


def with_parsed(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed ping fields and ``reason`` (NULL for a ping) to a message table.

    The input keeps all its columns. ``lon`` is wrapped into [-180, 180) and
    ``lon_raw`` keeps the longitude as given; ``is_object`` tells whether the
    value is a JSON object and ``has_keys`` whether it has both ``id`` and
    ``a_tag`` keys (null values allowed).
    """
    j = "__fg_wire"
    df = fence(messages.withColumn(j, parse_wire(F.col(value))), [j])
    w = F.col(j)
    is_object = w.isNotNull() & w[_CORRUPT].isNull()
    df = df.withColumns({
        "agency": F.try_variant_get(w["a_tag"], "$", "string"),
        "vehicle_id": F.try_variant_get(w["id"], "$", "string"),
        "is_object": is_object,
        "has_keys": w["id"].isNotNull() & w["a_tag"].isNotNull(),
        "route_tag": w["route_tag"],
        "direction_tag": w["direction_tag"],
        "lat": to_double(w["latitude"]),
        "lon_raw": to_double(w["longitude"]),
        "heading": to_double(w["heading"]),
        "seconds_since_report": to_int(w["seconds_since_report"]),
        "predictable": F.coalesce(F.to_json(w["predictable"]) == F.lit("true"), F.lit(False)),
        "leading_vehicle_id": w["leading_vehicle_id"],
        "observed_at": to_timestamp_utc(w["timestamp"]),
    }).drop(j)
    # The checks name these fields several times, so they read the computed columns.
    df = df.withColumn("reason", (F.when(~F.col("is_object"), F.lit("not_json"))
                                  .when(F.col("observed_at").isNull(), F.lit("bad_time"))
                                  .when(~valid_lat(F.col("lat")), F.lit("bad_latitude"))
                                  .when(~is_finite(F.col("lon_raw")), F.lit("bad_longitude"))
                                  .when(F.col("heading").isNull(), F.lit("bad_heading"))))
    df = fence(df, list(_CHECKED))
    return fence(df.withColumn("lon", F.when(F.col("reason").isNull(), wrap_lon(F.col("lon_raw")))), ["lon"])


def pings(messages: DataFrame) -> DataFrame:
    """Typed pings, one per usable message; re-published copies stay separate pings.

    Columns: msg_id, agency, vehicle_id, route_tag, direction_tag, lat, lon
    (wrapped), heading, seconds_since_report, predictable, leading_vehicle_id,
    observed_at, plus any extra columns named in the input besides ``value``.
    """
    extra = [c for c in messages.columns if c not in ("msg_id", "value")]
    parsed = with_parsed(messages).where(F.col("reason").isNull())
    return parsed.select(*PING_COLUMNS, *extra)


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not pings, with msg_id, reason and the input's other columns."""
    extra = [c for c in messages.columns if c not in ("msg_id", "value")]
    parsed = with_parsed(messages).where(F.col("reason").isNotNull())
    return parsed.select("msg_id", "reason", *extra)
