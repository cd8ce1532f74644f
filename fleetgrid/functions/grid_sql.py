"""The grid rules (geohash cells, Z-order keys) as DuckDB SQL text, for independent statements of the grid jobs.

The Spark jobs encode cells with column expressions; tests restate each job
in plain SQL over the same tables and compare the results row by row. These
helpers write the cell rules of ``fleetgrid.functions.geohash`` directly
from their definition: 30-bit grid coordinates x (longitude) and y
(latitude), bits interleaved from the top with longitude first, five bits
per character of the alphabet.
"""

from __future__ import annotations

from fleetgrid.functions.geohash import ALPHABET, MAX_LEN

BITS = 30


def wrap_lon(lon: str) -> str:
    """Longitude moved into [-180, 180) by whole turns of 360 degrees."""
    moved = f"({lon} - 360.0 * floor(({lon} + 180.0) / 360.0))"
    fixed = (f"CASE WHEN {moved} >= 180.0 THEN {moved} - 360.0 WHEN {moved} < -180.0 THEN {moved} + 360.0 "
             f"ELSE {moved} END")
    return f"(CASE WHEN {lon} >= -180.0 AND {lon} < 180.0 THEN {lon} ELSE {fixed} END)"


def usable(lat: str, lon: str) -> str:
    """True when (lat, lon) has a cell: both finite, latitude in [-90, 90)."""
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND isfinite({lat}) AND isfinite({lon}) "
            f"AND {lat} >= -90.0 AND {lat} < 90.0)")


def x30(lon: str) -> str:
    """The 30-bit column of a wrapped longitude."""
    half, top = 1 << (BITS - 1), (1 << BITS) - 1
    return f"CAST(least(floor({lon} / 180.0 * {float(half)}) + {half}, {top}) AS BIGINT)"


def y30(lat: str) -> str:
    """The 30-bit row of a latitude in [-90, 90)."""
    half, top = 1 << (BITS - 1), (1 << BITS) - 1
    return f"CAST(least(floor({lat} / 90.0 * {float(half)}) + {half}, {top}) AS BIGINT)"


def _bit(x: str, y: str, i: int) -> str:
    """Bit i (from the top) of the interleaved code: even bits from x, odd from y."""
    src = x if i % 2 == 0 else y
    return f"(({src} >> {BITS - 1 - i // 2}) & 1)"


def cell12(x: str, y: str) -> str:
    """The length-12 cell of 30-bit coordinates x, y as text."""
    chars = []
    for k in range(MAX_LEN):
        value = " | ".join(f"({_bit(x, y, 5 * k + b)} << {4 - b})" for b in range(5))
        chars.append(f"substr('{ALPHABET}', CAST({value} AS INTEGER) + 1, 1)")
    return "(" + " || ".join(chars) + ")"


def decode_x30(cell: str) -> str:
    """The 30-bit column of a valid cell padded with '0' to twelve characters."""
    return _decode(cell, 0)


def decode_y30(cell: str) -> str:
    """The 30-bit row of a valid cell padded with '0' to twelve characters."""
    return _decode(cell, 1)


def _decode(cell: str, parity: int) -> str:
    padded = f"rpad({cell}, {MAX_LEN}, '0')"
    terms = []
    for j in range(BITS):
        i = 2 * j + parity
        char = f"(instr('{ALPHABET}', substr({padded}, {i // 5 + 1}, 1)) - 1)"
        terms.append(f"(CAST(({char} >> {4 - i % 5}) & 1 AS BIGINT) << {BITS - 1 - j})")
    return "(" + " | ".join(terms) + ")"


def nx(length: str) -> str:
    return f"CAST(floor(({length} * 5 + 1) / 2) AS INTEGER)"


def ny(length: str) -> str:
    return f"CAST(floor({length} * 5 / 2) AS INTEGER)"


def bounds(x_30: str, y_30: str, length: str) -> dict[str, str]:
    """south, west, north, east, lat, lon, lat_err, lon_err of the enclosing cell of a length."""
    bx, by = nx(length), ny(length)
    x = f"CAST({x_30} >> ({BITS} - {bx}) AS DOUBLE)"
    y = f"CAST({y_30} >> ({BITS} - {by}) AS DOUBLE)"
    height = f"(180.0 / pow(2.0, {by}))"
    width = f"(360.0 / pow(2.0, {bx}))"
    south = f"({y} * 180.0 / pow(2.0, {by}) - 90.0)"
    west = f"({x} * 360.0 / pow(2.0, {bx}) - 180.0)"
    return {
        "south": south, "west": west,
        "north": f"({south} + {height})", "east": f"({west} + {width})",
        "lat": f"({south} + {height} / 2)", "lon": f"({west} + {width} / 2)",
        "lat_err": f"({height} / 2)", "lon_err": f"({width} / 2)",
    }


def interleave64(x: str, y: str) -> str:
    """The unsigned 64-bit key (HUGEINT) of 32-bit x, y: bits from the top, x first in each pair."""
    terms = []
    for j in range(32):
        terms.append(f"(CAST(({x} >> {31 - j}) & 1 AS HUGEINT) << {63 - 2 * j})")
        terms.append(f"(CAST(({y} >> {31 - j}) & 1 AS HUGEINT) << {62 - 2 * j})")
    return f"({' + '.join(terms)})"


def zx32(lon: str) -> str:
    """The 32-bit Z-order column of a wrapped longitude."""
    return f"CAST(least(floor(({lon} + 180.0) / 360.0 * {float(1 << 32)}), {(1 << 32) - 1}) AS BIGINT)"


def zy32(lat: str) -> str:
    """The 32-bit Z-order row of a latitude in [-90, 90)."""
    return f"CAST(least(floor(({lat} + 90.0) / 180.0 * {float(1 << 32)}), {(1 << 32) - 1}) AS BIGINT)"


def zkey(lat: str, lon: str) -> str:
    """The signed 64-bit Z-order key of a usable point (wrapped longitude).

    x and y are 32-bit; bits interleave from the top with x in the higher
    bit of each pair; the unsigned key minus 2^63 is the signed key.
    """
    return f"CAST({interleave64(zx32(lon), zy32(lat))} - {1 << 63} AS BIGINT)"


def neighbor_cell(x_30: str, y_30: str, length: str, dx: int, dy: int) -> str:
    """The same-length cell at (x + dx mod 2^nx, y + dy), or NULL beyond a pole."""
    bx, by = nx(length), ny(length)
    x = f"(({x_30} >> ({BITS} - {bx})) + {dx} + (1 << {bx})) % (1 << {bx})"
    y = f"(({y_30} >> ({BITS} - {by})) + {dy})"
    cell = cell12(f"(({x}) << ({BITS} - {bx}))", f"(({y}) << ({BITS} - {by}))")
    return f"CASE WHEN {y} >= 0 AND {y} < (1 << {by}) THEN substr({cell}, 1, {length}) END"


def great_circle_m(lat1: str, lon1: str, lat2: str, lon2: str, radius: float) -> str:
    """Metres along the great circle between two points."""
    half = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
            f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"(2 * {radius} * asin(sqrt(least({half}, 1.0))))"
