"""Geohash cells as Spark DataFrame transforms and column expressions.

A cell of length p (1 to 12) has 5p bits that alternate between the axes,
longitude first: nx = ceil(5p/2) longitude bits and ny = floor(5p/2) latitude
bits. With the longitude wrapped into [-180, 180),
x = floor(lon/180 * 2^(nx-1)) + 2^(nx-1) and y = floor(lat/90 * 2^(ny-1)) +
2^(ny-1). Each group of 5 bits is one character of the base-32 alphabet below.
Encoding happens once at length 12; shorter cells are exact prefixes, which
``substring`` takes for free.

Invalid input (null, NaN or infinite coordinates, latitude outside [-90, 90))
gives a NULL cell rather than an error, so a bad row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.bits import even_digits, interleave, odd_digits, shl
from fleetgrid.functions.coords import is_finite, valid_lat, wrap_lon
from fleetgrid.functions.stages import staged, temp_name

# The geohash base-32 alphabet: digits, then lower-case letters without a, i, l, o.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Spark's own base-32 digits as conv() writes them, and as it reads them.
_CONV_OUT = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_CONV_IN = "0123456789abcdefghijklmnopqrstuv"
MAX_LEN = 12
VALID_CELL_PATTERN = r"^[0-9b-hjkmnp-z]{1,12}\z"

# Neighbour slots 0-7 are W, E, NW, N, NE, SW, S, SE as (dx, dy); slot 8 is the cell itself.
NEIGHBOR_OFFSETS = [(-1, 0), (1, 0), (-1, 1), (0, 1), (1, 1), (-1, -1), (0, -1), (1, -1)]
SELF_POS = 8


def code_to_text(code60: Column) -> Column:
    """Twelve characters from a 60-bit interleaved code."""
    return F.translate(F.lpad(F.conv(code60, 10, 32), MAX_LEN, "0"), _CONV_OUT, ALPHABET)


def xy_to_cell(x30: Column, y30: Column) -> Column:
    """The length-12 cell of 30-bit grid coordinates (longitude x, latitude y)."""
    return code_to_text(interleave(x30, y30, 30))


def with_cell12(df: DataFrame, lat: str, lon: str, out: str = "cell12") -> DataFrame:
    """Add the length-12 cell of (lat, lon); NULL when the point is unusable.

    Cells of any shorter length are ``prefix(out, p)``.
    """
    w = temp_name("w")
    top = (1 << 30) - 1
    x = F.least(F.floor(F.col(w) / F.lit(180.0) * F.lit(float(1 << 29))) + F.lit(1 << 29), F.lit(top))
    y = F.least(F.floor(F.col(lat) / F.lit(90.0) * F.lit(float(1 << 29))) + F.lit(1 << 29), F.lit(top))
    return staged(
        df,
        {w: F.when(valid_lat(F.col(lat)) & is_finite(F.col(lon)), wrap_lon(F.col(lon)))},
        {out: F.when(F.col(w).isNotNull(), xy_to_cell(x, y))},
        drop=[w],
    )


def prefix(cell12: Column, length: int | Column) -> Column:
    """The enclosing cell of the given length (1-12) of a length-12 cell."""
    if isinstance(length, int):
        if not 1 <= length <= MAX_LEN:
            raise ValueError(f"cell length must be 1 to {MAX_LEN}, got {length}")
        return F.substring(cell12, 1, length)
    return F.substr(cell12, F.lit(1), length)


def is_valid(cell: Column) -> Column:
    """True for a cell of 1-12 characters, all from the alphabet (case matters)."""
    return F.coalesce(cell.rlike(VALID_CELL_PATTERN) & (F.length(cell) <= MAX_LEN), F.lit(False))


def validation_reason(cell: Column) -> Column:
    """The first reason a saved cell is unusable, or NULL when it is valid."""
    return (F.when(cell.isNull(), F.lit("null"))
            .when(F.length(cell) == 0, F.lit("empty"))
            .when(F.length(cell) > MAX_LEN, F.lit("too_long"))
            .when(~cell.rlike(VALID_CELL_PATTERN), F.lit("bad_character")))


def with_xy(df: DataFrame, cell: str, out: str = "xy") -> DataFrame:
    """Add struct(x, y, nx, ny): the cell's column and row on its own grid.

    NULL for an invalid cell.
    """
    digits = temp_name("digits")
    p = F.length(F.col(cell))
    raw = F.lpad(F.conv(F.translate(F.col(cell), ALPHABET, _CONV_IN), 32, 2), p * 5, "0")
    nx = F.floor((p * 5 + 1) / 2).cast("int")
    ny = F.floor(p * 5 / 2).cast("int")
    return staged(
        df,
        {digits: F.when(is_valid(F.col(cell)), F.rpad(raw, 60, "0"))},
        {out: F.when(F.col(digits).isNotNull(), F.struct(
            F.conv(F.substr(odd_digits(F.col(digits)), F.lit(1), nx), 2, 10).cast("bigint").alias("x"),
            F.conv(F.substr(even_digits(F.col(digits)), F.lit(1), ny), 2, 10).cast("bigint").alias("y"),
            nx.alias("nx"), ny.alias("ny")))},
        drop=[digits],
    )


def bounds(xy: Column) -> Column:
    """struct(south, west, north, east, lat, lon, lat_err, lon_err) of a decoded cell.

    south = y*180/2^ny - 90, west = x*360/2^nx - 180; the centre adds half
    the cell's height and width, which are also the error margins.
    """
    height = F.lit(180.0) / F.pow(F.lit(2.0), xy["ny"])
    width = F.lit(360.0) / F.pow(F.lit(2.0), xy["nx"])
    south = xy["y"].cast("double") * F.lit(180.0) / F.pow(F.lit(2.0), xy["ny"]) - F.lit(90.0)
    west = xy["x"].cast("double") * F.lit(360.0) / F.pow(F.lit(2.0), xy["nx"]) - F.lit(180.0)
    return F.when(xy.isNotNull(), F.struct(
        south.alias("south"), west.alias("west"),
        (south + height).alias("north"), (west + width).alias("east"),
        (south + height / 2).alias("lat"), (west + width / 2).alias("lon"),
        (height / 2).alias("lat_err"), (width / 2).alias("lon_err"),
    ))


def with_bounds(df: DataFrame, cell: str, out: str = "bounds") -> DataFrame:
    """Add the bounds struct of ``cell`` (see ``bounds``)."""
    xy = temp_name("xy")
    return staged(with_xy(df, cell, xy), {out: bounds(F.col(xy))}, drop=[xy])


def with_neighbors(df: DataFrame, cell: str, out: str = "neighbors",
                   include_self: bool = False) -> DataFrame:
    """Add array<struct<pos, member>>: the cell's neighbours in slot order.

    Columns wrap around the antimeridian; slots beyond a pole are left out.
    With ``include_self`` the cell itself follows in slot 8.
    """
    xy = temp_name("xy")
    df = with_xy(df, cell, xy)
    g = F.col(xy)
    cols = shl(F.lit(1).cast("bigint"), g["nx"])
    rows = shl(F.lit(1).cast("bigint"), g["ny"])
    length = F.length(F.col(cell))
    items = []
    for i, (dx, dy) in enumerate(NEIGHBOR_OFFSETS):
        x2 = F.pmod(g["x"] + F.lit(dx), cols)
        y2 = g["y"] + F.lit(dy)
        member = F.substr(xy_to_cell(shl(x2, F.lit(30) - g["nx"]), shl(y2, F.lit(30) - g["ny"])), F.lit(1), length)
        ok = g.isNotNull() & (y2 >= 0) & (y2 < rows)
        items.append(F.struct(F.lit(i).alias("pos"), F.when(ok, member).alias("member")))
    if include_self:
        items.append(F.struct(F.lit(SELF_POS).alias("pos"), F.when(g.isNotNull(), F.col(cell)).alias("member")))
    return staged(df, {out: F.filter(F.array(*items), lambda s: s["member"].isNotNull())}, drop=[xy])
