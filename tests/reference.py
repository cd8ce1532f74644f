"""Plain-Python statements of the grid rules, used as brute-force references in tests."""

from __future__ import annotations

import math

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def wrap(lon: float) -> float:
    while lon >= 180.0:
        lon -= 360.0
    while lon < -180.0:
        lon += 360.0
    return lon


def usable(lat, lon) -> bool:
    return (lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon)
            and -90.0 <= lat < 90.0)


def encode(lat: float, lon: float, length: int = 12) -> str | None:
    if not usable(lat, lon):
        return None
    lon = wrap(lon)
    bits = 5 * length
    nx, ny = (bits + 1) // 2, bits // 2
    x = min(math.floor(lon / 180.0 * 2 ** (nx - 1)) + 2 ** (nx - 1), 2 ** nx - 1)
    y = min(math.floor(lat / 90.0 * 2 ** (ny - 1)) + 2 ** (ny - 1), 2 ** ny - 1)
    code = 0
    for i in range(bits):
        if i % 2 == 0:
            bit = x >> (nx - 1 - i // 2) & 1
        else:
            bit = y >> (ny - 1 - i // 2) & 1
        code = code << 1 | bit
    return "".join(ALPHABET[code >> (5 * (length - 1 - k)) & 31] for k in range(length))


def encode_bisect(lat: float, lon: float, length: int = 12) -> str:
    """Encoding by interval halving, the classic description of the grid."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    lon = wrap(lon)
    bits = []
    for i in range(5 * length):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                bits.append(1)
                lon_lo = mid
            else:
                bits.append(0)
                lon_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
    out = []
    for k in range(length):
        v = 0
        for b in bits[5 * k:5 * k + 5]:
            v = v << 1 | b
        out.append(ALPHABET[v])
    return "".join(out)


def decode_xy(cell: str):
    bits = 5 * len(cell)
    code = 0
    for ch in cell:
        code = code << 5 | ALPHABET.index(ch)
    x = y = 0
    for i in range(bits):
        bit = code >> (bits - 1 - i) & 1
        if i % 2 == 0:
            x = x << 1 | bit
        else:
            y = y << 1 | bit
    return x, y, (bits + 1) // 2, bits // 2


def encode_xy(x: int, y: int, nx: int, ny: int, length: int) -> str:
    code = 0
    for i in range(5 * length):
        if i % 2 == 0:
            bit = x >> (nx - 1 - i // 2) & 1
        else:
            bit = y >> (ny - 1 - i // 2) & 1
        code = code << 1 | bit
    return "".join(ALPHABET[code >> (5 * (length - 1 - k)) & 31] for k in range(length))


OFFSETS = [(-1, 0), (1, 0), (-1, 1), (0, 1), (1, 1), (-1, -1), (0, -1), (1, -1)]


def neighbors(cell: str) -> dict[int, str]:
    x, y, nx, ny = decode_xy(cell)
    out = {}
    for pos, (dx, dy) in enumerate(OFFSETS):
        yy = y + dy
        if 0 <= yy < 2 ** ny:
            out[pos] = encode_xy((x + dx) % 2 ** nx, yy, nx, ny, len(cell))
    return out


def zkey(lat: float, lon: float) -> int | None:
    if not usable(lat, lon):
        return None
    lon = wrap(lon)
    x = min(math.floor((lon + 180.0) / 360.0 * 2 ** 32), 2 ** 32 - 1)
    y = min(math.floor((lat + 90.0) / 180.0 * 2 ** 32), 2 ** 32 - 1)
    key = 0
    for i in range(31, -1, -1):
        key = key << 2 | (x >> i & 1) << 1 | (y >> i & 1)
    return key - 2 ** 63


def search_ranges(zk: int, bits: int | None):
    b = 50 if bits is None else bits
    if b < 0 or b > 64:
        return []
    if b <= 2:
        return [(None, None)]
    key = zk + 2 ** 63
    cell = key >> (64 - b)
    bx, by = (b + 1) // 2, b // 2
    cx = cy = 0
    for i in range(b):
        bit = cell >> (b - 1 - i) & 1
        if i % 2 == 0:
            cx = cx << 1 | bit
        else:
            cy = cy << 1 | bit
    cells = []
    for dx, dy in OFFSETS + [(0, 0)]:
        yy = cy + dy
        if not 0 <= yy < 2 ** by:
            continue
        xx = (cx + dx) % 2 ** bx
        c = 0
        for i in range(b):
            if i % 2 == 0:
                bit = xx >> (bx - 1 - i // 2) & 1
            else:
                bit = yy >> (by - 1 - i // 2) & 1
            c = c << 1 | bit
        cells.append(c)
    width = 2 ** (64 - b)
    ranges = []
    for c in sorted(cells):
        lo, hi = c * width, (c + 1) * width
        if ranges and ranges[-1][1] == lo:
            ranges[-1][1] = hi
        else:
            ranges.append([lo, hi])
    return [(None if lo == 0 else lo - 2 ** 63, None if hi == 2 ** 64 else hi - 2 ** 63) for lo, hi in ranges]
