"""Bit interleaving as Spark column expressions.

Geohash cells and Z-order keys interleave the bits of two integer
coordinates. Spark has no bit-deposit function, so the bits are spread as
binary text: ``bin`` and ``lpad`` give fixed-width binary digits,
``regexp_replace`` inserts a zero after (or before) every digit, and ``conv``
reads the result back as a number. Every input is named exactly once, so the
expression stays small even when Catalyst inlines it into pushed-down filters
or join conditions, and it runs entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(n) -> Column:
    return n if isinstance(n, Column) else F.lit(n)


def shl(v: Column, n) -> Column:
    """v << n; n may be an int or a column."""
    return F.call_function("shiftleft", v, _num(n))


def shru(v: Column, n) -> Column:
    """Logical (unsigned) v >>> n; n may be an int or a column."""
    return F.call_function("shiftrightunsigned", v, _num(n))


def binary_digits(v: Column, width: int) -> Column:
    """The low ``width`` bits of a non-negative value as binary text, zero-padded."""
    return F.lpad(F.bin(v), width, "0")


def from_binary(digits: Column) -> Column:
    """A BIGINT from up to 64 binary digits (64 digits starting with 1 read as negative)."""
    return F.conv(digits, 2, -10).cast("bigint")


def interleave(hi: Column, lo: Column, width: int = 32) -> Column:
    """2*width-bit value whose odd bits come from ``hi`` and even bits from ``lo``.

    Both inputs must be in [0, 2^width). The higher bit of each pair is
    ``hi``'s, so the result's top bit is ``hi``'s top bit.
    """
    h = F.regexp_replace(binary_digits(hi, width), "(.)", "$10")
    low = F.regexp_replace(binary_digits(lo, width), "(.)", "0$1")
    return from_binary(h).bitwiseOR(from_binary(low))


def pair_digits(code: Column, width: int = 64) -> Column:
    """The binary text of a ``width``-bit code (two's complement for 64 bits)."""
    return F.lpad(F.bin(code), width, "0")


def odd_digits(digits: Column) -> Column:
    """Every first digit of each pair: the ``hi`` bits of an interleaved code."""
    return F.regexp_replace(digits, "(.).", "$1")


def even_digits(digits: Column) -> Column:
    """Every second digit of each pair: the ``lo`` bits of an interleaved code."""
    return F.regexp_replace(digits, ".(.)", "$1")
