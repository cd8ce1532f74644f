"""Strict parsing of text fields.

The feed carries numbers as JSON numbers or as text, timestamps as text, and
flags that must be told apart from look-alike strings. These helpers accept
exactly the documented forms and give NULL for anything else, so one bad
field never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# yyyy-MM-dd HH:mm:ss with an optional fraction of one to six digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# The wire format of observation times.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def to_double(text: Column) -> Column:
    """The number in ``text``, or NULL when it is not a plain decimal number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """The integer in ``text``, or NULL when it is not integer text or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_timestamp_utc(text: Column) -> Column:
    """A UTC timestamp from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text; NULL otherwise.

    The session time zone must be UTC (see ``fleetgrid.session.prepare``).
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def hour_of(ts: Column) -> Column:
    """The UTC hour a timestamp falls in."""
    return F.date_trunc("hour", ts)
