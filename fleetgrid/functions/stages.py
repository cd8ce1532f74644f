"""Staged column building.

Bit interleaving names its input several times. Building it as one nested
expression repeats whole sub-trees and can exceed the 64 KB limit of a
generated method. Adding intermediate columns in separate projections keeps
each expression small; Catalyst does not merge projections when that would
repeat non-trivial expressions, and all stages still run in one
whole-stage-codegen pipeline.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_counter = itertools.count()


def temp_name(label: str) -> str:
    return f"__fg_{label}_{next(_counter)}"


def staged(df: DataFrame, *stages: dict[str, Column], drop: list[str] | None = None) -> DataFrame:
    """Add each stage's columns in its own projection, drop ``drop``, fence the last stage."""
    for stage in stages:
        df = df.withColumns(stage)
    if drop:
        df = df.drop(*drop)
    return fence(df, list(stages[-1])) if stages else df


def fence(df: DataFrame, names: list[str]) -> DataFrame:
    """Pass the computed columns ``names`` through a one-row ``inline``.

    Catalyst pushes filters below projections by substituting the column's
    defining expression, which would evaluate an expensive column (a JSON
    parse, a grid code) once in the filter and again in the projection.
    Predicates on generator output stay above the generator, so after the
    fence every filter reads the computed value. Predicates on the other
    columns still move down to the scan.
    """
    order = df.columns
    others = [c for c in order if c not in names]
    packed = F.array(F.struct(*[F.col(n) for n in names]))
    return df.select(*others, F.inline(packed)).select(*order)
