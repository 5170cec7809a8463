"""Seeded uniform draws that depend only on (seed, column, id).

A draw is the first 13 hex digits (52 bits) of
``md5("<seed>:<column>:<id>")``.  Because it is a pure function of the row
id, a regenerated partition (after a lost executor) gives the same rows, and
the output does not change with the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_BITS = 52
DRAW_RANGE = float(1 << DRAW_BITS)


def draw(seed: int, column: str, row_id: Column) -> Column:
    """A uniform integer in [0, 2**52)."""
    text = F.concat(F.lit(f"{seed}:{column}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def uniform_int(seed: int, column: str, row_id: Column, lo: Column, hi: Column) -> Column:
    """A uniform integer in the closed range [lo, hi]."""
    return lo + F.pmod(draw(seed, column, row_id), hi - lo + F.lit(1))


def uniform_double(seed: int, column: str, row_id: Column, upper: float) -> Column:
    """A uniform double in [0, upper)."""
    return draw(seed, column, row_id).cast("double") / F.lit(DRAW_RANGE) * F.lit(float(upper))
