"""Wire format of channel records, as whole-column expressions.

Keys are UTF-8 strings; counts are 8-byte big-endian two's-complement
integers.  Both directions are built-in expressions, so encoding and
decoding a whole changelog runs without any Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_utf8(col: Column) -> Column:
    return F.encode(col, "UTF-8")


def decode_utf8(col: Column) -> Column:
    return F.decode(col, "UTF-8")


def encode_long(col: Column) -> Column:
    """A bigint as 8 big-endian bytes (``hex`` of a negative long is its
    two's-complement form)."""
    return F.unhex(F.lpad(F.hex(col.cast("long")), 16, "0"))


def decode_long(col: Column) -> Column:
    """8 big-endian bytes as a signed bigint; any other length fails the job."""
    value = F.conv(F.hex(col), 16, -10).cast("long")
    return F.when(col.isNull(), F.lit(None).cast("long")).when(
        F.length(col) != 8,
        F.raise_error(F.concat(F.lit("count value is not 8 bytes long: "), F.hex(col))),
    ).otherwise(value)


def render_count(word: Column, count: Column) -> Column:
    """``word: count`` with nulls printed as ``null``."""
    return F.concat(
        F.coalesce(word, F.lit("null")), F.lit(": "),
        F.coalesce(count.cast("string"), F.lit("null")))
