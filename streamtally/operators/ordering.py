"""Order-dependent lookups that stay parallel when one key is huge.

A plain window ``partitionBy(key).orderBy(offset)`` sends every row of a key
to one task, so a channel partition or a word holding a third of all rows
would be processed by a single core.  These operators cut each key's offset
range into fixed-size blocks:

1. rows are hash-partitioned by (key, block) and the window runs inside each
   block, so no task holds more than one block of one key;
2. a per-block summary (one row per key and block) gives what lies before
   each block, through a window over the much smaller summary table;
3. the two are combined with a join on (key, block).

``block_rows`` is measured in offsets; the summary has one row per block, so
it shrinks by that factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20
_BLOCK = "_block"


def _with_block(df: DataFrame, order_col: str, block_rows: int) -> DataFrame:
    return df.withColumn(_BLOCK, F.floor(F.col(order_col) / F.lit(block_rows)))


def _blocked(with_block: DataFrame, keys: list[str], distinct_on: list[str] | None) -> DataFrame:
    spread = with_block.repartition(*keys, _BLOCK)
    if distinct_on:
        # Copies are identical rows, so comparing whole rows removes them;
        # the (key, block) partitioning already clusters equal rows, so
        # this needs no shuffle of its own.
        spread = spread.distinct()
    return spread


def with_prior_max(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                   out: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                   distinct_on: list[str] | None = None) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among earlier rows of the same key.

    Null for the first row of a key.  With ``distinct_on`` (the columns that
    identify a row), identical copies are removed in the same shuffle.
    """
    with_block = _with_block(df, order_col, block_rows)
    rows = _blocked(with_block, keys, distinct_on)
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(value_col).over(inside))
    # Copies do not change a maximum, so the summary is aggregated straight
    # from the input: partial maxima inside each task, one row per block.
    per_block = with_block.groupBy(*keys, _BLOCK).agg(F.max(value_col).alias("_block_max"))
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(*keys, _BLOCK, F.max("_block_max").over(earlier).alias("_before"))
    return (rows.join(before, [*keys, _BLOCK], "left")
            .withColumn(out, F.greatest("_inside", "_before"))
            .drop("_inside", "_before", _BLOCK))


def with_previous(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                  out: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                  distinct_on: list[str] | None = None) -> DataFrame:
    """Add ``out``: ``value_col`` of the previous row of the same key.

    Null for the first row of a key.  ``value_col`` must not be null.
    """
    with_block = _with_block(df, order_col, block_rows)
    rows = _blocked(with_block, keys, distinct_on)
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(order_col)
    rows = rows.withColumn("_inside", F.lag(value_col).over(inside))
    # Copies share their order value, so they do not change the last value
    # of a block; the summary is aggregated straight from the input.
    per_block = with_block.groupBy(*keys, _BLOCK).agg(
        F.max_by(value_col, order_col).alias("_block_last"))
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK)
    before = per_block.select(*keys, _BLOCK, F.lag("_block_last").over(earlier).alias("_before"))
    return (rows.join(before, [*keys, _BLOCK], "left")
            .withColumn(out, F.coalesce("_inside", "_before"))
            .drop("_inside", "_before", _BLOCK))
