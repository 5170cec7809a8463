"""Places and running totals within groups of any size.

A plain window sends every row of a group to one task.  Here rows are dealt by range
or by blocks of places, and only one small row per range or block is read in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.staging import stored

BLOCK = 4096


def numbered(df: DataFrame, keys: list[str], order: list[str], label: str) -> DataFrame:
    """Store the rows with ``place``: their number, from 0, among the rows of their keys.

    Keys must not be null.  Nulls in ``order`` come first; equal rows are numbered in
    any order, and are dealt to several tasks if there are many.
    """
    ranges = [*keys, *order, "_tie"]
    rows = stored(df.withColumn("_tie", F.monotonically_increasing_id())
                  .repartitionByRange(*ranges).sortWithinPartitions(*ranges).drop("_tie")
                  .withColumn("_range", F.spark_partition_id())
                  .withColumn("_row", F.monotonically_increasing_id()), label)
    runs = rows.groupBy("_range", *keys).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_range", *keys, (
        F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_start"))
    return (rows.join(starts, ["_range", *keys])
            .withColumn("place", F.col("_row") - F.col("_start")).drop("_range", "_row", "_start"))


def running_totals(df: DataFrame, key: str, place: str, values: list[str]) -> DataFrame:
    """Turn each of ``values`` into its total up to and including the row's place.

    ``place`` must not repeat within a key.
    """
    rows = df.withColumn("_block", F.floor(F.col(place) / BLOCK))
    inside = Window.partitionBy(key, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, "_block").agg(*[F.sum(v).alias(v) for v in values])
    # A key's first block has nothing before it, so most keys send no row here.
    earlier = blocks.select(key, "_block", *[F.sum(v).over(before).alias(f"_{v}") for v in values]
                            ).where(F.col(f"_{values[0]}").isNotNull())
    totals = rows.select(*[F.sum(c).over(inside).alias(c) if c in values else F.col(c)
                           for c in rows.columns])
    return totals.join(earlier, [key, "_block"], "left").select(*[
        (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) if c in values else F.col(c)
        for c in df.columns])
