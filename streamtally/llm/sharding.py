"""Balanced shards of whole groups, cut from one fixed order.

Copies of a text form a group that is never split.  Groups are ordered by the
hash of their text, and a shard is a contiguous run of groups.  The cuts make the
largest shard as small as any such cuts can: a search over shard capacities finds
the smallest that a greedy filling meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.staging import stored
from streamtally.sources.tables import read_table

TRIED_AT_ONCE = 31
NUMBERING_CELLS = 1024


def group_ends(sized: DataFrame) -> DataFrame:
    """For each group, in hash order, its size and the total size up to its end.

    ``sized`` has ``digest`` (hex) and ``size``.  Running totals are taken within
    4,096 ranges of the digest, and over the ranges' sums, so that no task sorts
    more than one range.
    """
    groups = sized.groupBy("digest").agg(F.sum("size").alias("group_size")).withColumn(
        "block", F.substring("digest", 1, 3))
    within = Window.partitionBy("block").orderBy("digest")
    ends = groups.withColumn("within", F.sum("group_size").over(within))
    before = (groups.groupBy("block").agg(F.sum("group_size").alias("block_size"))
              .withColumn("before", F.sum("block_size").over(Window.orderBy("block"))
                          - F.col("block_size")))
    return ends.join(F.broadcast(before), "block").select(
        "digest", "group_size", (F.col("before") + F.col("within")).alias("end"))


def _fill(ends: DataFrame, capacities: list[int], total: int, largest: int,
          shards: int) -> list[list[int]]:
    """Where greedy filling ends each shard, for several capacities at once."""
    cuts = [[0] for _ in capacities]
    for _ in range(shards):
        reach = [min(total, done[-1] + c) for done, c in zip(cuts, capacities)]
        # The last end within reach lies less than one group before it.
        near = ends.where(F.col("end").between(min(reach) - largest, max(reach)))
        found = near.agg(*[F.max(F.when(F.col("end") <= r, F.col("end"))) for r in reach]).first()
        for done, end in zip(cuts, found):
            done.append(max(done[-1], end or 0))
    return cuts


def best_cuts(ends: DataFrame, shards: int) -> list[int]:
    """Running totals at which the shards end, for the smallest feasible capacity."""
    total, largest = ends.agg(F.max("end"), F.max("group_size")).first()
    if total is None:
        return [0] * shards
    # One group more than an equal share always suffices.
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    cuts = None
    while cuts is None or low < high:
        step = max(1, -(-(high - low) // TRIED_AT_ONCE))
        tried = sorted({*range(low, high, step), high})
        filled = _fill(ends, tried, total, largest, shards)
        first = next(i for i, done in enumerate(filled) if done[-1] == total)
        cuts, high = filled[first][1:], tried[first]
        low = tried[first - 1] + 1 if first else high
    return cuts


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into shards of nearly equal bytes, copies together.

    A row's size is its text's UTF-8 bytes plus 1; null counts as empty.  Returns
    doc_id, size, text_crc32, shard and slot, a gapless number within the shard.
    Repeated rows get a slot each.  Shards may stay empty when there are fewer
    groups than shards.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.sha2(text, 256).alias("digest"),
                              F.monotonically_increasing_id().alias("row_no")), "shard-rows")
    ends = stored(group_ends(rows), "group-ends")
    cuts = best_cuts(ends, shards)
    last = {r["end"]: r["digest"] for r in ends.where(F.col("end").isin(cuts)).collect()}
    shard = sum((F.when(F.col("digest") > last[c], 1).otherwise(0) for c in cuts[:-1] if c in last),
                F.lit(0))
    dealt = rows.withColumn("shard", shard.cast("int")).withColumn(
        "cell", F.pmod(F.xxhash64("row_no"), F.lit(NUMBERING_CELLS)))
    # Rows are numbered within cells of a shard, which split any group evenly.
    before = (dealt.groupBy("shard", "cell").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
        - F.col("count")).drop("count"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "row_no"))
    return (dealt.withColumn("place", place).join(F.broadcast(before), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
