"""Operators on the count changelog and on consumer positions.

The wire changelog holds ``(partition_no, offset_no, key, value,
produced_at)`` with the word as UTF-8 key bytes and its running total as an
8-byte big-endian value.  A word always lands in one partition, where its
totals rise with the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions import codec
from streamtally.operators.ordering import with_previous
from streamtally.operators.text import distinct_records


def decode_changelog(changelog: DataFrame, with_time: bool = True) -> DataFrame:
    """Word and count of every distinct changelog record (and its time)."""
    columns = ["partition_no", "offset_no", "key", "value"] + (["produced_at"] if with_time else [])
    return distinct_records(changelog, columns).select(
        "partition_no", "offset_no",
        codec.decode_utf8(F.col("key")).alias("word"),
        codec.decode_long(F.col("value")).alias("count"),
        *(["produced_at"] if with_time else []),
    )


def render_records(decoded: DataFrame) -> DataFrame:
    """``word: count`` for every decoded record."""
    return decoded.select("partition_no", "offset_no",
                          codec.render_count(F.col("word"), F.col("count")).alias("line"))


def latest_per_word(decoded: DataFrame) -> DataFrame:
    """Current total per word: its record with the largest (partition, offset).

    The aggregate keeps one struct per word and task before the shuffle, so
    a word with many updates costs one row per task.
    """
    latest = F.max(F.struct("partition_no", "offset_no", "count")).alias("m")
    return decoded.groupBy("word").agg(latest).select(
        "word", F.col("m.count").alias("count"),
        F.col("m.partition_no").alias("partition_no"), F.col("m.offset_no").alias("offset_no"))


def non_rising_updates(changelog: DataFrame) -> DataFrame:
    """Updates whose total does not exceed the word's previous total.

    The previous record of a word is looked up per (partition, word) in
    offset order with the blocked window, and copies are removed in the same
    shuffle.
    """
    decoded = changelog.select(
        "partition_no", "offset_no",
        codec.decode_utf8(F.col("key")).alias("word"),
        codec.decode_long(F.col("value")).alias("count"))
    with_prev = with_previous(decoded, ["partition_no", "word"], "offset_no", "count",
                              "previous_count", distinct_on=["partition_no", "offset_no"])
    return with_prev.where(F.col("previous_count").isNotNull()
                           & (F.col("count") <= F.col("previous_count"))).select(
        "partition_no", "offset_no", "word", "count", "previous_count")


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each (group, partition) position: its latest commit by time.

    On equal commit times the larger offset wins.
    """
    latest = F.max(F.struct("committed_at", "committed_offset")).alias("m")
    return commits.groupBy("group_id", "partition_no").agg(latest).select(
        "group_id", "partition_no", F.col("m.committed_offset").alias("committed_offset"))


def partition_ends(changelog: DataFrame) -> DataFrame:
    """One past the largest offset of each changelog partition."""
    return changelog.groupBy("partition_no").agg(
        (F.max("offset_no") + F.lit(1)).alias("end_offset"))


def consumer_lag(commits: DataFrame, changelog: DataFrame) -> DataFrame:
    """Position, partition end and lag of every group on every committed partition."""
    ends = partition_ends(changelog)
    return committed_positions(commits).join(ends, "partition_no", "left").select(
        "group_id", "partition_no", "committed_offset",
        F.coalesce("end_offset", F.lit(0)).cast("long").alias("end_offset"),
    ).withColumn("lag", F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)))


def compact(changelog: DataFrame, commits: DataFrame) -> DataFrame:
    """The changelog without outdated totals that every group has read.

    Kept are each key's last record in its partition, and all records from the
    smallest position of the groups that committed there.  Last records come from
    an aggregate, so a key with many updates costs one row per task.
    """
    floors = committed_positions(commits).groupBy("partition_no").agg(
        F.min("committed_offset").alias("_floor"))
    unread = (distinct_records(changelog).join(floors, "partition_no")
              .where(F.col("offset_no") >= F.col("_floor")))
    last = changelog.groupBy("partition_no", "key").agg(
        F.max(F.struct("offset_no", "value", "produced_at")).alias("m"))
    read = (last.select("partition_no", "m.offset_no", "key", "m.value", "m.produced_at")
            .join(floors, "partition_no", "left")
            .where(F.col("_floor").isNull() | (F.col("offset_no") < F.col("_floor"))))
    return unread.unionByName(read).select("partition_no", "offset_no", "key", "value", "produced_at")


def read_from_position(changelog: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records at or after ``group_id``'s committed position, decoded and rendered.

    A partition without a commit from the group is read from offset 0.
    """
    positions = committed_positions(commits.where(F.col("group_id") == F.lit(group_id))).select(
        "partition_no", F.col("committed_offset").alias("_position"))
    decoded = decode_changelog(changelog, with_time=False)
    return (decoded.join(positions, "partition_no", "left")
            .where(F.col("offset_no") >= F.coalesce("_position", F.lit(0)))
            .select(F.lit(group_id).alias("group_id"), "partition_no", "offset_no", "word", "count",
                    codec.render_count(F.col("word"), F.col("count")).alias("line")))


def next_positions(read: DataFrame, group_id: str) -> DataFrame:
    """Commit rows for the positions after the records just read."""
    return read.groupBy("partition_no").agg(
        (F.max("offset_no") + F.lit(1)).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "partition_no", "committed_offset",
        F.current_timestamp().alias("committed_at"))


def merge_totals(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add source counts to target counts by word; a missing side counts 0."""
    return (target.select("word", F.col("count").alias("_t"))
            .join(source.select("word", F.col("count").alias("_s")), "word", "full_outer")
            .select("word", (F.coalesce("_t", F.lit(0)) + F.coalesce("_s", F.lit(0)))
                    .cast("long").alias("count")))
