"""Durable channels between jobs.

A channel is a folder of Parquet files that producers append to and that
batch or streaming readers consume with a declared schema.  A channel fed by
a streaming job is owned by that job: its readers see the files listed in
the job's commit log, so a restarted job never publishes a record twice.
Channels with several batch producers use plain appends instead.

Two further layouts support replay-safe publishing:

* ``write_batch`` puts micro-batch ``N`` in ``<root>/batch_id=N`` and skips a
  batch whose folder is already committed, so a replayed micro-batch adds
  nothing.
* ``VersionedTable`` keeps numbered, committed versions of a table for
  merges (upserts) that rewrite it; readers always see the newest
  committed version.

Nothing here deletes or overwrites files: a failed attempt leaves at most an
uncommitted folder, which readers ignore and later attempts do not reuse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions import codec
from streamtally.sources import fs

COMMIT_MARKER = "_SUCCESS"


def append_records(df: DataFrame, channel: str) -> None:
    """Batch append of records to a channel folder."""
    df.write.mode("append").parquet(channel)


def read_channel(spark: SparkSession, channel: str, schema: T.StructType) -> DataFrame:
    """Batch read of everything committed to a channel."""
    return spark.read.schema(schema).parquet(channel)


def stream_channel(spark: SparkSession, channel: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a channel from its earliest record.

    The limits bound a micro-batch, so that a long backlog is worked off in parts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(channel)


def kafka_text_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The text channel read from a Kafka topic, in the text-records layout.

    Needs the Kafka connector on the classpath; every other job in the
    library takes the resulting DataFrame unchanged.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .load())
    return raw.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        codec.decode_utf8(F.col("key")).alias("record_key"),
        codec.decode_utf8(F.col("value")).alias("value"),
        F.lit("kafka").alias("producer"),
        F.col("timestamp").alias("produced_at"),
    )


def kafka_records(df: DataFrame, key: str | None, value: str, long_value: bool = False) -> DataFrame:
    """Project rows to Kafka's ``key, value`` binary layout.

    Strings are written as UTF-8; with ``long_value`` the value is a bigint
    written as 8 big-endian bytes (the count changelog's wire form).
    """
    key_col = codec.encode_utf8(F.col(key)) if key else F.lit(None).cast("binary")
    value_col = codec.encode_long(F.col(value)) if long_value else codec.encode_utf8(F.col(value))
    return df.select(key_col.alias("key"), value_col.alias("value"))


def kafka_append_stream(stream: DataFrame, bootstrap_servers: str, topic: str,
                        checkpoint: str) -> StreamingQuery:
    """Append a stream already in ``key, value`` form to a Kafka topic.

    Needs the Kafka connector on the classpath.  Delivery is at least once;
    readers de-duplicate on (partition, offset) as they do for file channels.
    """
    return (stream.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())


def run_until_idle(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop.

    There is no limit on the time unless the caller sets one.
    """
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def append_stream(stream: DataFrame, channel: str, checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Append a stream to a channel folder until its input is drained.

    The file sink records every committed file in the channel's own log, and
    the checkpoint records the read position, so a stop and restart at any
    point writes each record exactly once.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return run_until_idle(writer.start(channel))


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return fs.exists(spark, f"{root}/batch_id={batch_id}/{COMMIT_MARKER}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch to its own folder unless it is already committed.

    Returns False when the batch was skipped as a replay.  A failed attempt
    leaves no data files behind (its task output is discarded), so the
    folder is simply written into; data files without a commit marker mean
    an interrupted commit, which is reported rather than guessed at.
    """
    spark = df.sparkSession
    folder = f"{root}/batch_id={batch_id}"
    if batch_committed(spark, root, batch_id):
        return False
    if fs.has_data_files(spark, folder):
        raise RuntimeError(f"{folder} holds data files but no commit marker; inspect it")
    df.write.mode("append").parquet(folder)
    return True


class VersionedTable:
    """A table rewritten by merges, kept as numbered committed versions.

    Each merge writes the whole table as a new folder ``v=<n>``, numbered
    past every existing folder, committed or not.  A failed write leaves no
    commit marker and is ignored by readers.  A merge may carry the id of
    the micro-batch that produced it; the id is recorded next to the
    committed version, so a replayed micro-batch is recognised and skipped.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _folders(self) -> list[int]:
        return sorted(int(name[2:]) for name in fs.list_children(self.spark, self.path)
                      if name.startswith("v=") and name[2:].isdigit())

    def _committed(self) -> list[int]:
        return [v for v in self._folders()
                if fs.exists(self.spark, f"{self.path}/v={v}/{COMMIT_MARKER}")]

    def latest_version(self) -> int | None:
        committed = self._committed()
        return committed[-1] if committed else None

    def has_batch(self, batch_id: int) -> bool:
        """Whether ``batch_id`` produced the newest committed version.

        Micro-batches run in order and only the last one can be replayed, so
        the newest version is the only one to look at.
        """
        version = self.latest_version()
        return version is not None and fs.exists(self.spark, f"{self.path}/v={version}/_batch_{batch_id}")

    def covered_batch(self) -> int | None:
        """The micro-batch id recorded with the newest committed version."""
        version = self.latest_version()
        if version is None:
            return None
        ids = [int(name[len("_batch_"):]) for name in
               fs.list_children(self.spark, f"{self.path}/v={version}") if name.startswith("_batch_")]
        return max(ids) if ids else None

    def read(self) -> DataFrame:
        version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
              batch_id: int | None = None) -> bool:
        """Write ``combine(current, incoming)`` as the next version.

        Returns False, writing nothing, when ``batch_id`` was merged before.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return False
        folders = self._folders()
        version = folders[-1] + 1 if folders else 0
        merged = combine(self.read(), incoming)
        merged.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            f"{self.path}/v={version}")
        if batch_id is not None:
            fs.write_marker(self.spark, f"{self.path}/v={version}/_batch_{batch_id}")
        return True
