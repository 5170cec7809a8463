"""Structured Streaming jobs of the word-count service.

Every job reads a channel as a stream with a declared schema, keeps its read
position (and any state) in its own checkpoint, and writes a durable channel.
Jobs run with ``trigger(availableNow=True)``: they process what has arrived
and stop, and a restart under the same checkpoint continues exactly where the
last run ended.  Run them on a schedule, or swap the trigger for a
processing-time trigger to keep them running.

* ``run_cleanser``: text records -> token channel, and metrics of each
  micro-batch, each in one ``batch_id=N`` folder.
* ``run_counter``: tokens -> running count per word -> changelog with one
  ``batch_id=N`` folder per micro-batch holding every word whose total
  changed.  A replayed micro-batch finds its folder committed and writes
  nothing.
* ``run_renderer``: changelog -> ``word: count`` lines (append).
* ``run_changelog_dedup``: wire changelog -> the same records, copies removed.
* ``run_snapshot_upsert``: wire changelog -> word totals table, merged per
  micro-batch as small updates, consolidated into a base every few batches.
* ``run_group_reader``: wire changelog -> one consumer group's decoded
  records, each exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions import codec
from streamtally.operators import changelog as cl
from streamtally.operators import counts, text
from streamtally.schemas import TAP_METRICS
from streamtally.session import use_rocksdb_state
from streamtally.sources import channels, fs
from streamtally.sources.channels import VersionedTable, append_stream, run_until_idle
from streamtally.streaming.changelog_store import read_changelog


TOKEN_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def run_cleanser(records: DataFrame, token_root: str, metrics_root: str, checkpoint: str,
                 keys: tuple[str, ...] = text.RECORD_KEY) -> None:
    """Cleanse a stream of text records into the token channel.

    Redelivered copies of a record, known by its ``keys``, are dropped against
    those kept in the state store, however late they arrive.  Each micro-batch
    publishes its tokens and then what passed its stages: distinct records, null
    values, tokens and empty tokens.  A replayed micro-batch adds only what is
    missing.
    """
    use_rocksdb_state(records.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        record_tap, token_tap = Observation(), Observation()
        tokens = text.tap_tokens(
            text.cleanse_records(text.tap_records(batch, record_tap), keys), token_tap)
        if not channels.write_batch(tokens, token_root, batch_id):
            if channels.batch_committed(spark, metrics_root, batch_id):
                return
            tokens.write.format("noop").mode("overwrite").save()
        seen = {"batch_id": batch_id, **record_tap.get, **token_tap.get}
        row = tuple(seen[name] for name in TAP_METRICS.names)
        channels.write_batch(spark.createDataFrame([row], TAP_METRICS).drop("batch_id"),
                             metrics_root, batch_id)

    query = (text.distinct_records(records, keys=keys).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(availableNow=True).start())
    run_until_idle(query)


def read_tap_metrics(spark: SparkSession, metrics_root: str) -> DataFrame:
    """What passed the cleanser's stages, for every micro-batch so far."""
    return spark.read.schema(TAP_METRICS).parquet(metrics_root).select(*TAP_METRICS.names)


def _publish_changes(changelog_root: str):
    def publish(changed: DataFrame, batch_id: int) -> None:
        channels.write_batch(changed.select("word", "count"), changelog_root, batch_id)
    return publish


def run_counter(tokens: DataFrame, changelog_root: str, checkpoint: str) -> None:
    """Keep an all-time count per word and publish changed totals per batch.

    The count is a streaming aggregate in update mode: each micro-batch
    emits one row per word whose total changed, with the new total.  Counts
    never expire, so the state lives in RocksDB.
    """
    use_rocksdb_state(tokens.sparkSession)
    totals = counts.count_words(tokens)
    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_publish_changes(changelog_root))
             .trigger(availableNow=True)
             .start())
    run_until_idle(query)


def run_record_counter(records: DataFrame, changelog_root: str, checkpoint: str) -> None:
    """De-duplicate, cleanse and count text records in one streaming job."""
    use_rocksdb_state(records.sparkSession)
    words = text.explode_words(text.distinct_records(records), "value", [])
    run_counter(words, changelog_root, checkpoint)


def changelog_snapshot(changelog: DataFrame) -> DataFrame:
    """Latest total per word: its update from the largest batch id."""
    return changelog.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def run_renderer(changelog_stream: DataFrame, lines_channel: str, checkpoint: str) -> None:
    """Render every changelog update as ``word: count``."""
    lines = changelog_stream.select(
        "word", "count", "batch_id", codec.render_count(F.col("word"), F.col("count")).alias("line"))
    append_stream(lines, lines_channel, checkpoint)


def run_changelog_dedup(changelog: DataFrame, clean_channel: str, checkpoint: str) -> None:
    """Copy the wire changelog to a clean channel, dropping redelivered copies."""
    use_rocksdb_state(changelog.sparkSession)
    append_stream(text.distinct_records(changelog), clean_channel, checkpoint)


TOTALS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
])
CONSOLIDATE_EVERY = 16


def _keep_latest(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("partition_no", "offset_no", "count")).alias("m")
    return rows.groupBy("word").agg(latest).select(
        "word", F.col("m.count").alias("count"), F.col("m.partition_no").alias("partition_no"),
        F.col("m.offset_no").alias("offset_no"))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The word totals table: its newest base plus every update after it.

    The record with the largest (partition, offset) wins per word.
    """
    base = VersionedTable(spark, f"{root}/base", TOTALS_SCHEMA)
    rows = base.read()
    updates_root = f"{root}/updates"
    if fs.exists(spark, updates_root):
        updates = spark.read.schema(T.StructType(TOTALS_SCHEMA.fields + [
            T.StructField("batch_id", T.LongType())])).parquet(updates_root)
        covered = base.covered_batch()
        if covered is not None:
            updates = updates.where(F.col("batch_id") > F.lit(covered))
        rows = rows.unionByName(updates.drop("batch_id"))
    return _keep_latest(rows)


def run_snapshot_upsert(changelog: DataFrame, root: str, checkpoint: str,
                        consolidate_every: int = CONSOLIDATE_EVERY) -> None:
    """Merge each micro-batch of the wire changelog into a word totals table.

    A micro-batch writes only its own latest record per word, to
    ``updates/batch_id=N``, so its cost follows the batch, not the
    vocabulary.  Every ``consolidate_every`` batches the table so far is
    written as a new committed base version that records the batch it
    covers; readers (``read_totals``) combine the base with later updates.
    The record with the largest (partition, offset) wins per word, whatever
    order batches arrive in; a copy of a record merged before changes
    nothing, and a replayed micro-batch finds its update folder and base
    version already committed.  Nothing is deleted.
    """
    spark = changelog.sparkSession
    base = VersionedTable(spark, f"{root}/base", TOTALS_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        decoded = cl.decode_changelog(batch, with_time=False)
        channels.write_batch(_keep_latest(decoded), f"{root}/updates", batch_id)
        if (batch_id + 1) % consolidate_every == 0:
            base.merge(read_totals(spark, root), lambda current, totals: totals, batch_id=batch_id)

    query = (changelog.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(merge).trigger(availableNow=True).start())
    run_until_idle(query)


def run_group_reader(changelog: DataFrame, group_id: str, sink: str, checkpoint: str) -> None:
    """Deliver every changelog record once to one consumer group.

    The group's position is its checkpoint: a restarted group continues
    after its last processed record, independent of every other group.
    """
    use_rocksdb_state(changelog.sparkSession)
    decoded = text.distinct_records(changelog).select(
        F.lit(group_id).alias("group_id"), "partition_no", "offset_no",
        codec.decode_utf8(F.col("key")).alias("word"),
        codec.decode_long(F.col("value")).alias("count"))
    append_stream(decoded, sink, checkpoint)
