"""Streaming jobs run to completion over a data set's channels.

Each job streams from the data set's channel tables, writes its own channels
and checkpoints in a new folder below the shared root, runs until its input
is drained, and returns a batch read of what it published.  Jobs run in a
streaming session (``session.streaming_session``) sized to the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally import schemas
from streamtally.operators import sessions, text
from streamtally.plans import changelog as changelog_sql
from streamtally.plans import channel as channel_sql
from streamtally.plans import producers
from streamtally.session import new_run_dir, streaming_session
from streamtally.sources import channels
from streamtally.sources.tables import read_table, stream_table
from streamtally.streaming import jobs

BATCH_BYTES = 8 << 30
DEFAULT_GROUPS = ("viewer-a", "viewer-b")


def _text_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "text_records", schemas.TEXT_RECORDS,
                        max_bytes_per_trigger=BATCH_BYTES)


def _changelog_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "count_changelog", schemas.COUNT_CHANGELOG,
                        max_bytes_per_trigger=BATCH_BYTES)


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The text channel delivered once per record through a checkpointed stream."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "stream-source")
    channels.append_stream(text.distinct_records(_text_stream(spark, folder)),
                           f"{run}/records", f"{run}/checkpoint")
    return channels.read_channel(spark, f"{run}/records", schemas.TEXT_RECORDS)


def stream_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Console line records streamed into a new channel, each exactly once.

    The console producer publishes its lines to a staging channel; the
    streaming sink job copies them into the target channel, which records
    each committed file in its own log.
    """
    spark = streaming_session(spark)
    run = new_run_dir(spark, "stream-sink")
    staging, target = f"{run}/published", f"{run}/channel"
    channels.append_records(sessions.lines_to_send(read_table(spark, folder, "console_lines")), staging)
    channels.append_stream(channels.stream_channel(spark, staging, schemas.LINE_RECORDS),
                           target, f"{run}/checkpoint")
    return channels.read_channel(spark, target, schemas.LINE_RECORDS)


def text_cleanser(spark: SparkSession, folder: str) -> DataFrame:
    """The token channel the streaming cleanser publishes."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "cleanser")
    jobs.run_cleanser(_text_stream(spark, folder), f"{run}/tokens", f"{run}/metrics",
                      f"{run}/checkpoint")
    return channels.read_channel(spark, f"{run}/tokens", schemas.TOKENS).select(*schemas.TOKENS.names)


def stream_tap_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the streaming cleanser: what passed each stage.

    Distinct records, null values, tokens and empty tokens, observed and stored
    while the cleanser publishes its token channel.
    """
    spark = streaming_session(spark)
    run = new_run_dir(spark, "cleanser-metrics")
    jobs.run_cleanser(_text_stream(spark, folder), f"{run}/tokens", f"{run}/metrics",
                      f"{run}/checkpoint")
    return jobs.read_tap_metrics(spark, f"{run}/metrics")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final totals of the streaming word count, taken from its changelog."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "word-count")
    jobs.run_record_counter(_text_stream(spark, folder), f"{run}/changelog", f"{run}/checkpoint")
    return jobs.changelog_snapshot(jobs.read_changelog(spark, f"{run}/changelog"))


def count_text(spark: SparkSession, records: DataFrame, run: str,
               keys: tuple[str, ...] = text.RECORD_KEY) -> DataFrame:
    """Cleanse, count and render a stream of records in three linked stages.

    Each stage reads the channel of the one before it and keeps its own position
    below ``run``, so it can be restarted alone.  Returns the latest rendered line
    per word.
    """
    tokens, changelog, lines = f"{run}/tokens", f"{run}/changelog", f"{run}/lines"
    jobs.run_cleanser(records, tokens, f"{run}/metrics", f"{run}/checkpoints/cleanser", keys)
    jobs.run_counter(channels.stream_channel(spark, tokens, jobs.TOKEN_WORDS,
                                             max_bytes_per_trigger=BATCH_BYTES),
                     changelog, f"{run}/checkpoints/counter")
    jobs.run_renderer(channels.stream_channel(spark, changelog, schemas.WORD_CHANGELOG,
                                              max_bytes_per_trigger=BATCH_BYTES),
                      lines, f"{run}/checkpoints/renderer")
    rendered = spark.read.parquet(lines)
    latest = F.max_by(F.struct("count", "line"), "batch_id").alias("m")
    return rendered.groupBy("word").agg(latest).select(
        "word", F.col("m.count").alias("count"), F.col("m.line").alias("line"))


def streaming_text_count(spark: SparkSession, folder: str) -> DataFrame:
    """The text channel cleansed, counted and rendered by linked streaming stages."""
    spark = streaming_session(spark)
    return count_text(spark, _text_stream(spark, folder), new_run_dir(spark, "text-count"))


def count_produced(spark: SparkSession, channel: str, run: str) -> DataFrame:
    """Cleanse, count and render what the producers have published to a channel."""
    records = channels.stream_channel(spark, channel, schemas.PRODUCED_RECORDS,
                                      max_bytes_per_trigger=BATCH_BYTES)
    return count_text(spark, records, run, schemas.PRODUCED_KEY)


def publish_and_count(spark: SparkSession, folder: str) -> DataFrame:
    """Files and console sessions published to one channel, then counted from it."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "publish-and-count")
    producers.publish_files(read_table(spark, folder, "text_files"), f"{run}/text")
    producers.publish_lines(read_table(spark, folder, "console_lines"), f"{run}/text")
    return count_produced(spark, f"{run}/text", run)


def changelog_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The count changelog with redelivered copies removed, via a stream."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "changelog-dedup")
    jobs.run_changelog_dedup(_changelog_stream(spark, folder), f"{run}/clean", f"{run}/checkpoint")
    return channels.read_channel(spark, f"{run}/clean", schemas.COUNT_CHANGELOG)


def changelog_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The word totals table after merging every changelog micro-batch."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "snapshot-upsert")
    jobs.run_snapshot_upsert(_changelog_stream(spark, folder), f"{run}/totals", f"{run}/checkpoint")
    return jobs.read_totals(spark, f"{run}/totals").select("word", "count", "offset_no")


def changelog_source(spark: SparkSession, folder: str,
                     groups: tuple[str, ...] = DEFAULT_GROUPS) -> DataFrame:
    """Every changelog record once per consumer group, each group on its own checkpoint."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "changelog-groups")
    schema = "group_id string, partition_no int, offset_no bigint, word string, count bigint"
    result = None
    for i, group in enumerate(groups):
        sink, checkpoint = f"{run}/group-{i}/records", f"{run}/group-{i}/checkpoint"
        jobs.run_group_reader(_changelog_stream(spark, folder), group, sink, checkpoint)
        read = spark.read.schema(schema).parquet(sink)
        result = read if result is None else result.unionByName(read)
    return result


_TOKENS_SQL = channel_sql.TOKENS_SQL
STREAM_SOURCE_SQL = "SELECT DISTINCT * FROM text_records"
STREAM_SINK_SQL = f"SELECT session_id, seq, NULL::VARCHAR AS record_key, value FROM ({producers.INGEST_LINES_SQL})"
TEXT_CLEANSER_SQL = f"SELECT partition_no, offset_no, token_no, record_key, word FROM {_TOKENS_SQL}"
STREAM_WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS \"count\" FROM {_TOKENS_SQL} GROUP BY word"
STREAMING_TEXT_COUNT_SQL = f"""
SELECT word, "count", coalesce(word, 'null') || ': ' || "count"::VARCHAR AS line
FROM ({STREAM_WORD_COUNT_SQL})
"""
PUBLISH_AND_COUNT_SQL = f"""
SELECT word, "count", word || ': ' || "count"::VARCHAR AS line FROM ({producers.SOURCE_WORD_COUNT_SQL})
"""
CHANGELOG_DEDUP_SQL = "SELECT DISTINCT * FROM count_changelog"
CHANGELOG_SNAPSHOT_UPSERT_SQL = f"SELECT word, \"count\", offset_no FROM ({changelog_sql.CHANGELOG_SNAPSHOT_SQL})"
CHANGELOG_SOURCE_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS group_id, partition_no, offset_no, word, \"count\" FROM ({changelog_sql.RECORD_DECODE_SQL})"
    for g in DEFAULT_GROUPS)
STREAM_TAP_METRICS_SQL = f"""
SELECT 0::BIGINT AS batch_id,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM text_records))::BIGINT AS records,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM text_records) WHERE value IS NULL)::BIGINT AS null_values,
       (SELECT count(*) FROM {_TOKENS_SQL})::BIGINT AS tokens,
       (SELECT count(*) FROM {_TOKENS_SQL} WHERE word = '')::BIGINT AS empty_tokens
"""
