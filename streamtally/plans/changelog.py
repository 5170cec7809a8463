"""Batch jobs over the count changelog and consumer positions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import changelog as cl
from streamtally.operators import counts, text
from streamtally.plans import duckdb_sql
from streamtally.session import new_run_dir
from streamtally.schemas import CONSUMER_COMMITS, COUNT_CHANGELOG, WORD_TOTALS
from streamtally.sources import channels, fs
from streamtally.sources.tables import read_table

DEFAULT_GROUP = "viewer-a"


def _changelog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_changelog")


def record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Word and count of every changelog record."""
    return cl.decode_changelog(_changelog(spark, folder))


def format_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every changelog record rendered as ``word: count``.

    The records are rendered once and written with their positions; the text
    folder of lines and the returned rows both come from there.
    """
    run = new_run_dir(spark, "count-lines")
    rendered = cl.render_records(cl.decode_changelog(_changelog(spark, folder)))
    rendered.write.mode("errorifexists").parquet(f"{run}/records")
    written = spark.read.schema(rendered.schema).parquet(f"{run}/records")
    written.select("line").write.mode("errorifexists").text(f"{run}/lines")
    return written


def changelog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current total per word."""
    return cl.latest_per_word(cl.decode_changelog(_changelog(spark, folder), with_time=False))


def changelog_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose total does not rise above the word's previous total."""
    return cl.non_rising_updates(_changelog(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Position, partition end and lag of each group on each committed partition."""
    return cl.consumer_lag(read_table(spark, folder, "consumer_commits"), _changelog(spark, folder))


def changelog_compact(spark: SparkSession, folder: str) -> DataFrame:
    """A new changelog without outdated totals that no consumer group has yet to read."""
    channel = new_run_dir(spark, "compacted-changelog")
    channels.append_records(
        cl.compact(_changelog(spark, folder), read_table(spark, folder, "consumer_commits")), channel)
    return channels.read_channel(spark, channel, COUNT_CHANGELOG)


def read_as_group(spark: SparkSession, changelog: DataFrame, commits: DataFrame, group_id: str,
                  commits_channel: str, output: str) -> DataFrame:
    """One run of a consumer group over the changelog.

    The group starts at its latest position among ``commits`` and its own
    ``commits_channel``.  The rendered records are written first, to a new
    ``run=<id>`` folder of ``output``; only then is the new position appended
    to ``commits_channel``, so a run that fails before committing is read
    again, and a later run starts after everything this run delivered.
    Returns this run's records.
    """
    if fs.exists(spark, commits_channel):
        commits = commits.unionByName(channels.read_channel(spark, commits_channel, CONSUMER_COMMITS))
    run = f"{output.rstrip('/')}/run={uuid.uuid4().hex}"
    cl.read_from_position(changelog, commits, group_id).write.mode("errorifexists").parquet(run)
    delivered = spark.read.parquet(run)
    channels.append_records(cl.next_positions(delivered, group_id), commits_channel)
    return delivered


def changelog_console(spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """What one consumer group reads from its committed position, rendered.

    After reading, the group's new positions are committed, so a later run
    of the group starts after these records.
    """
    run = new_run_dir(spark, "console")
    return read_as_group(spark, _changelog(spark, folder), read_table(spark, folder, "consumer_commits"),
                         group_id, f"{run}/commits", f"{run}/lines")


def word_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new counts from the text channel into a stored table of word totals.

    The table starts with the changelog's totals.  Returns what it holds after.
    """
    target = cl.latest_per_word(cl.decode_changelog(_changelog(spark, folder), with_time=False))
    records = text.distinct_records(read_table(spark, folder, "text_records"),
                                    ["partition_no", "offset_no", "value"])
    tokens = text.explode_words(records, "value", [])
    table = channels.VersionedTable(spark, new_run_dir(spark, "word-totals"), WORD_TOTALS)
    table.merge(target, lambda _, totals: totals)
    table.merge(counts.count_words(tokens), cl.merge_totals, batch_id=0)
    return table.read()


_DECODED_SQL = f"""(SELECT partition_no, offset_no, decode(key) AS word,
        {duckdb_sql.decode_long_sql('value')} AS "count", produced_at
FROM (SELECT DISTINCT * FROM count_changelog))"""

RECORD_DECODE_SQL = f"SELECT * FROM {_DECODED_SQL}"
FORMAT_COUNTS_SQL = f"""
SELECT partition_no, offset_no, coalesce(word, 'null') || ': ' || coalesce("count"::VARCHAR, 'null') AS line
FROM {_DECODED_SQL}
"""
CHANGELOG_SNAPSHOT_SQL = f"""
SELECT word, arg_max("count", (partition_no, offset_no)) AS "count",
       arg_max(partition_no, (partition_no, offset_no)) AS partition_no,
       arg_max(offset_no, (partition_no, offset_no)) AS offset_no
FROM {_DECODED_SQL} GROUP BY word
"""
CHANGELOG_ORDER_AUDIT_SQL = f"""
SELECT partition_no, offset_no, word, "count", previous_count FROM (
  SELECT *, lag("count") OVER (PARTITION BY partition_no, word ORDER BY offset_no) AS previous_count
  FROM {_DECODED_SQL})
WHERE previous_count IS NOT NULL AND "count" <= previous_count
"""
_POSITIONS_SQL = """(SELECT group_id, partition_no,
        arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
FROM consumer_commits GROUP BY group_id, partition_no)"""
CONSUMER_LAG_SQL = f"""
SELECT p.group_id, p.partition_no, p.committed_offset,
       coalesce(e.end_offset, 0)::BIGINT AS end_offset,
       greatest(coalesce(e.end_offset, 0) - p.committed_offset, 0)::BIGINT AS lag
FROM {_POSITIONS_SQL} p
LEFT JOIN (SELECT partition_no, max(offset_no) + 1 AS end_offset FROM count_changelog GROUP BY 1) e
USING (partition_no)
"""
CHANGELOG_CONSOLE_SQL = f"""
SELECT '{DEFAULT_GROUP}' AS group_id, d.partition_no, d.offset_no, d.word, d."count",
       coalesce(d.word, 'null') || ': ' || coalesce(d."count"::VARCHAR, 'null') AS line
FROM {_DECODED_SQL} d
LEFT JOIN (SELECT * FROM {_POSITIONS_SQL} WHERE group_id = '{DEFAULT_GROUP}') p USING (partition_no)
WHERE d.offset_no >= coalesce(p.committed_offset, 0)
"""
_SNAPSHOT_COUNTS_SQL = f"(SELECT word, \"count\" FROM ({CHANGELOG_SNAPSHOT_SQL}))"
_CHANNEL_COUNTS_SQL = f"""(SELECT word, count(*) AS "count" FROM (
  SELECT unnest({duckdb_sql.tokens_sql('value')}) AS word FROM (SELECT DISTINCT * FROM text_records))
  GROUP BY word)"""
WORD_TOTALS_MERGE_SQL = f"""
SELECT coalesce(t.word, s.word) AS word, (coalesce(t."count", 0) + coalesce(s."count", 0))::BIGINT AS "count"
FROM {_SNAPSHOT_COUNTS_SQL} t FULL OUTER JOIN {_CHANNEL_COUNTS_SQL} s ON t.word = s.word
"""
CHANGELOG_COMPACT_SQL = """
WITH floors AS (SELECT partition_no, min(committed_offset) AS floor_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, partition_no
                               ORDER BY committed_at DESC, committed_offset DESC) AS n
  FROM consumer_commits) WHERE n = 1 GROUP BY partition_no)
SELECT partition_no, offset_no, key, value, produced_at FROM (
  SELECT r.*, floor_offset, max(offset_no) OVER (PARTITION BY r.partition_no, key) AS last_offset
  FROM (SELECT DISTINCT * FROM count_changelog) r LEFT JOIN floors f ON f.partition_no = r.partition_no)
WHERE offset_no >= floor_offset OR offset_no = last_offset
"""
