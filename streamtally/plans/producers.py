"""The two producers of the text channel and reports on their inputs.

* File producer: every whitespace-separated token of a text file becomes
  one keyless record.
* Console producer: every line of a session up to its ``exit`` line becomes
  one keyless record.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions import text as tx
from streamtally.operators import counts, phrases, salience, sessions, text
from streamtally.plans import duckdb_sql
from streamtally.schemas import PRODUCED_RECORDS
from streamtally.session import new_run_dir, spread
from streamtally.sources import channels
from streamtally.sources.tables import read_table, stored


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "text_files"))


def file_records(files: DataFrame) -> DataFrame:
    """Keyless token records of the file producer."""
    return text.file_tokens(files)


def _publish(records: DataFrame, producer: str, source: str, number: str, channel: str) -> None:
    channels.append_records(records.select(
        F.lit(producer).alias("producer"), F.col(source).alias("source_id"),
        F.col(number).alias("record_no"), "record_key", "value"), channel)


def publish_files(files: DataFrame, channel: str) -> None:
    """Append every token of the files to the producers' text channel."""
    _publish(file_records(files), "file", "file_id", "token_no", channel)


def publish_lines(lines: DataFrame, channel: str) -> None:
    """Append the console lines before each session's sentinel to the text channel."""
    _publish(sessions.lines_to_send(lines), "console", "session_id", "seq", channel)


def scan_file_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every file token to a new text channel and read the channel."""
    channel = new_run_dir(spark, "text-channel")
    publish_files(_files(spark, folder), channel)
    return channels.read_channel(spark, channel, PRODUCED_RECORDS).select(
        F.col("source_id").alias("file_id"), F.col("record_no").alias("token_no"), "record_key", "value")


def ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish console lines before each session's sentinel; read them back."""
    channel = new_run_dir(spark, "text-channel")
    publish_lines(read_table(spark, folder, "console_lines"), channel)
    return channels.read_channel(spark, channel, PRODUCED_RECORDS).select(
        F.col("source_id").alias("session_id"), F.col("record_no").alias("seq"), "value")


def console_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines received and sent, sentinel position and typing times per session."""
    return sessions.session_summary(read_table(spark, folder, "console_lines"))


def file_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and distinct tokens per file, computed inside each file's row."""
    toks = tx.whitespace_tokens(F.col("body"))
    return _files(spark, folder).select(
        "file_id", "path",
        F.size(toks).cast("long").alias("tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("distinct_tokens"),
    )


def duplicate_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies held by two or more files.

    Files are grouped by a SHA-256 digest of the body together with its byte
    length, so only those two small values and the file id are shuffled,
    never the bodies themselves.
    """
    files = read_table(spark, folder, "text_files").where(F.col("body") != F.lit(""))
    keyed = files.select("file_id", F.sha2("body", 256).alias("digest"),
                         F.octet_length("body").cast("long").alias("length"))
    groups = keyed.groupBy("digest", "length").agg(
        F.min("file_id").alias("first_file_id"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        F.count(F.lit(1)).cast("int").alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_file_id", "file_ids", "copies", "length")


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k words that describe each file best: frequent in it, rare in the other files."""
    files = _files(spark, folder)
    word_counts = stored(salience.file_word_counts(files), "file-words")
    per_word = stored(salience.files_per_word(word_counts), "files-per-word")
    return salience.file_keywords(word_counts, per_word, files.count(), k)


def recurring_phrases(spark: SparkSession, folder: str, max_words: int = 5, min_share: str = "0.01") -> DataFrame:
    """Phrases of 2 to 5 words that at least 1% of the files share, to find boilerplate."""
    files = _files(spark, folder)
    words = stored(phrases.file_words(files), "file-word-lists")
    all_files, share = files.count(), Decimal(min_share)
    pairs = stored(phrases.frequent_hashes(words, 2, all_files, share), "frequent-pairs")
    frequent = stored(phrases.frequent_hashes(words, max_words, all_files, share, pairs), "frequent-phrases")
    found = phrases.recurring(phrases.phrase_counts(words, max_words, frequent, pairs), all_files, share)
    return phrases.longest_only(stored(found, "recurring-phrases"))


def source_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed word counts over what both producers send."""
    file_values = file_records(_files(spark, folder)).select("value")
    line_values = sessions.lines_to_send(read_table(spark, folder, "console_lines")).select("value")
    tokens = text.explode_words(file_values.unionByName(line_values), "value", [])
    return counts.count_words(tokens)


def console_file_route_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Words counted differently when the same text takes the other route.

    The sent console lines are counted once as console records (one record
    per line) and once as file records (one record per whitespace-separated
    token).  Splitting the file route first changes the empty-word count
    (``a -`` gives ``''`` only as file tokens) and any word next to
    whitespace other than LF, TAB and space.  One row per word whose counts
    differ.
    """
    lines = sessions.lines_to_send(read_table(spark, folder, "console_lines")).select("value")
    by_line = counts.count_words(text.explode_words(lines, "value", []))
    as_tokens = lines.select(F.explode(tx.whitespace_tokens(F.col("value"))).alias("value"))
    by_token = counts.count_words(text.explode_words(as_tokens, "value", []))
    both = by_line.select("word", F.col("count").alias("line_count")).join(
        by_token.select("word", F.col("count").alias("file_count")), "word", "full_outer")
    return both.select(
        "word", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
    ).where(F.col("line_count") != F.col("file_count"))


_FILE_TOKENS_SQL = f"""(SELECT file_id, toks FROM (
  SELECT file_id, CASE WHEN s = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(s, {duckdb_sql.JAVA_WHITESPACE_SQL}) END AS toks
  FROM (SELECT file_id, regexp_replace(body, '^' || {duckdb_sql.JAVA_WHITESPACE_SQL} || '|'
                                              || {duckdb_sql.JAVA_WHITESPACE_SQL} || '$', '', 'g') AS s
        FROM text_files)))"""
SCAN_FILE_TOKENS_SQL = f"""
SELECT file_id, (generate_subscripts(toks, 1) - 1)::BIGINT AS token_no, NULL::VARCHAR AS record_key,
       unnest(toks) AS value
FROM {_FILE_TOKENS_SQL}
"""
FILE_TOKEN_TOTALS_SQL = f"""
SELECT f.file_id, f.path, len(t.toks)::BIGINT AS tokens, len(list_distinct(t.toks))::BIGINT AS distinct_tokens
FROM text_files f JOIN {_FILE_TOKENS_SQL} t USING (file_id)
"""
FILE_KEYWORDS_SQL = f"""
WITH w AS (SELECT file_id, word, count(*)::BIGINT AS n FROM (
             SELECT file_id, {duckdb_sql.cleanse_sql('t')} AS word
             FROM (SELECT file_id, unnest(toks) AS t FROM {_FILE_TOKENS_SQL}))
           WHERE word <> '' GROUP BY ALL),
f AS (SELECT word, count(*)::BIGINT AS files FROM w GROUP BY word),
r AS (SELECT file_id, word, n, files, round(n * ln((SELECT count(*) FROM text_files) / files), 6) AS weight
      FROM w JOIN f USING (word) WHERE files < (SELECT count(*) FROM text_files))
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY weight DESC, word)::INT AS rank, word,
       n AS "count", files, weight
FROM r QUALIFY rank <= 10
"""
RECURRING_PHRASES_SQL = f"""
WITH t AS (SELECT file_id, list_filter(list_transform(toks, lambda t: {duckdb_sql.cleanse_sql('t')}),
                                       lambda w: w <> '') AS ws FROM {_FILE_TOKENS_SQL}),
p AS (SELECT file_id, n, unnest(list_transform(range(1, len(ws) - n + 2),
                                               lambda i: array_to_string(ws[i:i + n - 1], ' '))) AS phrase
      FROM t CROSS JOIN range(2, 6) r(n)),
f AS (SELECT phrase, n::INT AS words, count(*)::BIGINT AS c, count(DISTINCT file_id)::BIGINT AS files
      FROM p GROUP BY ALL HAVING files >= 2 AND files >= 0.01 * (SELECT count(*) FROM text_files))
SELECT phrase, words, c AS "count", files FROM f
WHERE (phrase, c) NOT IN (SELECT (regexp_replace(phrase, ' [^ ]*$', ''), c) FROM f
                          UNION ALL SELECT (regexp_replace(phrase, '^[^ ]* ', ''), c) FROM f)
"""
_MARKED_LINES_SQL = """(SELECT l.*, s.sentinel_seq,
        s.sentinel_seq IS NULL OR l.seq < s.sentinel_seq AS sent
FROM (SELECT DISTINCT * FROM console_lines) l
LEFT JOIN (SELECT session_id, min(seq) AS sentinel_seq FROM console_lines WHERE line = 'exit'
           GROUP BY 1) s USING (session_id))"""
INGEST_LINES_SQL = f"SELECT session_id, seq, line AS value FROM {_MARKED_LINES_SQL} WHERE sent"
CONSOLE_SESSION_SUMMARY_SQL = f"""
SELECT session_id, count(*)::BIGINT AS lines_received, count(*) FILTER (WHERE sent)::BIGINT AS lines_sent,
       max(sentinel_seq) AS sentinel_seq,
       count(*) FILTER (WHERE sent AND regexp_full_match(line, '[ \\t]*'))::BIGINT AS blank_lines_sent,
       min(typed_at) AS first_typed_at, max(typed_at) AS last_typed_at
FROM {_MARKED_LINES_SQL} GROUP BY session_id
"""
DUPLICATE_FILE_REPORT_SQL = """
SELECT min(file_id) AS first_file_id, list_sort(list(file_id)) AS file_ids, count(*)::INT AS copies,
       octet_length(encode(body))::BIGINT AS length
FROM text_files WHERE body <> '' GROUP BY body HAVING count(*) >= 2
"""
SOURCE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS "count" FROM (
  SELECT unnest({duckdb_sql.tokens_sql('v')}) AS word FROM (
    SELECT unnest(toks) AS v FROM {_FILE_TOKENS_SQL}
    UNION ALL SELECT line FROM {_MARKED_LINES_SQL} WHERE sent))
GROUP BY word
"""
CONSOLE_FILE_ROUTE_DIFF_SQL = f"""
WITH sent AS (SELECT line AS v FROM {_MARKED_LINES_SQL} WHERE sent),
by_line AS (SELECT word, count(*) AS n FROM (SELECT unnest({duckdb_sql.tokens_sql('v')}) AS word FROM sent)
            GROUP BY word),
toks AS (SELECT unnest(CASE WHEN s = '' THEN []::VARCHAR[]
                            ELSE regexp_split_to_array(s, {duckdb_sql.JAVA_WHITESPACE_SQL}) END) AS t
         FROM (SELECT regexp_replace(v, '^' || {duckdb_sql.JAVA_WHITESPACE_SQL} || '|'
                                        || {duckdb_sql.JAVA_WHITESPACE_SQL} || '$', '', 'g') AS s FROM sent)),
by_token AS (SELECT word, count(*) AS n FROM (SELECT unnest({duckdb_sql.tokens_sql('t')}) AS word FROM toks)
             GROUP BY word)
SELECT coalesce(l.word, f.word) AS word, coalesce(l.n, 0)::BIGINT AS line_count,
       coalesce(f.n, 0)::BIGINT AS file_count
FROM by_line l FULL OUTER JOIN by_token f ON l.word = f.word
WHERE coalesce(l.n, 0) <> coalesce(f.n, 0)
"""
