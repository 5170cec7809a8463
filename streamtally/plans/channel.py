"""Batch jobs over the text channel (``text_records``).

Copies of a record (equal ``partition_no, offset_no``) are removed first; the
de-duplication shuffle is keyed by the uniformly spread record position, so
it also spreads the text evenly before tokenizing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import counts, ordering, salience, spelling, text
from streamtally.plans import duckdb_sql
from streamtally.session import new_run_dir
from streamtally.sources import channels
from streamtally.sources.tables import read_table, stored


RECORD_COLUMNS = ["partition_no", "offset_no", "record_key", "value"]


def _records(spark: SparkSession, folder: str, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    return text.distinct_records(read_table(spark, folder, "text_records"), columns)


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.cleanse_records(_records(spark, folder))


def _words(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed words of every record, without positions."""
    return text.explode_words(_records(spark, folder, ["partition_no", "offset_no", "value"]), "value", [])


def lowercase_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its value lowercased."""
    return text.lowercase_values(_records(spark, folder))


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with the seven punctuation marks deleted from its value."""
    return text.strip_punctuation_values(_records(spark, folder))


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One record per line-feed-separated piece of every value."""
    return text.split_values(_records(spark, folder), "\n")


def split_tabs(spark: SparkSession, folder: str) -> DataFrame:
    """One record per tab-separated piece of every value."""
    return text.split_values(_records(spark, folder), "\t")


def split_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """One record per piece between single spaces of every value."""
    return text.split_values(_records(spark, folder), " ")


def rekey_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Token records keyed by their own word."""
    return text.rekey_by_value(_tokens(spark, folder))


def tap_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics observed at the record and token stages of one cleansing run.

    The tapped tokens are published to a new token channel unchanged; the
    metrics arrive with that write, with no extra pass over the data.
    """
    record_tap, token_tap = Observation("records"), Observation("tokens")
    records = text.tap_records(_records(spark, folder), record_tap)
    tokens = text.tap_tokens(text.cleanse_records(records), token_tap)
    channels.append_records(tokens, new_run_dir(spark, "tapped-tokens"))
    seen = {**record_tap.get, **token_tap.get}
    rows = [(name, int(seen[name])) for name in ("records", "null_values", "tokens", "empty_tokens")]
    return spark.createDataFrame(rows, "metric string, value bigint")


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent cleansed words on the channel."""
    return counts.top_words(counts.count_words(_words(spark, folder)), k)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and a fixed-memory estimate of distinct words."""
    return counts.approx_distinct_words(_words(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.5% of all tokens, with estimated counts."""
    return counts.heavy_hitters(_words(spark, folder))


def approx_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count-min estimates for every word, never below the true count."""
    return counts.sketch_word_counts(_words(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Words first seen per UTC day, and the vocabulary so far."""
    records = _records(spark, folder, ["partition_no", "offset_no", "value", "produced_at"])
    tokens = text.explode_words(records, "value", ["produced_at"])
    return counts.vocabulary_growth(tokens, records)


def trending_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k words used far more often than in the seven days before."""
    records = _records(spark, folder, ["partition_no", "offset_no", "value", "produced_at"])
    return salience.trending_words(text.explode_words(records, "value", ["produced_at"]), k)


def misspelling_report(spark: SparkSession, folder: str, min_length: int = 5, ratio: int = 100) -> DataFrame:
    """Words that are probably slips in a far more frequent word, and so counted apart."""
    totals = stored(counts.count_words(_words(spark, folder)), "word-totals")
    return spelling.misspellings(totals, min_length, ratio)


def late_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel partition: records, late records and the worst delay.

    A record is late when an earlier offset of its partition carries a later
    timestamp.  The running maximum uses the blocked window, so a partition
    holding most of the channel is still processed by many tasks.
    """
    rows = read_table(spark, folder, "text_records").select("partition_no", "offset_no", "produced_at")
    prior = ordering.with_prior_max(rows, ["partition_no"], "offset_no", "produced_at", "prior_at",
                                    distinct_on=["partition_no", "offset_no"])
    late = F.col("prior_at") > F.col("produced_at")
    delay = (F.unix_micros("prior_at") - F.unix_micros("produced_at")) / F.lit(1e6)
    return prior.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0.0)).cast("double").alias("max_delay_seconds"),
    )


_RECORDS_SQL = "(SELECT DISTINCT * FROM text_records)"
TOKENS_SQL = f"""(SELECT partition_no, offset_no, record_key, produced_at, toks,
       unnest(toks) AS word, (generate_subscripts(toks, 1) - 1)::INT AS token_no
FROM (SELECT *, {duckdb_sql.tokens_sql('value')} AS toks FROM {_RECORDS_SQL}))"""


def _split_sql(delimiter: str) -> str:
    return f"""
SELECT partition_no, offset_no, (generate_subscripts(p, 1) - 1)::INT AS piece_no, record_key,
       unnest(p) AS value
FROM (SELECT *, {duckdb_sql.java_split_sql('value', delimiter)} AS p FROM {_RECORDS_SQL}
      WHERE value IS NOT NULL)
"""


LOWERCASE_TEXT_SQL = f"SELECT partition_no, offset_no, record_key, lower(value) AS value FROM {_RECORDS_SQL}"
STRIP_PUNCTUATION_SQL = (
    f"SELECT partition_no, offset_no, record_key, translate(value, {duckdb_sql.PUNCTUATION_SQL}, '') AS value "
    f"FROM {_RECORDS_SQL}")
SPLIT_LINES_SQL = _split_sql("chr(10)")
SPLIT_TABS_SQL = _split_sql("chr(9)")
SPLIT_SPACES_SQL = _split_sql("' '")
REKEY_BY_VALUE_SQL = f"""
SELECT partition_no, offset_no, token_no, word AS record_key, word FROM {TOKENS_SQL}
WHERE word IS NOT NULL
"""
TAP_RECORDS_SQL = f"""
SELECT 'records' AS metric, count(*)::BIGINT AS value FROM {_RECORDS_SQL}
UNION ALL SELECT 'null_values', count(*) FILTER (WHERE value IS NULL) FROM {_RECORDS_SQL}
UNION ALL SELECT 'tokens', count(*) FROM {TOKENS_SQL}
UNION ALL SELECT 'empty_tokens', count(*) FILTER (WHERE word = '') FROM {TOKENS_SQL}
"""
TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY "count" DESC, word)::INT AS rank, word, "count"
FROM (SELECT word, count(*)::BIGINT AS "count" FROM {TOKENS_SQL} GROUP BY word)
ORDER BY "count" DESC, word LIMIT 100
"""
VOCABULARY_GROWTH_SQL = f"""
WITH first_seen AS (SELECT word, min(produced_at) AS first_at FROM {TOKENS_SQL} GROUP BY word),
new_words AS (SELECT (first_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n FROM first_seen GROUP BY 1),
days AS (SELECT DISTINCT (produced_at AT TIME ZONE 'UTC')::DATE AS day FROM text_records)
SELECT d.day, coalesce(n, 0)::BIGINT AS new_words,
       sum(coalesce(n, 0)) OVER (ORDER BY d.day)::BIGINT AS vocabulary
FROM days d LEFT JOIN new_words USING (day)
"""
TRENDING_WORDS_SQL = f"""
WITH t AS (SELECT (produced_at AT TIME ZONE 'UTC')::DATE AS day, word FROM {TOKENS_SQL}),
w AS (SELECT day, word, count(*) AS n FROM t GROUP BY ALL),
d AS (SELECT day, count(*) AS n FROM t GROUP BY day),
e AS (SELECT w.day, w.word, w.n, d.n AS day_tokens,
             (SELECT sum(b.n) FROM d b WHERE b.day BETWEEN w.day - 7 AND w.day - 1) AS week_tokens,
             (SELECT sum(b.n) FROM w b WHERE b.word = w.word AND b.day BETWEEN w.day - 7 AND w.day - 1) AS week_count
      FROM w JOIN d USING (day)),
s AS (SELECT day, word, n, day_tokens * coalesce(week_count, 0)::DOUBLE / week_tokens AS expected
      FROM e WHERE week_tokens > 0)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, word)::INT AS rank, word,
       n::BIGINT AS "count", expected, score
FROM (SELECT *, round((n + 1) / (expected + 1), 6) AS score FROM s)
QUALIFY rank <= 10
"""
LATE_RECORD_AUDIT_SQL = f"""
SELECT partition_no, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE prior_at > produced_at)::BIGINT AS late_records,
       coalesce(max(CASE WHEN prior_at > produced_at
                    THEN (epoch_us(prior_at) - epoch_us(produced_at)) / 1e6 END), 0.0) AS max_delay_seconds
FROM (SELECT partition_no, produced_at,
             max(produced_at) OVER (PARTITION BY partition_no ORDER BY offset_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_at
      FROM {_RECORDS_SQL})
GROUP BY partition_no
"""
