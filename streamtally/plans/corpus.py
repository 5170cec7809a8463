"""Batch jobs over a document corpus (the ``documents`` table).

Each job takes a session and a data set folder and returns a DataFrame.
The corpus is spread over all cores before tokenizing; tokenizing needs no
shuffle, and counting shuffles only per-task partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions import codec
from streamtally.operators import counts, text
from streamtally.plans import duckdb_sql
from streamtally.session import spread
from streamtally.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents").select("doc_id", "text"))


def cleanse_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every document with its 0-based position."""
    return text.cleanse_documents(_documents(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of every cleansed token over the corpus."""
    return counts.count_words(text.explode_words(_documents(spark, folder), "text", []))


def document_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each cleansed word within each document."""
    return counts.count_terms_per_document(text.explode_words(_documents(spark, folder), "text", ["doc_id"]))


def record_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in wire form: UTF-8 key bytes, 8-byte big-endian count."""
    return word_count(spark, folder).select(
        "word",
        codec.encode_utf8(F.col("word")).alias("key"),
        codec.encode_long(F.col("count")).alias("value"),
    )


def record_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts through the wire form and back.

    Shows the encoded key and value as hex next to what decoding gives back,
    which must equal the word and count.
    """
    encoded = word_count(spark, folder).select(
        "word", "count",
        codec.encode_utf8(F.col("word")).alias("key"),
        codec.encode_long(F.col("count")).alias("value"))
    return encoded.select(
        "word", "count",
        F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"),
        codec.decode_utf8(F.col("key")).alias("decoded_word"),
        codec.decode_long(F.col("value")).alias("decoded_count"),
    )


_DOC_TOKENS = duckdb_sql.tokens_sql("text")

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS "count"
FROM (SELECT unnest({_DOC_TOKENS}) AS word FROM documents)
GROUP BY word
"""

CLEANSE_TEXT_SQL = f"""
SELECT doc_id, (generate_subscripts(toks, 1) - 1)::BIGINT AS token_no, unnest(toks) AS word
FROM (SELECT doc_id, {_DOC_TOKENS} AS toks FROM documents)
"""

DOCUMENT_TERM_COUNTS_SQL = f"""
SELECT doc_id, word, count(*)::BIGINT AS "count"
FROM (SELECT doc_id, unnest({_DOC_TOKENS}) AS word FROM documents)
GROUP BY doc_id, word
"""

RECORD_ENCODE_SQL = f"""
SELECT word, encode(word) AS key, unhex(lpad(hex("count"), 16, '0')) AS value
FROM ({WORD_COUNT_SQL})
"""
RECORD_CODEC_SQL = f"""
SELECT word, "count", hex(encode(word)) AS key_hex, lpad(hex("count"), 16, '0') AS value_hex,
       word AS decoded_word, "count" AS decoded_count
FROM ({WORD_COUNT_SQL})
"""
