"""Record-level text operators for the text channel and document corpora.

Each operator is a ``DataFrame -> DataFrame`` function of built-in
expressions with no shuffle of its own (``distinct_records`` aside), so the
same code serves batch jobs and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from streamtally.functions import text as tx

RECORD_KEY = ("partition_no", "offset_no")


def distinct_records(records: DataFrame, columns: list[str] | None = None,
                     keys: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """One row per record, keeping ``columns`` (all when None).

    Redelivered copies share the record's key and are identical rows.  A
    batch input compares whole rows, which Spark does with a hash aggregate
    that drops its partial step when it does not reduce; de-duplicating on
    the key alone would keep ``first`` of each string column and force a
    sort-based aggregate.  Only the needed columns enter the comparison, so
    the scan reads no others.  A streaming input keeps the keys seen so far
    in the state store, so a copy arriving much later is still dropped.
    """
    if columns is not None:
        missing = [k for k in keys if k not in columns]
        if missing:
            raise ValueError(f"columns must include the record key {list(keys)}")
    if records.isStreaming:
        deduped = records.dropDuplicates(list(keys))
        return deduped.select(*columns) if columns else deduped
    selected = records.select(*columns) if columns else records
    return selected.distinct()


def map_values(records: DataFrame, fn) -> DataFrame:
    """Apply a column function to ``value``, keeping position and key."""
    return records.select("partition_no", "offset_no", "record_key",
                          fn(F.col("value")).alias("value"))


def lowercase_values(records: DataFrame) -> DataFrame:
    return map_values(records, tx.lowercase)


def strip_punctuation_values(records: DataFrame) -> DataFrame:
    return map_values(records, tx.strip_punctuation)


def _pre_split(df: DataFrame, keep: list[str], col: str, delimiter: str) -> DataFrame:
    """Project the parts ``split_trimmed`` needs, so each is computed once.

    Generator expressions do not share common subexpressions, so the trimmed
    value and the emptiness test are computed in a projection first.
    """
    value = F.col(col)
    return df.select(*keep, F.rtrim(value, F.lit(delimiter)).alias("_trimmed"),
                     (value != F.lit("")).alias("_non_empty"))


def _pieces(delimiter: str) -> F.Column:
    return tx.split_trimmed(F.col("_trimmed"), F.col("_non_empty"), delimiter)


def split_values(records: DataFrame, delimiter: str) -> DataFrame:
    """One row per piece of each value, numbered from 0 within the record."""
    keep = ["partition_no", "offset_no", "record_key"]
    return _pre_split(records, keep, "value", delimiter).select(
        *keep, F.posexplode(_pieces(delimiter)).alias("piece_no", "value"),
    ).select("partition_no", "offset_no", F.col("piece_no").cast("int"), "record_key", "value")


def explode_tokens(df: DataFrame, value_col: str, keep: list[str],
                   position: str = "token_no", word: str = "word") -> DataFrame:
    """Cleanse and tokenize ``value_col``; one row per token with its position.

    ``keep`` columns are carried to every token row.  Null text gives no rows.
    """
    cleaned = df.select(*keep, tx.cleanse(F.col(value_col)).alias("_value"))
    lines = _pre_split(cleaned, keep, "_value", "\n")
    return lines.select(*keep, F.posexplode(tx.tokens_of_lines(_pieces("\n"))).alias(position, word))


def explode_words(df: DataFrame, value_col: str, keep: list[str], word: str = "word") -> DataFrame:
    """Cleanse and tokenize ``value_col`` when token positions are not needed.

    The three splits run as three chained ``explode`` steps, which whole-stage
    code generation compiles and which hold only one line's pieces at a time,
    so a very large text never becomes one token array.  The tokens are the
    same as ``explode_tokens`` gives.
    """
    cleaned = df.select(*keep, tx.cleanse(F.col(value_col)).alias("_value"))
    lines = _pre_split(cleaned, keep, "_value", "\n").select(
        *keep, F.explode(_pieces("\n")).alias("_line"))
    tabs = _pre_split(lines, keep, "_line", "\t").select(*keep, F.explode(_pieces("\t")).alias("_tab"))
    return _pre_split(tabs, keep, "_tab", " ").select(*keep, F.explode(_pieces(" ")).alias(word))


def cleanse_records(records: DataFrame, keys: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Token records of the text channel: the cleanser's output."""
    return explode_tokens(records, "value", [*keys, "record_key"]).select(
        *keys, F.col("token_no").cast("int"), "record_key", "word")


def cleanse_documents(documents: DataFrame) -> DataFrame:
    """Tokens of each document, numbered from 0 within the document."""
    return explode_tokens(documents, "text", ["doc_id"]).select(
        "doc_id", F.col("token_no").cast("long"), "word")


def rekey_by_value(tokens: DataFrame) -> DataFrame:
    """Key every token by its own value, ready for grouping by word.

    A null word would form a null group, which the word count must skip, so
    such tokens are dropped here; the empty word is kept.
    """
    return tokens.where(F.col("word").isNotNull()).withColumn("record_key", F.col("word")).select(
        "partition_no", "offset_no", "token_no", "record_key", "word")


def file_tokens(files: DataFrame) -> DataFrame:
    """Whitespace-separated tokens of each file body, numbered per file.

    These are keyless records for the text channel; no other change is made
    to the text.
    """
    return files.select(
        "file_id",
        F.posexplode(tx.whitespace_tokens(F.col("body"))).alias("token_no", "value"),
    ).select("file_id", F.col("token_no").cast("long"), F.lit(None).cast("string").alias("record_key"),
             "value")


def tap_records(records: DataFrame, record_tap: Observation) -> DataFrame:
    """Count records and null values passing a point, without changing them."""
    return records.observe(
        record_tap,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def tap_tokens(tokens: DataFrame, token_tap: Observation) -> DataFrame:
    """Count tokens and empty tokens passing a point, without changing them."""
    return tokens.observe(
        token_tap,
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(F.col("word") == F.lit("")).alias("empty_tokens"),
    )
