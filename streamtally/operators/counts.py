"""Word counting: exact counts, top-k, and bounded-memory estimates.

Exact counts are one hash aggregate: partial counts are combined inside
each task before the shuffle, so even a word holding a large share of all
tokens sends one row per task across the network.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.summaries import SUMMARY_SCHEMA, misra_gries


def count_words(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Exact number of tokens per distinct word, the empty word included."""
    return (tokens.where(F.col(word).isNotNull())
            .groupBy(F.col(word).alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def count_terms_per_document(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word within each document."""
    return tokens.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, k: int, order: list, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a gap-free 1-based rank.

    ``limit`` after ``orderBy`` keeps only k rows per task before the final
    merge, so no full sort of the input takes place.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """Most frequent words; ties broken by word in code point order."""
    return top_k(counts, k, [F.desc("count"), F.asc("word")], ["word", "count"])


DISTINCT_SKETCH_LG_K = 16


def approx_distinct(col: str, lg_k: int = DISTINCT_SKETCH_LG_K) -> F.Column:
    """HyperLogLog estimate of the distinct non-null values of ``col``.

    The sketch has 2**lg_k registers (relative standard error about
    1.04 / 2**(lg_k / 2), 0.4% at 16), so its memory does not grow with the
    data, and repeated values never change it.  It is a single binary
    aggregation state, which keeps the partial aggregate cheap even with
    many registers.  The sketch skips empty strings, so it gets hashes.
    """
    hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).cast("double")


def approx_distinct_words(tokens: DataFrame) -> DataFrame:
    """Exact token count and a fixed-memory estimate of distinct words."""
    return tokens.agg(
        F.count(F.lit(1)).alias("tokens"),
        approx_distinct("word").alias("distinct_words"),
    )


# ---------------------------------------------------------------------------
# Heavy hitters (Misra-Gries summaries, merged across tasks)

def heavy_hitters(tokens: DataFrame, report_share: float = 0.005,
                  exclude_share: float = 0.004, capacity: int = 2000) -> DataFrame:
    """Words holding at least ``report_share`` of all tokens, with estimates.

    Each task condenses its tokens into a Misra-Gries summary of at most
    ``capacity`` counters; summaries are merged by summing per word.  A
    merged counter undercounts by at most N / (capacity + 1), so reporting
    the counter plus half that bound keeps the error within N / (2 (capacity
    + 1)).  The cut-off halfway between the two shares then reports every
    word at or above ``report_share`` and none below ``exclude_share``.
    """
    summaries = tokens.select("word").mapInPandas(
        misra_gries(capacity), SUMMARY_SCHEMA)
    merged = summaries.groupBy("is_total", "word").agg(F.sum("weight").alias("weight"))
    # Conditions instead of filters: both readings then share one aggregate.
    n = merged.agg(F.sum(F.when(F.col("is_total"), F.col("weight")))).scalar()
    half_error = n / F.lit(2.0 * (capacity + 1))
    cutoff = n * F.lit((report_share + exclude_share) / 2.0)
    estimate = F.when(~F.col("is_total"), F.col("weight") + half_error)
    return merged.select("word", estimate.alias("est_count")).where(F.col("est_count") >= cutoff)


# ---------------------------------------------------------------------------
# Count-min sketch estimates

def sketch_word_counts(tokens: DataFrame, epsilon: float = 0.00025, depth: int = 3) -> DataFrame:
    """Count-min sketch estimate for every distinct word.

    The sketch is ``depth`` rows of ``ceil(e / epsilon)`` counters, filled by
    one aggregate whose partial step already folds each task's tokens into
    at most that many cells.  Its size is fixed by ``epsilon`` and ``depth``
    alone, so it is broadcast to the distinct words for lookup.  An estimate
    never falls below the true count, and exceeds it by more than
    ``epsilon * N`` with probability at most ``exp(-depth)``.  With the defaults it
    exceeds it by 0.1% of N for fewer than one word in a thousand.
    """
    width = math.ceil(math.e / epsilon)

    def cells(word_col):
        return F.array(*[
            F.struct(F.lit(row).alias("row"),
                     F.pmod(F.xxhash64(F.lit(row), word_col), F.lit(width)).alias("cell"))
            for row in range(depth)])

    sketch = (tokens.select(F.explode(cells(F.col("word"))).alias("c"))
              .groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
              .agg(F.count(F.lit(1)).alias("cell_count")))
    words = tokens.select("word").where(F.col("word").isNotNull()).distinct()
    probes = words.select("word", F.explode(cells(F.col("word"))).alias("c")).select(
        "word", F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
    return (probes.join(F.broadcast(sketch), ["row", "cell"], "left")
            .groupBy("word")
            .agg(F.min(F.coalesce("cell_count", F.lit(0))).cast("long").alias("est_count")))


# ---------------------------------------------------------------------------
# Vocabulary over time

def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def vocabulary_growth(tokens: DataFrame, records: DataFrame) -> DataFrame:
    """Words first seen per UTC day and the vocabulary size so far.

    ``tokens`` carries ``word`` and ``produced_at``; ``records`` gives every
    record's ``produced_at`` so that days without new words still appear.
    The per-day tables hold one row per day, so the running total over them
    is a small single-partition window.
    """
    first_seen = tokens.groupBy("word").agg(F.min("produced_at").alias("first_at"))
    new_per_day = first_seen.groupBy(utc_day(F.col("first_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_words"))
    days = records.select(utc_day(F.col("produced_at")).alias("day")).distinct()
    per_day = days.join(new_per_day, "day", "left").select(
        "day", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "new_words",
                          F.sum("new_words").over(running).cast("long").alias("vocabulary"))
