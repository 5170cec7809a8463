"""Words that stand out: in one file against all files, or on one day against the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions import text as tx
from streamtally.operators.counts import utc_day

BASELINE_DAYS = 7


def file_word_counts(files: DataFrame) -> DataFrame:
    """How often each file holds each of its cleansed words; the empty word is left out."""
    tokens = files.select("file_id", F.explode(tx.whitespace_tokens(F.col("body"))).alias("token"))
    return (tokens.select("file_id", tx.cleanse(F.col("token")).alias("word")).where(F.col("word") != F.lit(""))
            .groupBy("file_id", "word").agg(F.count("*").alias("count")))


def files_per_word(word_counts: DataFrame) -> DataFrame:
    return word_counts.groupBy("word").agg(F.count("*").alias("files"))


def file_keywords(word_counts: DataFrame, per_word: DataFrame, all_files: int, k: int) -> DataFrame:
    """The ``k`` heaviest words of each file: frequent in it and held by few others.

    ``word_counts`` and ``per_word`` should be stored tables, so that the join can split
    a word that nearly all files hold.
    """
    weight = F.round(F.col("count") * F.log(F.lit(float(all_files)) / F.col("files")), 6)
    heaviest = Window.partitionBy("file_id").orderBy(F.desc("weight"), "word")
    return (word_counts.join(per_word.where(F.col("files") < all_files), "word").withColumn("weight", weight)
            .withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= k)
            .select("file_id", "rank", "word", "count", "files", "weight"))


def trending_words(tokens: DataFrame, k: int, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """The ``k`` words of each day that exceed their share of the days before the most.

    ``tokens``: word and produced_at.  Days are UTC calendar days.  Tokens are counted per
    day and word first, so no later step sees more than a row a day of any word.
    """
    daily = tokens.select(utc_day(F.col("produced_at")).alias("day"), "word").groupBy("day", "word").agg(
        F.count("*").alias("count"))
    before = Window.orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    # One row per calendar day, so a single task and a broadcast are enough.
    totals = daily.groupBy("day").agg(F.sum("count").alias("day_tokens")).withColumn(
        "week_tokens", F.sum("day_tokens").over(before)).where(F.col("week_tokens") > 0)
    of_word = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    expected = F.col("day_tokens") * F.coalesce("week_count", F.lit(0)) / F.col("week_tokens")
    highest = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return (daily.withColumn("week_count", F.sum("count").over(of_word))
            .join(F.broadcast(totals), "day").withColumn("expected", expected)
            .withColumn("score", F.round((F.col("count") + 1) / (F.col("expected") + 1), 6))
            .withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= k)
            .select("day", "rank", "word", "count", "expected", "score"))
