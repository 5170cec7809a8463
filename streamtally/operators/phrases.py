"""Phrases that recur across files: runs of neighbouring words."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions import text as tx


def file_words(files: DataFrame) -> DataFrame:
    """Each file's cleansed words in order; line ends and deleted marks leave no gap."""
    return files.select("file_id", tx.whitespace_tokens(tx.cleanse(F.col("body"))).alias("file_words"))


def _phrase(names: list[str]) -> Column:
    return F.concat(*[p for name in names for p in (F.lit(" "), F.col(name))][1:])


def file_phrases(words: DataFrame, max_words: int, pairs: DataFrame | None = None) -> DataFrame:
    """Every run of 2 to ``max_words`` words of each file, one row per occurrence.

    ``words`` should be a stored table: each word list is read several times per row.
    With ``pairs``, hashes of phrases, only runs whose first two and last two words are
    among them.
    """
    names = [f"_{n}" for n in range(max_words)]
    shifted = [F.slice("file_words", n + 1, F.size("file_words")).alias(name) for n, name in enumerate(names)]
    runs = words.select("file_id", F.inline(F.arrays_zip(*shifted)))
    if pairs is not None:
        runs = runs.join(pairs, F.xxhash64(_phrase(names[:2])) == F.col("hash"), "left_semi")
    # A run that would pass the end of the file is null.
    phrases = runs.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("words"), _phrase(names[:n]).alias("phrase"), _phrase(names[n - 2:n]).alias("_end"))
        for n in range(2, max_words + 1)]))).where(F.col("phrase").isNotNull())
    if pairs is not None:
        phrases = phrases.join(pairs, F.xxhash64("_end") == F.col("hash"), "left_semi")
    return phrases.drop("_end")


def frequent_hashes(words: DataFrame, max_words: int, all_files: int, min_share: Decimal,
                    pairs: DataFrame | None = None) -> DataFrame:
    """Hashes of phrases that occur as often as a recurring one must, in whatever files.

    No recurring phrase is missing.  At most so many hashes remain as an average file has
    phrases, divided by ``min_share``, however many files there are.

    Most long runs occur once, and a task would remember each of them.  None occurs more
    often than the pairs of words in it, so with ``pairs``, the result for two words, the
    runs around a rare pair are left out before they are counted.
    """
    return file_phrases(words, max_words, pairs).groupBy(F.xxhash64("phrase").alias("hash")).count().where(
        (F.col("count") >= 2) & (F.col("count") >= F.lit(min_share) * all_files)).select("hash")


def phrase_counts(words: DataFrame, max_words: int, among: DataFrame | None = None,
                  pairs: DataFrame | None = None) -> DataFrame:
    """Occurrences of each phrase of 2 to ``max_words`` words, and the files that hold it.

    With ``among``, only phrases whose hash it lists are counted.  The others are then
    dropped before anything is shuffled, if the list is small enough to broadcast.
    ``pairs`` is that of ``file_phrases`` and drops most of them before they are joined up.
    """
    phrases = file_phrases(words, max_words, pairs)
    if among is not None:
        phrases = phrases.join(among, F.xxhash64("phrase") == F.col("hash"), "left_semi")
    per_file = phrases.groupBy("file_id", "phrase", "words").agg(F.count("*").alias("count"))
    return per_file.groupBy("phrase", "words").agg(F.sum("count").alias("count"), F.count("*").alias("files"))


def recurring(phrases: DataFrame, all_files: int, min_share: Decimal) -> DataFrame:
    """Phrases in at least two files and at least ``min_share`` of all files."""
    return phrases.where((F.col("files") >= 2) & (F.col("files") >= F.lit(min_share) * all_files))


def longest_only(phrases: DataFrame) -> DataFrame:
    """Drop phrases that never occur outside one that is a word longer.

    A longer phrase that occurs as often is in the same files, so it recurs as well and
    ``phrases`` (a stored table) holds it.
    """
    without_last = F.regexp_replace("phrase", r" [^ ]*\z", "")
    without_first = F.regexp_replace("phrase", r"^[^ ]* ", "")
    inside = phrases.where(F.col("words") > 2).select(
        F.explode(F.array(without_last, without_first)).alias("phrase"), "count")
    return phrases.join(inside, ["phrase", "count"], "left_anti").select("phrase", "words", "count", "files")
