"""Words that are probably misspellings of a far more frequent word.

Two words that differ by one slip become equal when one character is left out of one or
both, so they meet in a join on the words and their shortened forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _forms(word: Column) -> Column:
    """The word itself and the word without each of its characters."""
    places = F.sequence(F.lit(1), F.char_length(word))
    shorter = F.transform(places, lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.char_length(word))))
    return F.array_distinct(F.concat(F.array(word), shorter))


def _swapped(word: Column, other: Column) -> Column:
    """Whether swapping two neighbouring characters of one word gives the other."""
    places = F.sequence(F.lit(1), F.char_length(word) - 1)
    return F.exists(places, lambda i: F.concat(
        word.substr(F.lit(1), i - 1), word.substr(i + 1, F.lit(1)), word.substr(i, F.lit(1)),
        word.substr(i + 2, F.char_length(word))) == other)


def misspellings(totals: DataFrame, min_length: int, ratio: int) -> DataFrame:
    """Each word with the most frequent word that is one slip away and ``ratio`` times as frequent.

    ``totals`` (word, count) should be a stored table.  Words below ``min_length``
    characters or with a digit take no part.  Only words frequent enough to correct the
    rarest one stand on the other side of the join.
    """
    words = totals.where((F.char_length("word") >= min_length) & ~F.col("word").rlike("[0-9]"))
    rarest, commonest = words.agg(F.min("count")).scalar(), words.agg(F.max("count")).scalar()
    wrong = words.where(F.col("count") * ratio <= commonest).select(
        "word", "count", F.explode(_forms(F.col("word"))).alias("form"))
    right = words.where(F.col("count") >= rarest * ratio).select(
        F.col("word").alias("correction"), F.col("count").alias("correction_count"),
        F.explode(_forms(F.col("word"))).alias("form"))
    word, correction = F.col("word"), F.col("correction")
    one_slip = (F.levenshtein(word, correction) == 1) | (
        (F.char_length(word) == F.char_length(correction)) & _swapped(word, correction))
    best = F.min(F.struct((-F.col("correction_count")).alias("rank"), "correction")).alias("best")
    return (wrong.join(right, "form")
            .where((F.col("correction_count") >= F.col("count") * ratio) & (word != correction) & one_slip)
            .groupBy("word", "count").agg(best)
            .select("word", "count", "best.correction", (-F.col("best.rank")).alias("correction_count")))
