import datetime as dt
import math

import pytest

from streamtally.operators import salience
from streamtally.plans import channel, producers
from tests.compare import assert_same_rows, duck_connection


@pytest.mark.parametrize("job,sql", [(producers.file_keywords, producers.FILE_KEYWORDS_SQL),
                                     (channel.trending_words, channel.TRENDING_WORDS_SQL)],
                         ids=["file_keywords", "trending_words"])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_keywords_by_hand(spark):
    files = spark.createDataFrame([(1, "The cat! the CAT, - the"), (2, "the dog"), (3, "the dog cow"), (4, ""),
                                   (5, "the dog")], "file_id long, body string")
    counts = salience.file_word_counts(files)
    found = salience.file_keywords(counts, salience.files_per_word(counts), 5, 2)

    def weight(count: int, held_by: int) -> float:
        return round(count * math.log(5 / held_by), 6)

    # File 4 is empty but counts; "the" is in all others and so still says a little.
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "cat", 2, 1, weight(2, 1)), (1, 2, "the", 3, 4, weight(3, 4)),
        (2, 1, "dog", 1, 3, weight(1, 3)), (2, 2, "the", 1, 4, weight(1, 4)),
        (3, 1, "cow", 1, 1, weight(1, 1)), (3, 2, "dog", 1, 3, weight(1, 3)),
        (5, 1, "dog", 1, 3, weight(1, 3)), (5, 2, "the", 1, 4, weight(1, 4))]


def test_words_of_all_files_are_no_keywords(spark):
    counts = salience.file_word_counts(spark.createDataFrame([(1, "a"), (2, "a b")], "file_id long, body string"))
    found = salience.file_keywords(counts, salience.files_per_word(counts), 2, 10).collect()
    assert [(r.file_id, r.word) for r in found] == [(2, "b")]


def test_trends_by_hand(spark):
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    # The second record of day 1 arrives last but counts on its own day.
    tokens = [("a", at(1)), ("b", at(3)), ("a", at(8, 23)), ("a", at(8)), ("c", at(8)), ("b", at(8)),
              ("z", at(17)), ("z", at(18)), ("a", at(1, 23))]
    found = salience.trending_words(spark.createDataFrame(tokens, "word string, produced_at timestamp"), 2)
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2026, 3, 3), 1, "b", 1, 0.0, 2.0),
        # Two of three tokens of the week before were "a": 4 * 2 / 3 are expected.
        (dt.date(2026, 3, 8), 1, "c", 1, 0.0, 2.0),
        (dt.date(2026, 3, 8), 2, "b", 1, 4 / 3, round(2 / (4 / 3 + 1), 6)),
        # Nothing was said in the week before day 17, so only day 18 can show a trend.
        (dt.date(2026, 3, 18), 1, "z", 1, 1.0, 1.0)]
