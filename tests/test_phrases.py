from collections import Counter
from decimal import Decimal

import pytest

from streamtally.operators import phrases
from streamtally.plans import producers
from streamtally.sources.tables import read_table
from tests.compare import assert_same_rows, duck_connection

FILES = "file_id long, body string"


def plain_phrases(bodies: list[str], max_words: int, least_files: int) -> dict[str, tuple[int, int, int]]:
    """Recurring phrases of ASCII texts, counted in one place."""
    count, files = Counter(), Counter()
    for body in bodies:
        words = [w for w in (t.translate(dict.fromkeys(map(ord, '!,.?-:"'))) for t in body.lower().split()) if w]
        runs = [tuple(words[i:i + n]) for n in range(2, max_words + 1) for i in range(len(words) - n + 1)]
        count.update(runs)
        files.update(set(runs))
    kept = {run for run in count if files[run] >= least_files}
    covered = {part for run in kept for part in (run[1:], run[:-1]) if count[part] == count[run]}
    return {" ".join(run): (len(run), count[run], files[run]) for run in kept - covered}


def found(spark, bodies, max_words=5, min_share="0.01"):
    files = spark.createDataFrame(list(enumerate(bodies)), FILES)
    counted = phrases.phrase_counts(phrases.file_words(files), max_words)
    rows = phrases.longest_only(phrases.recurring(counted, len(bodies), Decimal(min_share))).collect()
    assert len({r.phrase for r in rows}) == len(rows)
    return {r.phrase: (r.words, r["count"], r.files) for r in rows}


def test_phrases_by_hand(spark):
    bodies = ["All rights\nreserved. The end", "all - RIGHTS reserved!", "the end", "", "...", "rights"]
    assert found(spark, bodies) == {"all rights reserved": (3, 2, 2), "the end": (2, 2, 2)}
    # Two of six files are less than 40%.
    assert found(spark, bodies, min_share="0.4") == {}


def test_overlapping_and_longer_runs(spark):
    # "a a" occurs more often than "a a a", so both stay; five words are the limit.
    bodies = ["a a a", "a a a", "u v w x y z", "u v w x y z", "y z"]
    assert found(spark, bodies) == {"a a a": (3, 2, 2), "a a": (2, 4, 2), "u v w x y": (5, 2, 2),
                                    "v w x y z": (5, 2, 2), "y z": (2, 3, 3)}
    assert found(spark, bodies) == plain_phrases(bodies, 5, 2)


def test_rare_phrases_are_left_out_before_counting(spark):
    bodies = ["all rights reserved", "all rights reserved", "one two three four", "in one file in one file"]
    words = phrases.file_words(spark.createDataFrame(list(enumerate(bodies)), FILES))
    frequent = phrases.frequent_hashes(words, 5, len(bodies), Decimal("0.01"))
    # The last three stand twice in one file, so they are counted, but do not recur.
    counted = phrases.phrase_counts(words, 5, frequent)
    assert {(r.phrase, r["count"], r.files) for r in counted.collect()} == {
        ("all rights", 2, 2), ("rights reserved", 2, 2), ("all rights reserved", 2, 2),
        ("in one", 2, 1), ("one file", 2, 1), ("in one file", 2, 1)}
    assert phrases.frequent_hashes(words, 5, len(bodies), Decimal("0.7")).count() == 0


def test_runs_around_a_rare_pair_are_never_counted(spark):
    bodies = ["all rights reserved by one", "all rights reserved by two", "all rights of all rights reserved", "rights", "",
              None]
    words = phrases.file_words(spark.createDataFrame(list(enumerate(bodies)), FILES))
    pairs = phrases.frequent_hashes(words, 2, len(bodies), Decimal("0.01"))
    # "by one", "by two", "rights of" and "of all" occur once, so no run may begin or end with them.
    runs = Counter(r.phrase for r in phrases.file_phrases(words, 5, pairs).collect())
    assert runs == {"all rights": 4, "rights reserved": 3, "reserved by": 2, "all rights reserved": 3,
                    "rights reserved by": 2, "all rights reserved by": 2, "all rights of all rights": 1}
    whole, pruned = (phrases.frequent_hashes(words, 5, len(bodies), Decimal("0.01"), p) for p in (None, pairs))
    assert sorted(whole.collect()) == sorted(pruned.collect())
    counted = [sorted(phrases.phrase_counts(words, 5, whole, p).collect()) for p in (None, pairs)]
    assert counted[0] == counted[1] and len(counted[0]) == 6


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_duckdb_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(producers.recurring_phrases(spark, folder), duck_connection(folder),
                     producers.RECURRING_PHRASES_SQL)


def test_ascii_files_match_a_plain_count(spark, sf_mid):
    bodies = [r.body for r in read_table(spark, sf_mid, "text_files").select("body").collect() if r.body.isascii()]
    assert found(spark, bodies) == plain_phrases(bodies, 5, max(2, -(-len(bodies) // 100)))
