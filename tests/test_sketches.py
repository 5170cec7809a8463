"""Approximate jobs checked against exact answers computed in DuckDB."""

import pytest
from pyspark.sql import functions as F

from streamtally.operators import counts
from streamtally.plans import channel, duckdb_sql, retail
from tests.compare import duck_connection

_EXACT_WORDS = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({duckdb_sql.tokens_sql('value')}) AS word FROM (SELECT DISTINCT * FROM text_records))
GROUP BY word
"""


@pytest.fixture(scope="module", params=["sf_mid", "sf_odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _exact_words(folder):
    rows = duck_connection(folder).execute(_EXACT_WORDS).fetchall()
    return {w: n for w, n in rows}


def test_approx_distinct_words_within_two_percent(spark, folder):
    exact = _exact_words(folder)
    row = channel.approx_distinct_words(spark, folder).first()
    assert row.tokens == sum(exact.values())
    assert abs(row.distinct_words - len(exact)) <= 0.02 * len(exact)


def test_approx_top_words_reports_heavy_hitters(spark, folder):
    exact = _exact_words(folder)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in channel.approx_top_words(spark, folder).collect()}
    for word, count in exact.items():
        if count >= 0.005 * n:
            assert word in got, word
    for word, est in got.items():
        assert exact.get(word, 0) >= 0.004 * n, word
        assert abs(est - exact[word]) <= 0.001 * n


def test_approx_word_counts_never_below_truth(spark, folder):
    exact = _exact_words(folder)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in channel.approx_word_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(got[w] >= c for w, c in exact.items())
    close = sum(1 for w, c in exact.items() if got[w] <= c + 0.001 * n)
    assert close >= 0.99 * len(exact)


def test_heavy_hitters_with_one_word_holding_a_third(spark):
    rows = [("hot",)] * 3000 + [(f"w{i % 2000}",) for i in range(6000)] + [("warm",)] * 60
    tokens = spark.createDataFrame(rows, "word string").repartition(7)
    got = {r.word: r.est_count for r in counts.heavy_hitters(tokens).collect()}
    n = len(rows)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.001 * n
    assert abs(got["warm"] - 60) <= 0.001 * n


def test_approx_distinct_clients_by_country(spark, folder):
    exact = dict(((c, (p, k)) for c, p, k in duck_connection(folder).execute("""
        SELECT s.country_id, count(DISTINCT p.purchase_id), count(DISTINCT p.client_id)
        FROM purchases p JOIN points_of_sale s ON s.shop_id = p.pos_id GROUP BY 1""").fetchall()))
    got = retail.approx_distinct_clients_by_country(spark, folder).collect()
    assert {r.country_id for r in got} == set(exact)
    for r in got:
        purchases, clients = exact[r.country_id]
        assert r.purchases == purchases
        assert abs(r.clients - clients) <= max(0.03 * clients, 2)


def test_approx_amount_quantiles(spark, folder):
    amounts = sorted(a for (a,) in duck_connection(folder).execute("""
        SELECT p.quantity * c.price FROM (SELECT DISTINCT * FROM purchases) p
        JOIN commodities c USING (commodity_id) WHERE p.quantity IS NOT NULL""").fetchall())
    got = retail.approx_amount_quantiles(spark, folder).orderBy("percentile").collect()
    assert [r.percentile for r in got] == [0.5, 0.9, 0.99]
    values = set(amounts)
    for r in got:
        at_or_below = sum(1 for a in amounts if a <= r.amount) / len(amounts)
        assert r.amount in values
        assert r.percentile - 0.01 <= at_or_below <= r.percentile + 0.01


def test_vocabulary_growth_ends_at_vocabulary_size(spark, folder):
    exact = _exact_words(folder)
    last = channel.vocabulary_growth(spark, folder).orderBy(F.desc("day")).first()
    assert last.vocabulary == len(exact)


def test_distinct_estimate_within_two_percent_at_high_cardinality(spark):
    words = spark.range(0, 900_000).select((F.col("id") % 300_000).cast("string").alias("word"))
    row = counts.approx_distinct_words(words.repartition(8)).first()
    assert row.tokens == 900_000
    assert abs(row.distinct_words - 300_000) <= 0.02 * 300_000


def test_distinct_estimate_counts_the_empty_word(spark):
    words = spark.createDataFrame([("",), ("a",), ("b",), ("b",), (None,)], "word string")
    assert words.agg(counts.approx_distinct("word")).first()[0] == pytest.approx(3, abs=0.01)
