import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest

from streamtally.operators import baskets, retail, segments
from streamtally.plans import sales as plans
from streamtally.plans.retail import revenue_by_country
from streamtally.schemas import RETAIL_FILE_SCHEMAS
from streamtally.session import new_run_dir, streaming_session
from streamtally.sources import channels
from streamtally.sources.tables import read_table
from streamtally.streaming import sales
from tests.compare import assert_same_rows, duck_connection

PURCHASES = "purchase_id long, client_id long, commodity_id long, quantity int, pos_id long"
EXACT = [
    (plans.country_bestsellers, plans.COUNTRY_BESTSELLERS_SQL),
    (plans.commodity_pairs, plans.COMMODITY_PAIRS_SQL),
    (plans.sales_table_load, plans.SALES_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


# --- bestsellers

def test_bestsellers_by_hand(spark):
    rows = [(1, 1, 10, 5, 1), (1, 1, 10, 5, 1), (2, 1, 11, 5, 1), (3, 2, 12, 3, 2), (4, 2, 12, 1, 1),
            (5, 2, 10, 0, 3), (6, 2, 99, 9, 1), (7, 2, 10, None, 1), (8, 2, 10, 9, None), (9, 2, 10, 9, 77)]
    found = retail.country_bestsellers(
        spark.createDataFrame(rows, PURCHASES),
        spark.createDataFrame([(10, 2.0), (11, 1.0), (12, 0.5)], "commodity_id long, price double"),
        spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "shop_id long, country_id int"), 2)
    # Commodities 10 and 11 tie in country 7; country 8 sold one commodity only.
    assert sorted(map(tuple, found.collect())) == [
        (7, 1, 10, 1, 5, 10.0), (7, 2, 11, 1, 5, 5.0), (8, 1, 10, 1, 0, 0.0)]


# --- pairs

def pairs_of(spark, bought, share, **how):
    in_baskets = baskets.baskets(spark.createDataFrame(bought, "client_id long, commodity_id long"))
    common = baskets.common_commodities(in_baskets, Decimal(share))
    return sorted(map(tuple, baskets.commodity_pairs(in_baskets, common, Decimal(share), **how).collect()))


def test_pairs_by_hand(spark):
    bought = [(1, 5), (1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (3, 7), (4, 5)]
    assert pairs_of(spark, bought, "0.5") == [(5, 6, 2, 0.5, 2 * 4 / (3 * 2))]


@pytest.mark.parametrize("part", [3, 500])
def test_pairs_match_counting_every_basket(spark, part):
    draw = random.Random(4)
    held = {c: set(draw.sample(range(60), draw.randrange(1, 12))) for c in range(200)}
    held[999] = set(range(59))
    counts = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    single = Counter(i for items in held.values() for i in items)
    n = len(held)
    want = [(a, b, m, m / n, m * n / single[a] / single[b]) for (a, b), m in sorted(counts.items()) if m * 50 >= n]
    found = pairs_of(spark, [(c, i) for c, items in held.items() for i in items] * 2, "0.02", basket_part=part)
    assert [f[:3] for f in found] == [w[:3] for w in want]
    assert np.allclose([f[3:] for f in found], [w[3:] for w in want])


# --- segments

def spread(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(((points[labels == s] - points[labels == s].mean(axis=0)) ** 2).sum() for s in np.unique(labels))


def scaled(totals) -> np.ndarray:
    p = np.array([[np.log1p(n), np.log1p(max(s, 0) / n)] for _, n, s in totals])
    deviation = p.std(axis=0)
    return (p - p.mean(axis=0)) / np.where(deviation > 1e-12, deviation, 1)


def segmented(spark, totals, k):
    table = spark.createDataFrame(totals, "client_id long, purchases long, spend double")
    rows = {r.client_id: r for r in segments.client_segments(table, k).collect()}
    labels = np.array([rows[c].segment for c, _, _ in totals])
    means = [np.mean([s for (_, _, s), own in zip(totals, labels) if own == i]) for i in sorted(set(labels))]
    assert sorted(set(labels)) == list(range(1, len(means) + 1)) and means == sorted(means)
    return labels


@pytest.mark.parametrize("seed", range(4))
def test_segments_are_close_to_the_best_possible(spark, seed):
    draw = random.Random(seed)
    totals = [(i, draw.randrange(1, 30), draw.choice([0.0, 5.0, draw.random() * 900])) for i in range(9)]
    points = scaled(totals)
    best = min(spread(points, np.array(labels)) for labels in product(range(3), repeat=9) if len(set(labels)) == 3)
    assert spread(points, segmented(spark, totals, 3)) <= 1.25 * best + 1e-9


def test_fewer_points_than_segments(spark):
    totals = [(1, 2, 10.0), (2, 2, 10.0), (3, 4, -3.0), (4, 4, 0.0), (5, 9, 900.0)]
    assert segmented(spark, totals, 5).tolist() == [2, 2, 1, 1, 3]
    assert segmented(spark, [(1, 3, 7.0), (2, 3, 7.0)], 5).tolist() == [1, 1]
    empty = spark.createDataFrame([], "client_id long, purchases long, spend double")
    assert segments.client_segments(empty, 5).count() == 0


def test_cells_stand_in_for_many_points(spark, monkeypatch):
    draw = np.random.default_rng(3)
    group = draw.integers(0, 4, 3000)
    totals = [(i, int(5 * 4 ** g + draw.integers(0, 3 * 4 ** g)), float(draw.random() * 50 + 900 * (g % 2) * 4 ** g))
              for i, g in enumerate(group.tolist())]
    exact = spread(scaled(totals), segmented(spark, totals, 4))
    monkeypatch.setattr(segments, "MOST_CELLS", 300)
    labels = segmented(spark, totals, 4)
    points = scaled(totals)
    assert spread(points, labels) <= 1.05 * exact
    means = np.array([points[labels == s].mean(axis=0) for s in range(1, 5)])
    nearest = ((points[:, None] - means[None]) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == labels).mean() >= 0.99


# --- sales table

def test_restarts_and_late_copies(spark):
    spark = streaming_session(spark)
    root = new_run_dir(spark, "sales-test")
    commodities = spark.createDataFrame([(10, 2.5)], "commodity_id long, price double")
    shops = spark.createDataFrame([(1, 7), (2, 8)], "shop_id long, country_id int")
    countries = spark.createDataFrame([(2, 7, "BB", "Second"), (1, 7, "AA", "First")],
                                      "line_no long, country_id int, code string, name string")
    arrivals = [
        [(1, 5, 10, 2, 1), (2, 5, 10, None, 1), (3, 5, 99, 1, 1)],
        [(1, 5, 10, 2, 1), (4, 6, 10, 0, 2), (5, 6, 10, 1, 3), (6, 6, 10, 1, None)],
        [],
        [(3, 5, 99, 1, 1), (4, 6, 10, 0, 2), (4, 6, 10, 0, 2)],
    ]
    for rows in arrivals:
        if rows:
            channels.append_records(spark.createDataFrame(rows, PURCHASES).coalesce(1), f"{root}/arrived")
        stream = channels.stream_channel(spark, f"{root}/arrived", RETAIL_FILE_SCHEMAS["purchases"])
        sales.run_sales_load(stream, commodities, shops, countries, root, f"{root}/checkpoint")
    assert sorted(map(tuple, sales.read_sales(spark, root).collect())) == [
        (1, 5, 10, 1, 2, 2.5, 5.0, 7, "AA", "First"), (4, 6, 10, 2, 0, 2.5, 0.0, 8, None, None)]
    aside = {r.purchase_id: r.reason for r in sales.read_set_aside(spark, root).collect()}
    assert aside == {2: "no quantity", 3: "unknown commodity", 5: "unknown shop", 6: "no shop"}


def test_release_once_the_missing_row_arrives(spark):
    spark = streaming_session(spark)
    root = new_run_dir(spark, "release-test")
    shops = spark.createDataFrame([(1, 7)], "shop_id long, country_id int")
    countries = spark.createDataFrame([], "line_no long, country_id int, code string, name string")
    rows = [(1, 5, 10, 2, 1), (2, 5, 11, 3, 1), (3, 5, 12, 1, 1), (4, 5, 11, None, 1)]
    channels.append_records(spark.createDataFrame(rows, PURCHASES).coalesce(1), f"{root}/arrived")
    for known, loaded in (([10], [1]), ([10, 11], [1, 2]), ([10, 11], [1, 2])):
        commodities = spark.createDataFrame([(c, 1.0) for c in known], "commodity_id long, price double")
        sales.release_set_aside(spark, commodities, shops, countries, root)
        stream = channels.stream_channel(spark, f"{root}/arrived", RETAIL_FILE_SCHEMAS["purchases"])
        sales.run_sales_load(stream, commodities, shops, countries, root, f"{root}/checkpoint")
        assert sorted(r.purchase_id for r in sales.read_sales(spark, root).collect()) == loaded
        waiting = sorted(r.purchase_id for r in sales.read_set_aside(spark, root).collect())
        assert waiting == [i for i in (1, 2, 3, 4) if i not in loaded]


def test_release_joins_once_and_only_new_parts_are_read(spark, monkeypatch):
    spark = streaming_session(spark)
    root = new_run_dir(spark, "release-once-test")
    shops = spark.createDataFrame([(1, 7)], "shop_id long, country_id int")
    countries = spark.createDataFrame([], "line_no long, country_id int, code string, name string")
    # Purchase 2 lacks its shop; commodity 11 is listed twice once it arrives.
    rows = [(1, 5, 10, 2, 1), (2, 5, 10, 3, None), (3, 5, 11, 1, 1)]
    channels.append_records(spark.createDataFrame(rows, PURCHASES).coalesce(1), f"{root}/arrived")
    stream = channels.stream_channel(spark, f"{root}/arrived", RETAIL_FILE_SCHEMAS["purchases"])
    first, second = (spark.createDataFrame([(c, 1.0) for c in known], "commodity_id long, price double")
                     for known in ([10], [10, 11, 11]))
    sales.run_sales_load(stream, first, shops, countries, root, f"{root}/checkpoint")
    # Nothing has been released yet, so there is nothing to compare those set aside with.
    assert "Join" not in sales.read_set_aside(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    earlier = sales.sales_parts(spark, root)

    written, write_batch = [], channels.write_batch
    monkeypatch.setattr(channels, "write_batch", lambda df, *where: written.append(
        df._jdf.queryExecution().withCachedData().toString()) or write_batch(df, *where))
    sales.release_set_aside(spark, second, shops, countries, root)
    assert len(written) == 1 and "InMemoryRelation" in written[0]
    sales.release_set_aside(spark, second, shops, countries, root)
    assert len(written) == 1

    assert sorted(r.purchase_id for r in sales.read_sales(spark, root).collect()) == [1, 3, 3]
    assert [r.purchase_id for r in sales.read_sales(spark, root, besides=earlier).collect()] == [3, 3]
    assert sales.read_sales(spark, root, besides=sales.sales_parts(spark, root)).count() == 0
    assert [r.purchase_id for r in sales.read_set_aside(spark, root).collect()] == [2]


def test_sales_add_up_to_revenue_by_country(spark, sf_mid):
    loaded = plans.sales_table_load(spark, sf_mid)
    per_country = {r.country_id: r["sum(amount)"] for r in loaded.groupBy("country_id").sum("amount").collect()}
    revenue = {r.country_id: r.revenue for r in revenue_by_country(spark, sf_mid).collect()}
    assert per_country.keys() == revenue.keys()
    assert all(abs(per_country[c] - revenue[c]) <= 1e-6 * revenue[c] for c in revenue)
    assert loaded.count() < read_table(spark, sf_mid, "purchases").count()
