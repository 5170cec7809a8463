"""Laws of the generators, merges and audits, on rows built in the test.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtally import schemas
from streamtally.functions import draws
from streamtally.operators import changelog as cl
from streamtally.operators import generate
from streamtally.plans import retail
from streamtally.session import new_run_dir

T0 = dt.datetime(2026, 3, 1)


def _countries(spark, ids):
    return spark.createDataFrame([(i, i, "CC", f"name {i}") for i in ids],
                                 "line_no bigint, country_id int, code string, name string")


def test_draws_do_not_depend_on_partitioning(spark):
    def drawn(parts):
        ids = spark.range(1, 2001, 1, parts)
        return sorted(tuple(r) for r in ids.select(
            "id", draws.uniform_int(7, "x", F.col("id"), F.lit(3), F.lit(11)).alias("v"),
            draws.uniform_double(7, "p", F.col("id"), 1000.0).alias("p")).collect())
    assert drawn(1) == drawn(7)


def test_points_of_sale_are_uniform_over_the_id_range(spark):
    shops = generate.gen_points_of_sale(spark, _countries(spark, [3, 4, 8, 12]), 20000, seed=5)
    per_id = {r.country_id: r["count"] for r in shops.groupBy("country_id").count().collect()}
    assert set(per_id) == set(range(3, 13))
    expected = 20000 / 10
    chi2 = sum((c - expected) ** 2 / expected for c in per_id.values())
    assert chi2 < 27.9  # 9 degrees of freedom, p = 0.001
    other = generate.gen_points_of_sale(spark, _countries(spark, [3, 12]), 20000, seed=6)
    assert other.exceptAll(shops).count() > 0


def test_purchases_stay_in_range_and_fail_on_an_empty_dimension(spark):
    clients = spark.createDataFrame([(5,), (9,)], "client_id bigint")
    commodities = spark.createDataFrame([(1, 1.0), (4, 2.0)], "commodity_id bigint, price double")
    shops = spark.createDataFrame([(2, 1)], "shop_id bigint, country_id int")
    got = generate.gen_purchases(spark, clients, commodities, shops, 5000, 20, seed=1)
    bounds = got.agg(F.min("client_id"), F.max("client_id"), F.min("commodity_id"),
                     F.max("commodity_id"), F.min("quantity"), F.max("quantity"),
                     F.countDistinct("pos_id"), F.count("*")).first()
    assert tuple(bounds) == (5, 9, 1, 4, 0, 19, 1, 5000)
    empty = spark.createDataFrame([], "client_id bigint")
    with pytest.raises(Exception, match="no client_id values"):
        generate.gen_purchases(spark, empty, commodities, shops, 10, 20, seed=1).collect()


def test_no_valid_country_fails_shop_generation(spark):
    with pytest.raises(Exception, match="no country_id values"):
        generate.gen_points_of_sale(spark, _countries(spark, []), 10, seed=1).collect()


def test_purchase_merge_is_idempotent(spark):
    rows = [(1, 1, 1, 2, 1), (1, 1, 1, 2, 1), (2, 3, 1, None, None)]
    incoming = spark.createDataFrame(rows, schemas.RETAIL_FILE_SCHEMAS["purchases"])
    target = new_run_dir(spark, "test-purchase-merge")
    first = sorted(tuple(r) for r in retail.merge_purchases(spark, incoming, target).collect())
    again = sorted(tuple(r) for r in retail.merge_purchases(spark, incoming, target).collect())
    assert first == again == [(1, 1, 1, 2, 1), (2, 3, 1, None, None)]


def _wire(spark, rows):
    return spark.createDataFrame(
        [(p, o, w.encode(), c.to_bytes(8, "big", signed=True), T0) for p, o, w, c in rows],
        schemas.COUNT_CHANGELOG)


def test_order_audit_reports_non_rising_totals(spark):
    changelog = _wire(spark, [(0, 0, "a", 1), (0, 1, "a", 2), (0, 2, "a", 2), (0, 3, "A", 1),
                              (0, 4, "a", 1), (0, 4, "a", 1), (1, 0, "a", 1)])
    got = sorted(tuple(r) for r in cl.non_rising_updates(changelog).collect())
    assert got == [(0, 2, "a", 2, 2), (0, 4, "a", 1, 2)]


def test_merging_an_empty_source_changes_nothing(spark):
    target = spark.createDataFrame([("a", 3), ("", 1)], "word string, count bigint")
    empty = spark.createDataFrame([], "word string, count bigint")
    assert sorted(tuple(r) for r in cl.merge_totals(target, empty).collect()) == [("", 1), ("a", 3)]
    more = spark.createDataFrame([("a", 2), ("b", 1)], "word string, count bigint")
    assert sorted(tuple(r) for r in cl.merge_totals(target, more).collect()) == [
        ("", 1), ("a", 5), ("b", 1)]


def test_decoded_words_keep_their_case(spark):
    decoded = cl.decode_changelog(_wire(spark, [(0, 0, "FEN", 1), (0, 1, "fen", 7)]))
    assert sorted((r.word, r["count"]) for r in decoded.collect()) == [("FEN", 1), ("fen", 7)]


def test_dangling_report_has_every_reference_even_without_facts(spark):
    from streamtally.operators import retail as ops
    purchases = spark.createDataFrame([], schemas.RETAIL_FILE_SCHEMAS["purchases"])
    clients = spark.createDataFrame([(1,)], "client_id bigint")
    commodities = spark.createDataFrame([(1, 1.0)], "commodity_id bigint, price double")
    shops = spark.createDataFrame([(1, 7), (2, None)], "shop_id bigint, country_id int")
    countries = _countries(spark, [7, 7])
    got = {r.reference: tuple(r)[1:] for r in
           ops.dangling_references(purchases, clients, commodities, shops, countries).collect()}
    assert got == {"client": (0, 0, 0, 0), "commodity": (0, 0, 0, 0), "shop": (0, 0, 0, 0),
                   "country": (2, 1, 0, 0)}


def test_console_group_resumes_after_its_last_commit(spark):
    from streamtally.plans import changelog as plans
    from streamtally.sources import channels
    run = new_run_dir(spark, "test-console")
    commits = spark.createDataFrame([("g", 0, 1, T0), ("G", 0, 0, T0)], schemas.CONSUMER_COMMITS)
    first = _wire(spark, [(0, 0, "a", 1), (0, 1, "a", 2), (1, 0, "b", 1)])
    channels.append_records(first, f"{run}/cl")

    def changelog():
        return spark.read.schema(schemas.COUNT_CHANGELOG).parquet(f"{run}/cl")

    got = plans.read_as_group(spark, changelog(), commits, "g", f"{run}/commits", f"{run}/lines")
    assert sorted((r.partition_no, r.offset_no, r.line) for r in got.collect()) == [(0, 1, "a: 2"), (1, 0, "b: 1")]
    again = plans.read_as_group(spark, changelog(), commits, "g", f"{run}/commits", f"{run}/lines")
    assert again.count() == 0
    channels.append_records(_wire(spark, [(0, 2, "a", 3)]), f"{run}/cl")
    more = plans.read_as_group(spark, changelog(), commits, "g", f"{run}/commits", f"{run}/lines")
    assert [(r.offset_no, r.line) for r in more.collect()] == [(2, "a: 3")]
    assert spark.read.parquet(f"{run}/lines").count() == 3
