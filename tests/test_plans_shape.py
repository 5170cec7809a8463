"""Physical plan checks: no Python in the text path, no needless shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from streamtally.operators import ordering, text
from streamtally.plans import channel, corpus, retail, sales
from streamtally.session import narrow_rows_session
from streamtally.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_cleansing_has_no_shuffle_and_no_python(spark, sf_small, capsys):
    docs = read_table(spark, sf_small, "documents")
    plan = plan_of(text.cleanse_documents(docs), capsys)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_word_count_shuffles_partial_counts_once(spark, sf_small, capsys):
    plan = plan_of(corpus.word_count(spark, sf_small), capsys)
    assert "hashpartitioning(word" in plan
    assert "partial_count" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<text:string>" in plan


def test_record_dedup_is_a_hash_aggregate_over_needed_columns(spark, sf_small, capsys):
    plan = plan_of(channel.top_words(spark, sf_small), capsys)
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<partition_no:int,offset_no:bigint,value:string>" in plan


def test_blocked_window_partitions_by_key_and_block(spark, capsys):
    df = spark.range(0, 1000).select((F.col("id") % 2).alias("k"), F.col("id").alias("o"),
                                     (F.col("id") * 7 % 13).alias("v"))
    out = ordering.with_prior_max(df, ["k"], "o", "v", "prior", block_rows=100)
    plan = plan_of(out, capsys)
    assert re.search(r"hashpartitioning\(k#\d+L?, _block#\d+L?", plan)
    rows = {(r.k, r.o): r.prior for r in out.collect()}
    best = {}
    for o in range(1000):
        k, v = o % 2, o * 7 % 13
        assert rows[(k, o)] == best.get(k)
        best[k] = max(best.get(k, v), v)


def test_blocked_previous_value_matches_plain_lag(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("k"), F.col("id").alias("o"),
                                    (F.col("id") * 11 % 17).alias("v"))
    out = ordering.with_previous(df, ["k"], "o", "v", "prev", block_rows=37)
    rows = {(r.k, r.o): r.prev for r in out.collect()}
    last = {}
    for o in range(500):
        k = o % 3
        assert rows[(k, o)] == last.get(k)
        last[k] = o * 11 % 17


def test_revenue_by_country_has_no_cartesian_join(spark, sf_small, capsys):
    plan = plan_of(retail.revenue_by_country(spark, sf_small), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_heavy_hitters_summarize_words_once(spark, sf_small):
    found = channel.approx_top_words(spark, sf_small)
    found.collect()
    assert "ReusedExchange" in _final_plan(found)


def test_hot_keys_share_one_aggregate(spark, sf_small):
    found = retail.hot_key_report(spark, sf_small)
    found.collect()
    assert "ReusedExchange" in _final_plan(found)


def _final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_more_rows_are_dealt_into_more_tasks(spark, capsys):
    before = dict(spark.conf.getAll)
    for rows, partitions in ((0, 8), (8_000_000, 8), (40_000_001, 41)):
        session = narrow_rows_session(spark, rows)
        shuffled = session.range(10).selectExpr("id % 3 AS k").groupBy("k").count()
        assert re.search(rf"hashpartitioning\(k#\d+L, {partitions}\)", plan_of(shuffled, capsys))
        assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert dict(spark.conf.getAll) == before


@pytest.mark.parametrize("report", [retail.client_spend_totals, retail.top_clients_by_spend,
                                    sales.client_segments, sales.country_bestsellers])
def test_purchase_reports_bound_their_tasks(spark, sf_small, report):
    conf = report(spark, sf_small).sparkSession.conf
    assert conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "8"
    assert conf.get("spark.sql.files.maxPartitionBytes") == "16m"
