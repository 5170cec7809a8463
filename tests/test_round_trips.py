"""Round trips and blocked windows checked on generated rows."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally import schemas
from streamtally.operators import ordering
from streamtally.sources import files

LONGS = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
INTS = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
PURCHASES = st.lists(st.tuples(st.integers(min_value=0, max_value=2**63 - 1), LONGS, LONGS, INTS, LONGS),
                     min_size=1, max_size=25)
PRICES = st.lists(st.tuples(st.integers(min_value=1, max_value=10**6),
                            st.floats(min_value=0, max_value=1000, exclude_max=True)),
                  min_size=1, max_size=25)


@settings(max_examples=5, deadline=None)
@given(PURCHASES)
def test_purchase_csv_round_trip(spark, rows):
    target = tempfile.mkdtemp(prefix="csv-prop-") + "/purchases"
    df = spark.createDataFrame(rows, schemas.RETAIL_FILE_SCHEMAS["purchases"])
    files.write_csv(df, target)
    back = files.read_retail_table(spark, target.rsplit("/", 1)[0], "purchases")
    assert back.where(F.col("reason").isNotNull()).count() == 0
    assert sorted((tuple(r)[1:6] for r in back.collect()), key=repr) == sorted(rows, key=repr)


@settings(max_examples=5, deadline=None)
@given(PRICES)
def test_price_csv_round_trip(spark, rows):
    target = tempfile.mkdtemp(prefix="csv-prop-") + "/commodities"
    df = spark.createDataFrame(rows, schemas.RETAIL_FILE_SCHEMAS["commodities"])
    files.write_csv(df, target)
    back = files.read_retail_table(spark, target.rsplit("/", 1)[0], "commodities")
    assert sorted((r.commodity_id, r.price) for r in back.collect()) == sorted(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50)), min_size=1, max_size=60, unique=True),
       st.integers(1, 20))
def test_blocked_windows_match_a_sequential_scan(spark, keyed_offsets, block_rows):
    rows = [(k, o, (o * 7 + k) % 11) for k, o in keyed_offsets]
    df = spark.createDataFrame(rows + rows[:3], "k int, o int, v int")
    prior = ordering.with_prior_max(df, ["k"], "o", "v", "p", block_rows=block_rows, distinct_on=["k", "o"])
    prev = ordering.with_previous(df, ["k"], "o", "v", "q", block_rows=block_rows, distinct_on=["k", "o"])
    got_prior = {(r.k, r.o): r.p for r in prior.collect()}
    got_prev = {(r.k, r.o): r.q for r in prev.collect()}
    assert len(got_prior) == len(rows) and prior.count() == len(rows)
    for k in {k for k, _, _ in rows}:
        best, last = None, None
        for _, o, v in sorted(r for r in rows if r[0] == k):
            assert got_prior[(k, o)] == best and got_prev[(k, o)] == last
            best = v if best is None else max(best, v)
            last = v
