"""Seeded, distributed generation of the retail data set.

Every table is a ``spark.range`` of ids with columns drawn by
``functions.draws``: a draw depends only on (seed, column, id), so the rows
are the same for any partitioning and a recomputed partition reproduces its
rows exactly.  Foreign keys are uniform over the closed range between a
dimension's smallest and largest id, so ids in gaps of a dimension occur.
The bounds are computed once, before drawing, as scalar subqueries (one
aggregate per dimension) whose values are inlined into the projection.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions import draws

ROWS_PER_PARTITION = 2_000_000


def _ids(spark: SparkSession, first: int, last: int, name: str) -> DataFrame:
    """Ids ``first..last`` in enough partitions to keep each one modest."""
    count = max(last - first + 1, 0)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_PARTITION))
    return spark.range(first, last + 1, 1, parts).select(F.col("id").alias(name))


def id_bounds(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """One row: smallest and largest non-null key and the row count.

    A table without any non-null key fails the job instead of giving null
    bounds.
    """
    agg = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                 F.count(F.lit(1)).alias("row_count"))
    failure = F.raise_error(F.lit(f"{table_name} has no {column} values"))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.when(F.col("lo").isNull(), failure).otherwise(F.col("lo")).cast("long").alias("min_id"),
        F.col("hi").cast("long").alias("max_id"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def _bounds(df: DataFrame, column: str, table_name: str) -> tuple[F.Column, F.Column]:
    bounds = id_bounds(df, column, table_name)
    return bounds.select("min_id").scalar(), bounds.select("max_id").scalar()


def gen_clients(spark: SparkSession, n: int) -> DataFrame:
    """Client ids 1 to n + 1 (the range is closed at both ends)."""
    return _ids(spark, 1, n + 1, "client_id")


def gen_commodities(spark: SparkSession, n: int, max_price: float, seed: int) -> DataFrame:
    """Commodities 1 to n with an unrounded price uniform in [0, max_price)."""
    ids = _ids(spark, 1, n, "commodity_id")
    return ids.select("commodity_id",
                      draws.uniform_double(seed, "price", F.col("commodity_id"), max_price).alias("price"))


def gen_points_of_sale(spark: SparkSession, countries: DataFrame, n: int, seed: int) -> DataFrame:
    """Shops 1 to n, each in a country id uniform over [min, max] country id."""
    lo, hi = _bounds(countries, "country_id", "countries")
    country = draws.uniform_int(seed, "country_id", F.col("shop_id"), lo, hi)
    return _ids(spark, 1, n, "shop_id").select("shop_id", country.cast("int").alias("country_id"))


def gen_purchases(spark: SparkSession, clients: DataFrame, commodities: DataFrame,
                  shops: DataFrame, n: int, max_quantity: int, seed: int) -> DataFrame:
    """Purchases 1 to n with independent uniform keys and quantity below max."""
    c_lo, c_hi = _bounds(clients, "client_id", "clients")
    m_lo, m_hi = _bounds(commodities, "commodity_id", "commodities")
    s_lo, s_hi = _bounds(shops, "shop_id", "points_of_sale")
    pid = F.col("purchase_id")
    return _ids(spark, 1, n, "purchase_id").select(
        "purchase_id",
        draws.uniform_int(seed, "client_id", pid, c_lo, c_hi).alias("client_id"),
        draws.uniform_int(seed, "commodity_id", pid, m_lo, m_hi).alias("commodity_id"),
        draws.uniform_int(seed, "quantity", pid, F.lit(0), F.lit(max_quantity - 1)).cast("int")
        .alias("quantity"),
        draws.uniform_int(seed, "pos_id", pid, s_lo, s_hi).alias("pos_id"),
    )
