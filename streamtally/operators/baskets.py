"""Market baskets: commodities that the same clients buy.

Only commodities with enough buyers of their own can form a pair with enough, so all
others are dropped before pairs are counted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Commodities of one basket that a task pairs with the whole basket.
BASKET_PART = 500


def baskets(purchases: DataFrame) -> DataFrame:
    """Each client's different commodities, one row each."""
    return purchases.select("client_id", "commodity_id").distinct()


def common_commodities(in_baskets: DataFrame, min_support: Decimal) -> DataFrame:
    """Commodities that at least ``min_support`` of all clients bought, and their buyers.

    Their number is at most that of commodities in an average basket, divided by
    ``min_support``.
    """
    clients = in_baskets.agg(F.count_distinct("client_id")).scalar()
    return in_baskets.groupBy("commodity_id").agg(F.count("*").alias("buyers")).where(
        F.col("buyers") >= clients * F.lit(min_support))


def commodity_pairs(in_baskets: DataFrame, common: DataFrame, min_support: Decimal,
                    basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of common commodities in at least ``min_support`` of all baskets.

    ``lift`` is how many times more baskets hold both than if clients chose each
    commodity on its own.  A large basket is cut into parts, each of which meets the
    whole basket in a task of its own.
    """
    clients = in_baskets.agg(F.count_distinct("client_id")).scalar()
    size = F.count("*").over(Window.partitionBy("client_id"))
    held = in_baskets.join(common.select("commodity_id"), "commodity_id").withColumn(
        "parts", F.ceil(size / F.lit(basket_part)))
    one = held.select("client_id", F.col("commodity_id").alias("commodity_a"),
                      F.pmod(F.xxhash64("commodity_id"), "parts").alias("part"))
    other = held.select("client_id", F.col("commodity_id").alias("commodity_b"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    together = (one.join(other, ["client_id", "part"]).where(F.col("commodity_a") < F.col("commodity_b"))
                .groupBy("commodity_a", "commodity_b").agg(F.count("*").alias("clients"))
                .where(F.col("clients") >= clients * F.lit(min_support)))
    buyers_a = common.select(F.col("commodity_id").alias("commodity_a"), F.col("buyers").alias("_a"))
    buyers_b = common.select(F.col("commodity_id").alias("commodity_b"), F.col("buyers").alias("_b"))
    return together.join(buyers_a, "commodity_a").join(buyers_b, "commodity_b").select(
        "commodity_a", "commodity_b", "clients", (F.col("clients") / clients).alias("support"),
        (F.col("clients").cast("double") * clients / F.col("_a") / F.col("_b")).alias("lift"))
