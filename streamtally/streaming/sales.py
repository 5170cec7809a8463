"""Streaming load of purchases into a sales table.

Each purchase is completed with its price, amount, shop country and country name.  One
that cannot be is set aside with the reason.  Both outputs keep one folder per
micro-batch and skip a batch that is already there, so after a restart every purchase
is in exactly one of them, once.

A purchase whose commodity or shop is delivered later can be released from those set
aside.  Released purchases are one more part of the sales table, and whatever is there
no longer counts as set aside, so a single write moves them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.schemas import SALES, SET_ASIDE_PURCHASES
from streamtally.session import use_rocksdb_state
from streamtally.sources import channels, fs


def complete_purchases(purchases: DataFrame, commodities: DataFrame, shops: DataFrame,
                       countries: DataFrame) -> DataFrame:
    """Purchases with what the other tables know of them.

    ``reason`` is null for a usable purchase; otherwise it names the first thing amiss.
    """
    names = countries.groupBy("country_id").agg(F.min_by(F.struct("code", "name"), "line_no").alias("country"))
    joined = (purchases
              .join(commodities.select("commodity_id", "price", F.lit(True).alias("_sold")), "commodity_id", "left")
              .join(shops.select(F.col("shop_id").alias("pos_id"), "country_id", F.lit(True).alias("_open")),
                    "pos_id", "left")
              .join(names, "country_id", "left"))
    reason = (F.when(F.col("quantity").isNull(), "no quantity")
              .when(F.col("pos_id").isNull(), "no shop")
              .when(F.col("_sold").isNull(), "unknown commodity")
              .when(F.col("_open").isNull(), "unknown shop"))
    return joined.select(
        "purchase_id", "client_id", "commodity_id", "pos_id", "quantity", "price",
        (F.col("quantity") * F.col("price")).alias("amount"), "country_id",
        F.col("country.code").alias("country_code"), F.col("country.name").alias("country_name"), reason.alias("reason"))


def run_sales_load(purchases: DataFrame, commodities: DataFrame, shops: DataFrame, countries: DataFrame,
                   root: str, checkpoint: str) -> None:
    """Append a stream of purchases to the sales table and the set-aside purchases below ``root``.

    Copies of a purchase are dropped by its id, however late they arrive; the ids seen
    so far are kept in the state store.
    """
    use_rocksdb_state(purchases.sparkSession)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Two outputs read the batch; keeping it saves running its steps twice.
        completed = complete_purchases(batch, commodities, shops, countries).persist()
        channels.write_batch(completed.where(F.col("reason").isNull()).drop("reason"), f"{root}/sales", batch_id)
        channels.write_batch(completed.where(F.col("reason").isNotNull()).select(*SET_ASIDE_PURCHASES.names),
                             f"{root}/set-aside", batch_id)
        completed.unpersist()

    query = (purchases.dropDuplicates(["purchase_id"]).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(load).trigger(availableNow=True).start())
    channels.run_until_idle(query)


def release_set_aside(spark: SparkSession, commodities: DataFrame, shops: DataFrame, countries: DataFrame,
                      root: str) -> None:
    """Move purchases that have become usable from those set aside into the sales table."""
    waiting = read_set_aside(spark, root).drop("reason")
    # Whether there are any is asked before they are written; keeping them saves joining twice.
    usable = complete_purchases(waiting, commodities, shops, countries).where(F.col("reason").isNull()).persist()
    if not usable.isEmpty():
        released = len(fs.list_children(spark, f"{root}/released"))
        channels.write_batch(usable.drop("reason"), f"{root}/released", released)
    usable.unpersist()


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        # With the limit, Spark knows that there are no rows and plans no join or union with them.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


def _parts(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{part}" for part in fs.list_children(spark, folder)]


def sales_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders of the sales table so far, one for each micro-batch or release."""
    return _parts(spark, f"{root}/sales") + _parts(spark, f"{root}/released")


def read_sales(spark: SparkSession, root: str, besides: Collection[str] = ()) -> DataFrame:
    """All purchases loaded or released so far, but for those in the parts ``besides``."""
    return _read(spark, [part for part in sales_parts(spark, root) if part not in besides], SALES)


def read_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """All purchases that are still set aside, with the reason they were."""
    released = _read(spark, _parts(spark, f"{root}/released"), SALES).select("purchase_id")
    return _read(spark, _parts(spark, f"{root}/set-aside"), SET_ASIDE_PURCHASES).join(released, "purchase_id", "left_anti").select(
        *SET_ASIDE_PURCHASES.names)
