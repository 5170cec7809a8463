"""Retail reporting over purchases and their dimensions.

Shape of every report:

1. copies of a purchase (equal ``purchase_id``) are removed by a shuffle on
   the uniformly spread purchase id;
2. purchases are pre-aggregated on the report's grouping keys together with
   the dimension key they must be joined on; the partial aggregate inside
   each task folds the hot client and the hot commodity into one row per
   task before anything crosses the network;
3. the much smaller aggregate is joined to the dimensions.  The join
   strategy is left to adaptive execution: a side measured small at run time
   is broadcast, and oversized shuffle partitions are split.  No join is
   forced to broadcast; totals enter as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators import counts


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase id; copies are identical, so any one stands."""
    return purchases.dropDuplicates(["purchase_id"])


def _prices(commodities: DataFrame) -> DataFrame:
    return commodities.select("commodity_id", "price")


def _per_key_and_commodity(purchases: DataFrame, key: str) -> DataFrame:
    return purchases.groupBy(key, "commodity_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))


def client_spend_totals(purchases: DataFrame, commodities: DataFrame) -> DataFrame:
    """Purchases, units and spend per client id found in purchases."""
    pairs = _per_key_and_commodity(distinct_purchases(purchases), "client_id")
    priced = pairs.join(_prices(commodities), "commodity_id", "left")
    return priced.groupBy("client_id").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0.0)).alias("spend"),
    )


def top_clients_by_spend(purchases: DataFrame, commodities: DataFrame, k: int) -> DataFrame:
    spend = client_spend_totals(purchases, commodities)
    return counts.top_k(spend, k, [F.desc("spend"), F.asc("client_id")],
                        ["client_id", "purchases", "spend"])


def commodity_sales_totals(purchases: DataFrame, commodities: DataFrame) -> DataFrame:
    """Purchases, units and revenue per catalogue commodity, zero when unsold."""
    sold = distinct_purchases(purchases).groupBy("commodity_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"))
    joined = _prices(commodities).join(sold, "commodity_id", "left")
    units = F.coalesce("units", F.lit(0)).cast("long")
    return joined.select(
        "commodity_id", "price",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        units.alias("units"),
        (units * F.col("price")).alias("revenue"),
    )


def shop_sales_totals(purchases: DataFrame, commodities: DataFrame,
                      shops: DataFrame) -> DataFrame:
    """Purchases, units and revenue per point of sale, zero without sales."""
    with_shop = distinct_purchases(purchases).where(F.col("pos_id").isNotNull())
    pairs = _per_key_and_commodity(with_shop, "pos_id")
    priced = pairs.join(_prices(commodities), "commodity_id", "left")
    per_shop = priced.groupBy(F.col("pos_id").alias("shop_id")).agg(
        F.sum("n").alias("purchases"),
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"),
    )
    return shops.select("shop_id", "country_id").join(per_shop, "shop_id", "left").select(
        "shop_id", "country_id",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def country_names(countries: DataFrame) -> DataFrame:
    """One name per country id: the one on its first valid line."""
    return countries.groupBy("country_id").agg(F.min_by("name", "line_no").alias("name"))


def revenue_by_country(purchases: DataFrame, commodities: DataFrame, shops: DataFrame,
                       countries: DataFrame) -> DataFrame:
    """Purchases, units and revenue per country of the selling shop."""
    counted = distinct_purchases(purchases).where(
        F.col("quantity").isNotNull() & F.col("pos_id").isNotNull())
    pairs = _per_key_and_commodity(counted, "pos_id")
    priced = pairs.join(_prices(commodities), "commodity_id", "inner")
    located = priced.join(shops.select(F.col("shop_id").alias("pos_id"), "country_id"), "pos_id", "inner")
    per_country = located.groupBy("country_id").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.sum("units").cast("long").alias("units"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"),
    )
    return per_country.join(country_names(countries), "country_id", "left").select(
        "country_id", "name", "purchases", "units", "revenue")


def country_bestsellers(purchases: DataFrame, commodities: DataFrame, shops: DataFrame,
                        k: int) -> DataFrame:
    """The ``k`` commodities of each shop country that sold the most units.

    Ties go to the smaller commodity id.  Each task first cuts its own rows of a
    country to ``k``, so a country with most of the sales sends no more than others.
    """
    counted = distinct_purchases(purchases).where(
        F.col("quantity").isNotNull() & F.col("pos_id").isNotNull())
    located = _per_key_and_commodity(counted, "pos_id").join(
        shops.select(F.col("shop_id").alias("pos_id"), "country_id"), "pos_id")
    sold = located.groupBy("country_id", "commodity_id").agg(
        F.sum("n").alias("purchases"), F.sum("units").alias("units")).join(_prices(commodities), "commodity_id")
    best_first = Window.partitionBy("country_id").orderBy(F.desc("units"), "commodity_id")
    return sold.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "country_id", "rank", "commodity_id", "purchases", "units",
        (F.col("units") * F.col("price")).alias("revenue"))


def quantity_histogram(purchases: DataFrame) -> DataFrame:
    """Purchases per quantity value (null included) and their share."""
    per_value = distinct_purchases(purchases).groupBy("quantity").agg(
        F.count(F.lit(1)).alias("purchases"))
    total = per_value.agg(F.sum("purchases")).scalar()
    return per_value.select(
        "quantity", "purchases", (F.col("purchases") / total).cast("double").alias("share"))


HOT_KEY_COLUMNS = ("client_id", "commodity_id", "pos_id")


def hot_keys(purchases: DataFrame, min_share: float = 0.01,
             columns: tuple[str, ...] = HOT_KEY_COLUMNS) -> DataFrame:
    """Foreign-key values holding at least ``min_share`` of all purchases.

    Keys are stacked as (column index, value) pairs and counted once; the
    column name replaces the index only on the few reported rows.  The
    number of purchases is the sum of the first column's counts (nulls
    included), so the total and the counts share one aggregate.
    """
    stacked = distinct_purchases(purchases).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column_index"), F.col(c).cast("long").alias("key_value"))
        for i, c in enumerate(columns)])).alias("k")).select("k.*")
    per_key = stacked.groupBy("column_index", "key_value").agg(F.count(F.lit(1)).alias("purchases"))
    # Conditions instead of filters: both readings then share one aggregate.
    n = per_key.agg(F.sum(F.when(F.col("column_index") == F.lit(0), F.col("purchases")))).scalar()
    known = F.when(F.col("key_value").isNotNull(), F.col("purchases"))
    names = F.array(*[F.lit(c) for c in columns])
    return (per_key.where(known >= n * F.lit(min_share))
            .select(F.element_at(names, F.col("column_index") + 1).alias("column_name"),
                    "key_value", "purchases", (F.col("purchases") / n).cast("double").alias("share")))


def approx_distinct_clients_by_country(purchases: DataFrame, shops: DataFrame) -> DataFrame:
    """Exact purchases and estimated distinct clients per country.

    One fixed-size sketch per country, merged across tasks.
    """
    located = distinct_purchases(purchases).select("purchase_id", "client_id", "pos_id").join(
        shops.select(F.col("shop_id").alias("pos_id"), "country_id"), "pos_id", "inner")
    return located.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        counts.approx_distinct("client_id").alias("clients"),
    )


def approx_amount_quantiles(purchases: DataFrame, commodities: DataFrame,
                            percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of single-purchase amounts (quantity x price).

    ``percentile_approx`` keeps a mergeable quantile summary of bounded size
    per task; its rank error is at most 1 / ``accuracy``.
    """
    amounts = distinct_purchases(purchases).where(F.col("quantity").isNotNull()).join(
        _prices(commodities), "commodity_id", "inner").select(
        (F.col("quantity") * F.col("price")).alias("amount"))
    quantiles = amounts.agg(F.percentile_approx("amount", list(percentiles), accuracy).alias("q"))
    return quantiles.select(F.posexplode("q").alias("i", "amount")).select(
        F.element_at(F.array(*[F.lit(p) for p in percentiles]), F.col("i") + 1).alias("percentile"),
        F.col("amount").cast("double"))


REFERENCES = ("client", "commodity", "shop", "country")


def _keyed(reference: str, key: str) -> F.Column:
    return F.struct(F.lit(reference).alias("reference"), F.col(key).cast("long").alias("k"))


def dangling_references(purchases: DataFrame, clients: DataFrame, commodities: DataFrame,
                        shops: DataFrame, countries: DataFrame) -> DataFrame:
    """Null and dangling foreign keys of purchases (and of shops' countries).

    The three purchase keys are stacked as (reference, key) pairs, so the
    purchases are read and de-duplicated once.  Facts are then counted per
    key value, and the join with the known keys sees each distinct key once,
    however many facts share it.
    """
    stacked = distinct_purchases(purchases).select(F.explode(F.array(
        _keyed("client", "client_id"),
        _keyed("commodity", "commodity_id"),
        _keyed("shop", "pos_id"))).alias("r")).select("r.*")
    facts = stacked.unionByName(shops.select(_keyed("country", "country_id").alias("r")).select("r.*"))
    per_key = facts.groupBy("reference", "k").agg(F.count(F.lit(1)).alias("n"))
    known = (clients.select(_keyed("client", "client_id").alias("r"))
             .unionByName(commodities.select(_keyed("commodity", "commodity_id").alias("r")))
             .unionByName(shops.select(_keyed("shop", "shop_id").alias("r")))
             .unionByName(countries.select(_keyed("country", "country_id").alias("r")))
             .select("r.*").where(F.col("k").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
    joined = per_key.join(known, ["reference", "k"], "left")
    dangling = F.col("k").isNotNull() & F.col("_hit").isNull()
    found = joined.groupBy("reference").agg(
        F.sum("n").alias("checked_rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(dangling, F.col("n"))).alias("dangling_rows"),
        F.count_if(dangling).alias("distinct_dangling_keys"),
    )
    # Every reference gets a row, with zeros when it has no facts at all.
    names = purchases.sparkSession.createDataFrame([(r,) for r in REFERENCES], "reference string")
    return names.join(found, "reference", "left").select(
        "reference", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                       for c in ("checked_rows", "null_rows", "dangling_rows", "distinct_dangling_keys")])


def country_name_collisions(countries: DataFrame) -> DataFrame:
    """Names held by two or more distinct country ids."""
    per_name = countries.groupBy("name").agg(
        F.array_sort(F.collect_set("country_id")).alias("country_ids"))
    return per_name.select("name", "country_ids", F.size("country_ids").alias("id_count")).where(
        F.col("id_count") >= 2)


def new_purchases(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Purchases of ``incoming`` whose id is not yet in ``target``, once each."""
    return distinct_purchases(incoming).join(target.select("purchase_id"), "purchase_id", "left_anti")
