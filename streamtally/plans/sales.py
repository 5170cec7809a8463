"""Sales jobs: what sells where and together, who buys alike, and the sales table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import baskets, retail, segments
from streamtally.plans.retail import VALID_COUNTRIES_SQL, client_spend_totals, countries, report_session
from streamtally.plans.streams import BATCH_BYTES
from streamtally.schemas import RETAIL_FILE_SCHEMAS
from streamtally.session import new_run_dir, streaming_session
from streamtally.sources.tables import read_table, stored, stream_table
from streamtally.streaming import sales


def country_bestsellers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best-selling commodities of each country, to plan its stock."""
    spark = report_session(spark, folder)
    return retail.country_bestsellers(*[read_table(spark, folder, t) for t in (
        "purchases", "commodities", "points_of_sale")], k)


def commodity_pairs(spark: SparkSession, folder: str, min_support: str = "0.01") -> DataFrame:
    """Commodities that at least 1% of clients buy both of, and how far that exceeds chance."""
    share = Decimal(min_support)
    in_baskets = stored(baskets.baskets(read_table(spark, folder, "purchases")), "baskets")
    common = stored(baskets.common_commodities(in_baskets, share), "common-commodities")
    return baskets.commodity_pairs(in_baskets, common, share)


def client_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Clients in k segments by how often they buy and how much they spend each time."""
    totals = client_spend_totals(spark, folder).select("client_id", "purchases", "spend")
    return segments.client_segments(stored(totals, "client-totals"), k)


def sales_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table after streaming in all purchases; unusable ones are set aside."""
    spark = streaming_session(spark)
    run = new_run_dir(spark, "sales-load")
    purchases = stream_table(spark, folder, "purchases", RETAIL_FILE_SCHEMAS["purchases"],
                             max_bytes_per_trigger=BATCH_BYTES)
    sales.run_sales_load(purchases, read_table(spark, folder, "commodities"),
                         read_table(spark, folder, "points_of_sale"), countries(spark, folder),
                         run, f"{run}/checkpoint")
    return sales.read_sales(spark, run)


# ---------------------------------------------------------------------------
# What each job returns, as DuckDB statements

COUNTRY_BESTSELLERS_SQL = """
SELECT country_id, rank::INT AS rank, commodity_id, purchases, units, units * price AS revenue
FROM (SELECT s.country_id, p.commodity_id, c.price, count(*)::BIGINT AS purchases,
             sum(p.quantity)::BIGINT AS units,
             row_number() OVER (PARTITION BY s.country_id
                                ORDER BY sum(p.quantity) DESC, p.commodity_id) AS rank
      FROM (SELECT DISTINCT * FROM purchases) p
      JOIN commodities c USING (commodity_id) JOIN points_of_sale s ON s.shop_id = p.pos_id
      WHERE p.quantity IS NOT NULL GROUP BY s.country_id, p.commodity_id, c.price)
WHERE rank <= 10
"""
COMMODITY_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT client_id, commodity_id FROM purchases),
n AS (SELECT count(DISTINCT client_id) AS n FROM b),
k AS (SELECT commodity_id, count(*) AS buyers FROM b GROUP BY commodity_id),
f AS (SELECT b.* FROM b JOIN k USING (commodity_id) CROSS JOIN n WHERE buyers >= 0.01 * n.n),
p AS (SELECT x.commodity_id AS commodity_a, y.commodity_id AS commodity_b, count(*)::BIGINT AS clients
      FROM f x JOIN f y ON x.client_id = y.client_id AND x.commodity_id < y.commodity_id GROUP BY ALL)
SELECT commodity_a, commodity_b, clients, clients / n.n AS support,
       clients * n.n::DOUBLE / (ka.buyers * kb.buyers) AS lift
FROM p CROSS JOIN n JOIN k ka ON ka.commodity_id = commodity_a JOIN k kb ON kb.commodity_id = commodity_b
WHERE clients >= 0.01 * n.n
"""
SALES_TABLE_LOAD_SQL = f"""
SELECT p.purchase_id, p.client_id, p.commodity_id, p.pos_id, p.quantity, c.price, p.quantity * c.price AS amount,
       s.country_id, n.code AS country_code, n.name AS country_name
FROM (SELECT DISTINCT * FROM purchases) p
JOIN commodities c USING (commodity_id) JOIN points_of_sale s ON s.shop_id = p.pos_id
LEFT JOIN (SELECT country_id, arg_min(code, line_no) AS code, arg_min(name, line_no) AS name
           FROM {VALID_COUNTRIES_SQL} GROUP BY country_id) n ON n.country_id = s.country_id
WHERE p.quantity IS NOT NULL
"""
