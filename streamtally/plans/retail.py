"""Retail jobs: loading the country file, reports, exports and generation.

Generation jobs size their output from the data set they are given (the row
counts of its tables), so the work they do grows with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import generate, retail
from streamtally.session import narrow_rows_session, new_run_dir
from streamtally.sources import channels, files, fs
from streamtally.sources.tables import read_table

DEFAULT_SEED = 42
MAX_PRICE = 1000.0
MAX_QUANTITY = 20


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def report_session(spark: SparkSession, folder: str) -> SparkSession:
    """A session for reports that remove copies of purchases, with bounded tasks."""
    return narrow_rows_session(spark, _t(spark, folder, "purchases").count())


def countries(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of the country file."""
    return files.valid_countries(files.parse_country_lines(_t(spark, folder, "country_lines")))


def scan_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed country rows; malformed lines go to a quarantine folder."""
    parsed = files.parse_country_lines(_t(spark, folder, "country_lines"))
    files.rejected_countries(parsed).write.mode("errorifexists").parquet(
        new_run_dir(spark, "country-rejects"))
    return files.valid_countries(parsed)


def country_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by two or more country ids."""
    return retail.country_name_collisions(countries(spark, folder))


def id_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Key bounds and row count of each retail dimension."""
    parts = [
        generate.id_bounds(_t(spark, folder, "client_ids"), "client_id", "client_ids"),
        generate.id_bounds(_t(spark, folder, "commodities"), "commodity_id", "commodities"),
        generate.id_bounds(_t(spark, folder, "points_of_sale"), "shop_id", "points_of_sale"),
        generate.id_bounds(countries(spark, folder), "country_id", "countries"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export purchases as comma-separated lines and read the lines back."""
    target = new_run_dir(spark, "purchases-csv")
    files.write_csv(_t(spark, folder, "purchases"), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def client_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, units and spend per client."""
    spark = report_session(spark, folder)
    return retail.client_spend_totals(_t(spark, folder, "purchases"), _t(spark, folder, "commodities"))


def top_clients_by_spend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k clients who spent the most, ranked."""
    spark = report_session(spark, folder)
    return retail.top_clients_by_spend(_t(spark, folder, "purchases"),
                                       _t(spark, folder, "commodities"), k)


def commodity_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, units and revenue per catalogue commodity."""
    spark = report_session(spark, folder)
    return retail.commodity_sales_totals(_t(spark, folder, "purchases"),
                                         _t(spark, folder, "commodities"))


def shop_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, units and revenue per point of sale."""
    spark = report_session(spark, folder)
    return retail.shop_sales_totals(_t(spark, folder, "purchases"), _t(spark, folder, "commodities"),
                                    _t(spark, folder, "points_of_sale"))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, units and revenue per country of the selling shop."""
    spark = report_session(spark, folder)
    return retail.revenue_by_country(_t(spark, folder, "purchases"), _t(spark, folder, "commodities"),
                                     _t(spark, folder, "points_of_sale"), countries(spark, folder))


def quantity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per quantity value and their share."""
    spark = report_session(spark, folder)
    return retail.quantity_histogram(_t(spark, folder, "purchases"))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values holding at least 1% of all purchases."""
    spark = report_session(spark, folder)
    return retail.hot_keys(_t(spark, folder, "purchases"))


def approx_distinct_clients_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Exact purchases and estimated distinct clients per country."""
    spark = report_session(spark, folder)
    return retail.approx_distinct_clients_by_country(_t(spark, folder, "purchases"),
                                                     _t(spark, folder, "points_of_sale"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of purchase amounts."""
    spark = report_session(spark, folder)
    return retail.approx_amount_quantiles(_t(spark, folder, "purchases"),
                                          _t(spark, folder, "commodities"))


def dangling_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null and dangling foreign keys per reference."""
    spark = report_session(spark, folder)
    return retail.dangling_references(
        _t(spark, folder, "purchases"), _t(spark, folder, "client_ids"),
        _t(spark, folder, "commodities"), _t(spark, folder, "points_of_sale"),
        countries(spark, folder))


def merge_purchases(spark: SparkSession, incoming: DataFrame, target: str) -> DataFrame:
    """Upsert purchases into the clean table at ``target`` by purchase id.

    Copies are identical, so the upsert only appends ids the table lacks;
    merging the same input again appends nothing.  Returns the table.
    """
    current = (channels.read_channel(spark, target, incoming.schema)
               if fs.exists(spark, target) else spark.createDataFrame([], incoming.schema))
    retail.new_purchases(incoming, current).write.mode("append").parquet(target)
    return channels.read_channel(spark, target, incoming.schema)


def purchase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The clean purchases table after merging every input row once."""
    return merge_purchases(spark, _t(spark, folder, "purchases"), new_run_dir(spark, "purchases-clean"))


# ---------------------------------------------------------------------------
# Generation


@dataclass(frozen=True)
class RetailSizes:
    clients: int = 1_000_000
    shops: int = 100_000
    commodities: int = 50_000
    purchases: int = 40_000_000
    max_price: float = MAX_PRICE
    max_quantity: int = MAX_QUANTITY


def sizes_of(spark: SparkSession, folder: str) -> RetailSizes:
    """Sizes matching the row counts of an existing data set."""
    return RetailSizes(
        clients=_t(spark, folder, "client_ids").count(),
        shops=_t(spark, folder, "points_of_sale").count(),
        commodities=_t(spark, folder, "commodities").count(),
        purchases=_t(spark, folder, "purchases").count(),
    )


RETAIL_TABLES = ("clients", "countries", "points_of_sale", "commodities", "purchases")


def generate_retail_dataset(spark: SparkSession, country_lines: DataFrame, target: str,
                            sizes: RetailSizes, seed: int = DEFAULT_SEED) -> None:
    """Write the five retail tables as comma-separated text below ``target``.

    Fails if ``target`` exists.  Dimension bounds for the purchases are those
    of the generated tables.
    """
    if fs.exists(spark, target):
        raise FileExistsError(f"target already exists: {target}")
    valid = files.valid_countries(files.parse_country_lines(country_lines)).select(
        "country_id", "code", "name")
    clients = generate.gen_clients(spark, sizes.clients)
    shops = generate.gen_points_of_sale(spark, valid, sizes.shops, seed)
    commodities = generate.gen_commodities(spark, sizes.commodities, sizes.max_price, seed)
    purchases = generate.gen_purchases(spark, clients, commodities, shops, sizes.purchases,
                                       sizes.max_quantity, seed)
    for name, table in zip(RETAIL_TABLES, (clients, valid, shops, commodities, purchases)):
        files.write_csv(table, f"{target}/{name}")


def load_retail_dataset(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Parse every exported retail table (with a ``reason`` for rejected lines)."""
    return {name: files.read_retail_table(spark, folder, name) for name in RETAIL_TABLES}


def describe_retail_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and first-column bounds of each exported table."""
    parts = []
    for name, table in load_retail_dataset(spark, folder).items():
        good = table.where(F.col("reason").isNull())
        key = good.columns[1]
        parts.append(good.agg(F.lit(name).alias("table_name"),
                              F.count(F.lit(1)).alias("row_count"),
                              F.min(key).cast("long").alias("min_id"),
                              F.max(key).cast("long").alias("max_id")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines parsed and lines set aside per exported table."""
    parts = [table.agg(F.lit(name).alias("table_name"),
                       F.count_if(F.col("reason").isNull()).cast("long").alias("row_count"),
                       F.count_if(F.col("reason").isNotNull()).cast("long").alias("rejected"))
             for name, table in load_retail_dataset(spark, folder).items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def gen_retail_dataset(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                       sizes: RetailSizes = RetailSizes()) -> DataFrame:
    """Generate the five tables and describe what was written.

    Countries come from ``folder``'s country file.
    """
    target = new_run_dir(spark, "retail")
    generate_retail_dataset(spark, _t(spark, folder, "country_lines"), target,
                            sizes, seed)
    return describe_retail_dataset(spark, target)


def gen_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client ids for as many clients as ``folder`` lists."""
    return generate.gen_clients(spark, _t(spark, folder, "client_ids").count())


def gen_commodities(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many commodities as ``folder``'s catalogue, with seeded prices."""
    return generate.gen_commodities(spark, _t(spark, folder, "commodities").count(), MAX_PRICE, seed)


def gen_points_of_sale(spark: SparkSession, folder: str, n: int = RetailSizes.shops,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Shops 1 to ``n``, in countries of ``folder``'s country file."""
    return generate.gen_points_of_sale(spark, countries(spark, folder), n, seed)


def gen_purchases(spark: SparkSession, folder: str, n: int = RetailSizes.purchases,
                  max_quantity: int = MAX_QUANTITY, seed: int = DEFAULT_SEED) -> DataFrame:
    """Purchases 1 to ``n``, keyed within the bounds of ``folder``'s dimensions.

    The purchases are exported as comma-separated text and read back.
    """
    generated = generate.gen_purchases(
        spark, _t(spark, folder, "client_ids"), _t(spark, folder, "commodities"),
        _t(spark, folder, "points_of_sale"), n, max_quantity, seed)
    target = new_run_dir(spark, "generated-purchases")
    files.write_csv(generated, f"{target}/purchases")
    parsed = files.read_retail_table(spark, target, "purchases")
    return parsed.where(F.col("reason").isNull()).drop("value", "reason")


# ---------------------------------------------------------------------------
# What each job returns, as DuckDB statements

_JAVA_TRIM_SQL = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _trim_sql(x: str) -> str:
    return _JAVA_TRIM_SQL.format(x=x)


_COUNTRY_FIELDS_SQL = """(SELECT line_no, line,
    CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM country_lines)"""
_COUNTRY_IDS_SQL = f"""(SELECT line_no, line, f, {_trim_sql('f[1]')} AS id_text FROM {_COUNTRY_FIELDS_SQL})"""
VALID_COUNTRIES_SQL = f"""(SELECT line_no, try_cast(id_text AS BIGINT)::INT AS country_id,
       {_trim_sql('f[2]')} AS code, {_trim_sql('f[3]')} AS name
FROM {_COUNTRY_IDS_SQL}
WHERE len(f) >= 3 AND regexp_full_match(id_text, '[+-]?[0-9]+')
  AND try_cast(id_text AS BIGINT) BETWEEN -2147483648 AND 2147483647)"""

SCAN_COUNTRIES_SQL = f"SELECT * FROM {VALID_COUNTRIES_SQL}"
COUNTRY_NAME_COLLISIONS_SQL = f"""
SELECT name, list_sort(list(DISTINCT country_id)) AS country_ids, count(DISTINCT country_id)::INT AS id_count
FROM {VALID_COUNTRIES_SQL} GROUP BY name HAVING count(DISTINCT country_id) >= 2
"""
ID_BOUNDS_SQL = f"""
SELECT 'client_ids' AS table_name, min(client_id)::BIGINT AS min_id, max(client_id)::BIGINT AS max_id,
       count(*)::BIGINT AS row_count FROM client_ids
UNION ALL SELECT 'commodities', min(commodity_id), max(commodity_id), count(*) FROM commodities
UNION ALL SELECT 'points_of_sale', min(shop_id), max(shop_id), count(*) FROM points_of_sale
UNION ALL SELECT 'countries', min(country_id), max(country_id), count(*) FROM {VALID_COUNTRIES_SQL}
"""
CSV_SINK_SQL = """
SELECT concat_ws(',', coalesce(purchase_id::VARCHAR, ''), coalesce(client_id::VARCHAR, ''),
                 coalesce(commodity_id::VARCHAR, ''), coalesce(quantity::VARCHAR, ''),
                 coalesce(pos_id::VARCHAR, '')) AS line
FROM purchases
"""
_P = "(SELECT DISTINCT * FROM purchases)"
CLIENT_SPEND_TOTALS_SQL = f"""
SELECT p.client_id, count(*)::BIGINT AS purchases, coalesce(sum(p.quantity), 0)::BIGINT AS units,
       coalesce(sum(p.quantity * c.price), 0.0) AS spend
FROM {_P} p LEFT JOIN commodities c USING (commodity_id)
GROUP BY p.client_id
"""
TOP_CLIENTS_BY_SPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY spend DESC, client_id)::INT AS rank, client_id, purchases, spend
FROM ({CLIENT_SPEND_TOTALS_SQL}) ORDER BY spend DESC, client_id LIMIT 10
"""
COMMODITY_SALES_TOTALS_SQL = f"""
SELECT c.commodity_id, c.price, coalesce(s.n, 0)::BIGINT AS purchases, coalesce(s.units, 0)::BIGINT AS units,
       coalesce(s.units, 0) * c.price AS revenue
FROM commodities c
LEFT JOIN (SELECT commodity_id, count(*) AS n, sum(quantity) AS units FROM {_P} GROUP BY 1) s
USING (commodity_id)
"""
SHOP_SALES_TOTALS_SQL = f"""
SELECT s.shop_id, s.country_id, coalesce(a.n, 0)::BIGINT AS purchases, coalesce(a.units, 0)::BIGINT AS units,
       coalesce(a.revenue, 0.0) AS revenue
FROM points_of_sale s
LEFT JOIN (SELECT p.pos_id, count(*) AS n, sum(p.quantity) AS units, sum(p.quantity * c.price) AS revenue
           FROM {_P} p LEFT JOIN commodities c USING (commodity_id)
           WHERE p.pos_id IS NOT NULL GROUP BY 1) a
ON a.pos_id = s.shop_id
"""
REVENUE_BY_COUNTRY_SQL = f"""
WITH names AS (SELECT country_id, arg_min(name, line_no) AS name FROM {VALID_COUNTRIES_SQL} GROUP BY 1)
SELECT s.country_id, n.name, count(*)::BIGINT AS purchases, sum(p.quantity)::BIGINT AS units,
       sum(p.quantity * c.price) AS revenue
FROM {_P} p JOIN commodities c USING (commodity_id) JOIN points_of_sale s ON s.shop_id = p.pos_id
LEFT JOIN names n ON n.country_id = s.country_id
WHERE p.quantity IS NOT NULL
GROUP BY s.country_id, n.name
"""
QUANTITY_HISTOGRAM_SQL = f"""
SELECT quantity, count(*)::BIGINT AS purchases, count(*) / sum(count(*)) OVER () AS share
FROM {_P} GROUP BY quantity
"""
HOT_KEY_REPORT_SQL = f"""
WITH p AS {_P}, n AS (SELECT count(*) AS n FROM p),
k AS (SELECT 'client_id' AS column_name, client_id AS key_value FROM p
      UNION ALL SELECT 'commodity_id', commodity_id FROM p
      UNION ALL SELECT 'pos_id', pos_id FROM p)
SELECT column_name, key_value, count(*)::BIGINT AS purchases, count(*) / any_value(n.n) AS share
FROM k, n WHERE key_value IS NOT NULL
GROUP BY column_name, key_value HAVING count(*) >= 0.01 * any_value(n.n)
"""


def _dangling_sql(name: str, facts: str, key: str, dim: str, dim_key: str) -> str:
    return f"""
SELECT '{name}' AS reference, count(*)::BIGINT AS checked_rows,
       count(*) FILTER (WHERE f.{key} IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND d.k IS NULL)::BIGINT AS dangling_rows,
       count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND d.k IS NULL)::BIGINT
         AS distinct_dangling_keys
FROM {facts} f LEFT JOIN (SELECT DISTINCT {dim_key} AS k FROM {dim}) d ON d.k = f.{key}"""


DANGLING_REFERENCE_REPORT_SQL = " UNION ALL ".join([
    _dangling_sql("client", _P, "client_id", "client_ids", "client_id"),
    _dangling_sql("commodity", _P, "commodity_id", "commodities", "commodity_id"),
    _dangling_sql("shop", _P, "pos_id", "points_of_sale", "shop_id"),
    _dangling_sql("country", "points_of_sale", "country_id", VALID_COUNTRIES_SQL, "country_id"),
])
PURCHASE_DEDUP_SQL = f"SELECT * FROM {_P}"


def _draw_sql(seed: int, column: str, id_expr: str) -> str:
    return f"('0x' || substr(md5('{seed}:{column}:' || {id_expr}), 1, 13))::BIGINT"


GEN_CLIENTS_SQL = "SELECT range AS client_id FROM range(1, (SELECT count(*) FROM client_ids) + 2)"
GEN_COMMODITIES_SQL = f"""
SELECT range AS commodity_id, {_draw_sql(DEFAULT_SEED, 'price', 'range')}::DOUBLE / 4503599627370496 * 1000 AS price
FROM range(1, (SELECT count(*) FROM commodities) + 1)
"""
GEN_POINTS_OF_SALE_SQL = f"""
WITH b AS (SELECT min(country_id) AS lo, max(country_id) AS hi FROM {VALID_COUNTRIES_SQL})
SELECT range AS shop_id, (lo + {_draw_sql(DEFAULT_SEED, 'country_id', 'range')} % (hi - lo + 1))::INT AS country_id
FROM range(1, (SELECT count(*) FROM points_of_sale) + 1), b
"""
GEN_PURCHASES_SQL = f"""
WITH c AS (SELECT min(client_id) AS lo, max(client_id) AS hi FROM client_ids),
m AS (SELECT min(commodity_id) AS lo, max(commodity_id) AS hi FROM commodities),
s AS (SELECT min(shop_id) AS lo, max(shop_id) AS hi FROM points_of_sale)
SELECT range AS purchase_id,
       c.lo + {_draw_sql(DEFAULT_SEED, 'client_id', 'range')} % (c.hi - c.lo + 1) AS client_id,
       m.lo + {_draw_sql(DEFAULT_SEED, 'commodity_id', 'range')} % (m.hi - m.lo + 1) AS commodity_id,
       ({_draw_sql(DEFAULT_SEED, 'quantity', 'range')} % {MAX_QUANTITY})::INT AS quantity,
       s.lo + {_draw_sql(DEFAULT_SEED, 'pos_id', 'range')} % (s.hi - s.lo + 1) AS pos_id
FROM range(1, (SELECT count(*) FROM purchases) + 1), c, m, s
"""
GEN_RETAIL_DATASET_SQL = f"""
SELECT 'clients' AS table_name, count(*) + 1 AS row_count, 1::BIGINT AS min_id, count(*) + 1 AS max_id FROM client_ids
UNION ALL SELECT 'countries', count(*), min(country_id), max(country_id) FROM {VALID_COUNTRIES_SQL}
UNION ALL SELECT 'points_of_sale', count(*), 1, count(*) FROM points_of_sale
UNION ALL SELECT 'commodities', count(*), 1, count(*) FROM commodities
UNION ALL SELECT 'purchases', count(*), 1, count(*) FROM purchases
"""
