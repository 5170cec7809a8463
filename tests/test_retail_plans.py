import pytest
from pyspark.sql import SparkSession

from streamtally.plans import retail
from tests.compare import assert_same_rows, duck_connection



def shops_like(spark: SparkSession, folder: str):
    return retail.gen_points_of_sale(spark, folder, n=retail.sizes_of(spark, folder).shops)


def purchases_like(spark: SparkSession, folder: str):
    return retail.gen_purchases(spark, folder, n=retail.sizes_of(spark, folder).purchases)


def dataset_like(spark: SparkSession, folder: str):
    return retail.gen_retail_dataset(spark, folder, sizes=retail.sizes_of(spark, folder))


# The statements generate as many rows as the tables hold.
EXACT = [
    (retail.scan_countries, retail.SCAN_COUNTRIES_SQL),
    (retail.country_name_collisions, retail.COUNTRY_NAME_COLLISIONS_SQL),
    (retail.id_bounds, retail.ID_BOUNDS_SQL),
    (retail.csv_sink, retail.CSV_SINK_SQL),
    (retail.client_spend_totals, retail.CLIENT_SPEND_TOTALS_SQL),
    (retail.top_clients_by_spend, retail.TOP_CLIENTS_BY_SPEND_SQL),
    (retail.commodity_sales_totals, retail.COMMODITY_SALES_TOTALS_SQL),
    (retail.shop_sales_totals, retail.SHOP_SALES_TOTALS_SQL),
    (retail.revenue_by_country, retail.REVENUE_BY_COUNTRY_SQL),
    (retail.quantity_histogram, retail.QUANTITY_HISTOGRAM_SQL),
    (retail.hot_key_report, retail.HOT_KEY_REPORT_SQL),
    (retail.dangling_reference_report, retail.DANGLING_REFERENCE_REPORT_SQL),
    (retail.purchase_dedup, retail.PURCHASE_DEDUP_SQL),
    (retail.gen_clients, retail.GEN_CLIENTS_SQL),
    (retail.gen_commodities, retail.GEN_COMMODITIES_SQL),
    (shops_like, retail.GEN_POINTS_OF_SALE_SQL),
    (purchases_like, retail.GEN_PURCHASES_SQL),
    (dataset_like, retail.GEN_RETAIL_DATASET_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql, rel=1e-9)
