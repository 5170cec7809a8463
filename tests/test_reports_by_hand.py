"""Reports over tables small enough to work out every row by hand."""

import datetime as dt

import pytest

from streamtally import schemas
from streamtally.plans import changelog, channel, producers, retail

T1, T2 = (dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (1, 2))


def total(n: int) -> bytearray:
    return bytearray(n.to_bytes(8, "big", signed=True))


# Made up: copies of rows, missing and unknown keys, and lines that do not parse.
TABLES = {
    "purchases": ("purchase_id long, client_id long, commodity_id long, quantity int, pos_id long", [
        (1, 1, 10, 2, 1), (1, 1, 10, 2, 1), (2, 1, 11, 3, 2), (3, 2, 10, None, 1), (4, 2, 99, 5, 1),
        (5, 3, 11, 0, None), (6, 3, 11, 5, 77), (7, 3, 10, 1, 3)]),
    "commodities": ("commodity_id long, price double", [(10, 2.5), (11, 1.0), (12, 7.0)]),
    "points_of_sale": ("shop_id long, country_id int", [(1, 7), (2, 8), (3, 9), (4, 7)]),
    "country_lines": ("line_no long, line string", [
        (1, "7, AA, Seaside"), (2, "8, BB, Hills, Republic of"), (3, "5, CC, Hills"), (4, "7, AA, Seaside"),
        (5, "9, DD"), (6, "x, EE, Hills")]),
    "text_files": (schemas.TEXT_FILES, [
        (n, f"{n}.txt", T1, len(body.encode()), body)
        for n, body in enumerate(["Go - go\n", "Go - go\n", "", "Go - go", "é é", "é é"], 1)]),
    "console_lines": (schemas.CONSOLE_LINES, [
        (1, 0, "a - ", T1), (1, 1, "go! Go", T1), (1, 1, "go! Go", T1), (1, 2, "exit", T1), (1, 3, "never", T1),
        (2, 0, "exit ", T1)]),
    "text_records": (schemas.TEXT_RECORDS, [
        (0, 0, None, "b a\nA", "bulk", T1), (0, 0, None, "b a\nA", "bulk", T1), (0, 1, None, None, "file", T1),
        (1, 0, None, "", "console", T1), (1, 1, None, "b!", "file", T1)]),
    "count_changelog": (schemas.COUNT_CHANGELOG, [
        (0, 0, bytearray(b"go"), total(1), T2), (0, 1, bytearray(b"go"), total(3), T1),
        (0, 1, bytearray(b"go"), total(3), T1), (1, 0, bytearray(b""), total(2), T1)]),
    "consumer_commits": (schemas.CONSUMER_COMMITS, [
        ("a", 0, 1, T2), ("a", 0, 2, T2), ("a", 0, 0, T1), ("A", 1, 0, T1), ("a", 5, 0, T1)]),
}
REPORTS = [
    (retail.client_spend_totals, [(1, 2, 5, 8.0), (2, 2, 5, 0.0), (3, 3, 6, 7.5)]),
    (retail.top_clients_by_spend, [(1, 1, 2, 8.0), (2, 3, 3, 7.5), (3, 2, 2, 0.0)]),
    (retail.commodity_sales_totals, [(10, 2.5, 3, 3, 7.5), (11, 1.0, 3, 8, 8.0), (12, 7.0, 0, 0, 0.0)]),
    (retail.shop_sales_totals, [(1, 7, 3, 7, 5.0), (2, 8, 1, 3, 3.0), (3, 9, 1, 1, 2.5), (4, 7, 0, 0, 0.0)]),
    (retail.revenue_by_country, [(7, "Seaside", 1, 2, 5.0), (8, "Hills", 1, 3, 3.0), (9, None, 1, 1, 2.5)]),
    (retail.quantity_histogram, [(None, 1, 1 / 7), (0, 1, 1 / 7), (1, 1, 1 / 7), (2, 1, 1 / 7), (3, 1, 1 / 7),
                                 (5, 2, 2 / 7)]),
    (retail.country_name_collisions, [("Hills", [5, 8], 2)]),
    (producers.file_token_totals, [(1, "1.txt", 3, 3), (2, "2.txt", 3, 3), (3, "3.txt", 0, 0), (4, "4.txt", 3, 3),
                                   (5, "5.txt", 2, 1), (6, "6.txt", 2, 1)]),
    (producers.duplicate_file_report, [(1, [1, 2], 2, 8), (5, [5, 6], 2, 5)]),
    # A dash is an empty word as a file token, but trails off at the end of a typed line.
    (producers.source_word_count, [("", 3), ("a", 1), ("exit", 1), ("go", 8), ("é", 4)]),
    (producers.console_file_route_diff, [("", 0, 1)]),
    (channel.top_words, [(1, "a", 2), (2, "b", 2), (3, "", 1)]),
    (changelog.changelog_snapshot, [("", 2, 1, 0), ("go", 3, 0, 1)]),
    (changelog.format_counts, [(0, 0, "go: 1"), (0, 1, "go: 3"), (1, 0, ": 2")]),
    (changelog.consumer_lag, [("A", 1, 0, 1, 1), ("a", 0, 2, 2, 0), ("a", 5, 0, 0, 0)]),
]


def write_tables(spark, folder, tables) -> str:
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("tables"), TABLES)


@pytest.mark.parametrize("report,expected", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report(spark, folder, report, expected):
    rows = [tuple(row) for row in report(spark, folder).collect()]
    assert sorted(rows, key=lambda row: [(v is not None, v) for v in row]) == expected


def test_keys_are_hot_from_one_percent_on(spark, tmp_path):
    # Client 1 has two of 200 purchases; every other client and commodity has one.
    rows = [(n, max(1, n), 1000 + n, 1, None if n else 5) for n in range(200)]
    folder = write_tables(spark, tmp_path, {"purchases": (TABLES["purchases"][0], [*rows, rows[7]])})
    assert [tuple(r) for r in retail.hot_key_report(spark, folder).collect()] == [("client_id", 1, 2, 0.01)]
