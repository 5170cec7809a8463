import pytest

from streamtally.plans import producers
from tests.compare import assert_same_rows, duck_connection

EXACT = [
    (producers.scan_file_tokens, producers.SCAN_FILE_TOKENS_SQL),
    (producers.file_token_totals, producers.FILE_TOKEN_TOTALS_SQL),
    (producers.ingest_lines, producers.INGEST_LINES_SQL),
    (producers.console_session_summary, producers.CONSOLE_SESSION_SUMMARY_SQL),
    (producers.duplicate_file_report, producers.DUPLICATE_FILE_REPORT_SQL),
    (producers.source_word_count, producers.SOURCE_WORD_COUNT_SQL),
    (producers.console_file_route_diff, producers.CONSOLE_FILE_ROUTE_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)
