import pytest

from streamtally.plans import changelog, channel
from tests.compare import assert_same_rows, duck_connection

EXACT = [
    (channel.lowercase_text, channel.LOWERCASE_TEXT_SQL),
    (channel.strip_punctuation, channel.STRIP_PUNCTUATION_SQL),
    (channel.split_lines, channel.SPLIT_LINES_SQL),
    (channel.split_tabs, channel.SPLIT_TABS_SQL),
    (channel.split_spaces, channel.SPLIT_SPACES_SQL),
    (channel.rekey_by_value, channel.REKEY_BY_VALUE_SQL),
    (channel.tap_records, channel.TAP_RECORDS_SQL),
    (channel.top_words, channel.TOP_WORDS_SQL),
    (channel.vocabulary_growth, channel.VOCABULARY_GROWTH_SQL),
    (channel.late_record_audit, channel.LATE_RECORD_AUDIT_SQL),
    (changelog.record_decode, changelog.RECORD_DECODE_SQL),
    (changelog.format_counts, changelog.FORMAT_COUNTS_SQL),
    (changelog.changelog_snapshot, changelog.CHANGELOG_SNAPSHOT_SQL),
    (changelog.changelog_order_audit, changelog.CHANGELOG_ORDER_AUDIT_SQL),
    (changelog.consumer_lag, changelog.CONSUMER_LAG_SQL),
    (changelog.changelog_console, changelog.CHANGELOG_CONSOLE_SQL),
    (changelog.changelog_compact, changelog.CHANGELOG_COMPACT_SQL),
    (changelog.word_totals_merge, changelog.WORD_TOTALS_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)
