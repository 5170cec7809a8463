import pytest

from streamtally.plans import streams
from tests.compare import assert_same_rows, duck_connection

EXACT = [
    (streams.stream_source, streams.STREAM_SOURCE_SQL),
    (streams.stream_sink, streams.STREAM_SINK_SQL),
    (streams.text_cleanser, streams.TEXT_CLEANSER_SQL),
    (streams.stream_tap_metrics, streams.STREAM_TAP_METRICS_SQL),
    (streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
    (streams.streaming_text_count, streams.STREAMING_TEXT_COUNT_SQL),
    (streams.publish_and_count, streams.PUBLISH_AND_COUNT_SQL),
    (streams.changelog_dedup, streams.CHANGELOG_DEDUP_SQL),
    (streams.changelog_snapshot_upsert, streams.CHANGELOG_SNAPSHOT_UPSERT_SQL),
    (streams.changelog_source, streams.CHANGELOG_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)
