"""Streaming jobs over small channels built in the test.

All records, words and wire bytes below are made up for the tests.
"""

import datetime as dt


from streamtally import schemas
from streamtally.operators import changelog
from streamtally.plans import producers, streams
from streamtally.session import new_run_dir
from streamtally.sources import channels
from streamtally.streaming import jobs

T0 = dt.datetime(2026, 3, 1)


def _records(spark, rows):
    return spark.createDataFrame(
        [(p, o, None, v, "console", T0) for p, o, v in rows], schemas.TEXT_RECORDS)


def _counter(spark, run):
    jobs.run_record_counter(channels.stream_channel(spark, f"{run}/in", schemas.TEXT_RECORDS),
                            f"{run}/changelog", f"{run}/checkpoint")
    return jobs.read_changelog(spark, f"{run}/changelog")


def _rows(df):
    return sorted((r.word, r["count"], r.batch_id) for r in df.collect())


def test_changelog_over_three_runs(spark):
    run = new_run_dir(spark, "test-three-runs")
    channels.append_records(_records(spark, [(0, 0, "Red, red blue")]), f"{run}/in")
    assert _rows(_counter(spark, run)) == [("blue", 1, 0), ("red", 2, 0)]
    channels.append_records(_records(spark, [(0, 1, "red - green")]), f"{run}/in")
    assert _rows(_counter(spark, run)) == [
        ("", 1, 1), ("blue", 1, 0), ("green", 1, 1), ("red", 2, 0), ("red", 3, 1)]
    before = _rows(_counter(spark, run))
    assert before == _rows(_counter(spark, run))
    snapshot = jobs.changelog_snapshot(jobs.read_changelog(spark, f"{run}/changelog"))
    assert sorted((r.word, r["count"]) for r in snapshot.collect()) == [
        ("", 1), ("blue", 1), ("green", 1), ("red", 3)]


def test_redelivered_record_counts_once_across_runs(spark):
    run = new_run_dir(spark, "test-redelivery")
    channels.append_records(_records(spark, [(0, 0, "a b"), (0, 0, "a b")]), f"{run}/in")
    _counter(spark, run)
    channels.append_records(_records(spark, [(0, 0, "a b"), (1, 0, "a")]), f"{run}/in")
    snapshot = jobs.changelog_snapshot(_counter(spark, run))
    assert sorted((r.word, r["count"]) for r in snapshot.collect()) == [("a", 2), ("b", 1)]


def test_replayed_batch_is_skipped(spark):
    root = new_run_dir(spark, "test-replay")
    first = spark.createDataFrame([("x", 1)], "word string, count bigint")
    again = spark.createDataFrame([("x", 99)], "word string, count bigint")
    assert channels.write_batch(first, root, 0)
    assert not channels.write_batch(again, root, 0)
    assert [r["count"] for r in jobs.read_changelog(spark, root).collect()] == [1]


def _wire(spark, rows):
    return spark.createDataFrame(
        [(p, o, w.encode(), c.to_bytes(8, "big", signed=True), T0) for p, o, w, c in rows],
        schemas.COUNT_CHANGELOG)


def test_group_readers_are_independent_and_resume(spark):
    run = new_run_dir(spark, "test-groups")
    channels.append_records(_wire(spark, [(0, 0, "a", 1), (0, 1, "a", 2), (0, 1, "a", 2)]), f"{run}/cl")

    def read(group):
        stream = channels.stream_channel(spark, f"{run}/cl", schemas.COUNT_CHANGELOG)
        jobs.run_group_reader(stream, group, f"{run}/{group}/out", f"{run}/{group}/ck")
        return sorted((r.offset_no, r["count"]) for r in spark.read.parquet(f"{run}/{group}/out").collect())

    assert read("g1") == [(0, 1), (1, 2)]
    channels.append_records(_wire(spark, [(1, 0, "b", 1)]), f"{run}/cl")
    # The restarted group reads only the new record; the new group reads all.
    assert read("g1") == [(0, 1), (0, 1), (1, 2)]
    assert read("g2") == [(0, 1), (0, 1), (1, 2)]


def test_snapshot_upsert_keeps_latest_and_ignores_replays(spark):
    run = new_run_dir(spark, "test-upsert")
    channels.append_records(_wire(spark, [(0, 5, "a", 3), (0, 2, "a", 1)]), f"{run}/cl")
    jobs.run_snapshot_upsert(channels.stream_channel(spark, f"{run}/cl", schemas.COUNT_CHANGELOG),
                             f"{run}/totals", f"{run}/ck")
    channels.append_records(_wire(spark, [(0, 3, "a", 2), (0, 5, "a", 3), (1, 0, "b", 4)]), f"{run}/cl")
    jobs.run_snapshot_upsert(channels.stream_channel(spark, f"{run}/cl", schemas.COUNT_CHANGELOG),
                             f"{run}/totals", f"{run}/ck")
    got = sorted((r.word, r["count"], r.offset_no) for r in jobs.read_totals(spark, f"{run}/totals").collect())
    assert got == [("a", 3, 5), ("b", 4, 0)]
    replay = spark.createDataFrame([("a", 100, 0, 9)], "word string, count bigint, partition_no int, offset_no bigint")
    assert not channels.write_batch(replay, f"{run}/totals/updates", 1)
    assert sorted((r.word, r["count"]) for r in jobs.read_totals(spark, f"{run}/totals").collect()) == [
        ("a", 3), ("b", 4)]


def test_snapshot_upsert_consolidates_without_changing_totals(spark):
    run = new_run_dir(spark, "test-consolidate")
    rows = [(0, 0, "a", 1), (0, 1, "a", 2), (1, 0, "b", 1), (0, 2, "a", 3), (1, 1, "b", 2)]
    for row in rows:
        channels.append_records(_wire(spark, [row]).coalesce(1), f"{run}/cl")
    stream = channels.stream_channel(spark, f"{run}/cl", schemas.COUNT_CHANGELOG, max_files_per_trigger=1)
    jobs.run_snapshot_upsert(stream, f"{run}/totals", f"{run}/ck", consolidate_every=2)
    base = channels.VersionedTable(spark, f"{run}/totals/base", jobs.TOTALS_SCHEMA)
    assert base.covered_batch() == 3
    got = sorted((r.word, r["count"], r.partition_no, r.offset_no)
                 for r in jobs.read_totals(spark, f"{run}/totals").collect())
    assert got == [("a", 3, 0, 2), ("b", 2, 1, 1)]


def test_channel_append_stream_is_exactly_once_across_restarts(spark):
    run = new_run_dir(spark, "test-sink")
    lines = spark.createDataFrame([(1, 0, None, "hello"), (1, 1, None, "")], schemas.LINE_RECORDS)
    channels.append_records(lines, f"{run}/staging")
    for _ in range(2):
        channels.append_stream(channels.stream_channel(spark, f"{run}/staging", schemas.LINE_RECORDS),
                               f"{run}/channel", f"{run}/ck")
    assert channels.read_channel(spark, f"{run}/channel", schemas.LINE_RECORDS).count() == 2


def test_cleanser_positions_and_null_values(spark):
    run = new_run_dir(spark, "test-cleanser")
    channels.append_records(_records(spark, [(0, 0, "A b\n\nc"), (0, 1, None), (0, 2, "")]), f"{run}/in")
    jobs.run_cleanser(channels.stream_channel(spark, f"{run}/in", schemas.TEXT_RECORDS),
                      f"{run}/tokens", f"{run}/metrics", f"{run}/ck")
    got = sorted((r.offset_no, r.token_no, r.word)
                 for r in channels.read_channel(spark, f"{run}/tokens", schemas.TOKENS).collect())
    assert got == [(0, 0, "a"), (0, 1, "b"), (0, 2, ""), (0, 3, "c"), (2, 0, "")]


def _cleanse(spark, run, **limits):
    stream = channels.stream_channel(spark, f"{run}/in", schemas.TEXT_RECORDS, **limits)
    jobs.run_cleanser(stream, f"{run}/tokens", f"{run}/metrics", f"{run}/ck")
    return sorted(map(tuple, jobs.read_tap_metrics(spark, f"{run}/metrics").collect()))


def test_cleanser_reports_stage_metrics_per_micro_batch(spark):
    run = new_run_dir(spark, "test-tap")
    channels.append_records(_records(spark, [(0, 0, "a -"), (0, 0, "a -"), (0, 1, None)]), f"{run}/in")
    assert _cleanse(spark, run) == [(0, 2, 1, 1, 0)]
    channels.append_records(_records(spark, [(1, 0, "")]), f"{run}/in")
    assert _cleanse(spark, run) == [(0, 2, 1, 1, 0), (1, 1, 0, 1, 1)]


def test_metrics_outlast_the_progress_reports_spark_keeps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    run = new_run_dir(spark, "test-many-batches")
    for i in range(5):
        channels.append_records(_records(session, [(0, i, "a b")]).coalesce(1), f"{run}/in")
    assert _cleanse(session, run, max_files_per_trigger=1) == [(i, 1, 0, 2, 0) for i in range(5)]


def test_replayed_batch_adds_the_metrics_it_lacks(spark):
    run = new_run_dir(spark, "test-tap-replay")
    channels.append_records(_records(spark, [(0, 0, "a b")]), f"{run}/in")
    written = spark.createDataFrame([(0, 0, 0, None, "a"), (0, 0, 1, None, "b")], schemas.TOKENS)
    assert channels.write_batch(written, f"{run}/tokens", 0)
    assert _cleanse(spark, run) == [(0, 1, 0, 2, 0)]
    assert channels.read_channel(spark, f"{run}/tokens", schemas.TOKENS).count() == 2


def test_both_producers_feed_one_count(spark):
    run = new_run_dir(spark, "test-producers")
    files = spark.createDataFrame([(1, "p", T0, 9, "Red, red\n- x"), (2, "q", T0, 0, "")], schemas.TEXT_FILES)
    lines = spark.createDataFrame(
        [(1, 0, "red  tea", T0), (1, 1, "Exit", T0), (1, 2, "exit", T0), (1, 3, "exit", T0), (1, 4, "late", T0)],
        schemas.CONSOLE_LINES)
    expected = [("", 2, ": 2"), ("exit", 1, "exit: 1"), ("red", 3, "red: 3"), ("tea", 1, "tea: 1"), ("x", 1, "x: 1")]
    for publish, source in [(producers.publish_files, files), (producers.publish_lines, lines)]:
        publish(source, f"{run}/text")
    assert sorted(map(tuple, streams.count_produced(spark, f"{run}/text", run).collect())) == expected
    # Published again, later: no count changes.
    producers.publish_files(files, f"{run}/text")
    assert sorted(map(tuple, streams.count_produced(spark, f"{run}/text", run).collect())) == expected


def test_compaction_keeps_unread_and_last_records(spark):
    log = _wire(spark, [(0, 0, "a", 1), (0, 1, "a", 2), (0, 2, "b", 1), (0, 3, "a", 3), (0, 3, "a", 3),
                        (0, 4, "a", 4), (1, 0, "c", 1), (1, 1, "c", 2)])
    later = T0 + dt.timedelta(hours=1)
    commits = spark.createDataFrame([("g", 0, 4, T0), ("g", 0, 3, later), ("g", 0, 2, later), ("h", 0, 5, T0)],
                                    schemas.CONSUMER_COMMITS)
    kept = changelog.compact(log, commits)
    assert sorted((r.partition_no, r.offset_no) for r in kept.collect()) == [(0, 2), (0, 3), (0, 4), (1, 1)]
    assert sorted(map(tuple, changelog.compact(kept, commits).collect())) == sorted(map(tuple, kept.collect()))


def test_kafka_records_use_the_wire_form(spark):
    counts = spark.createDataFrame([("żółw", 3), ("", -1)], "word string, count bigint")
    rows = {bytes(r.key): bytes(r.value) for r in
            channels.kafka_records(counts, "word", "count", long_value=True).collect()}
    assert rows == {"żółw".encode(): (3).to_bytes(8, "big"), b"": (-1).to_bytes(8, "big", signed=True)}
    lines = spark.createDataFrame([("a b",)], "value string")
    row = channels.kafka_records(lines, None, "value").first()
    assert row.key is None and bytes(row.value) == b"a b"


def test_stream_table_reads_a_folder_table(spark):
    from streamtally.sources.tables import stream_table
    folder = new_run_dir(spark, "test-folder-table")
    _records(spark, [(0, 0, "x y"), (0, 1, "z")]).repartition(2).write.parquet(f"{folder}/text_records.parquet")
    query = (stream_table(spark, folder, "text_records", schemas.TEXT_RECORDS).writeStream
             .format("parquet").option("checkpointLocation", f"{folder}/ck")
             .trigger(availableNow=True).start(f"{folder}/out"))
    channels.run_until_idle(query)
    assert spark.read.parquet(f"{folder}/out").count() == 2


def test_totals_do_not_depend_on_micro_batching(spark):
    from streamtally.operators import counts, text
    run = new_run_dir(spark, "test-batching")
    texts = ["Red, red blue", "red - green", "", "a\n\nb  c", "blue\tred \n"]
    for i, value in enumerate(texts):
        channels.append_records(_records(spark, [(i % 2, i, value), (i % 2, i, value)]), f"{run}/in")
    stream = channels.stream_channel(spark, f"{run}/in", schemas.TEXT_RECORDS, max_files_per_trigger=1)
    jobs.run_record_counter(stream, f"{run}/changelog", f"{run}/checkpoint")
    changelog = jobs.read_changelog(spark, f"{run}/changelog")
    assert changelog.select("batch_id").distinct().count() > 1
    batch = counts.count_words(text.explode_words(
        text.distinct_records(channels.read_channel(spark, f"{run}/in", schemas.TEXT_RECORDS)), "value", []))
    final = jobs.changelog_snapshot(changelog)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))


def test_uncommitted_outputs_are_ignored_and_never_removed(spark):
    import os
    import pytest
    root = new_run_dir(spark, "test-uncommitted")
    local = root.replace("file:", "")
    schema = spark.createDataFrame([], "word string, count bigint").schema
    os.makedirs(f"{local}/totals/v=0")
    with open(f"{local}/totals/v=0/part-left-by-a-failed-write.parquet", "w") as handle:
        handle.write("not parquet")
    table = channels.VersionedTable(spark, f"{root}/totals", schema)
    assert table.latest_version() is None and table.read().count() == 0
    assert table.merge(spark.createDataFrame([("a", 1)], schema), lambda cur, inc: cur.unionByName(inc))
    assert table.latest_version() == 1
    assert os.path.exists(f"{local}/totals/v=0/part-left-by-a-failed-write.parquet")
    os.makedirs(f"{local}/changelog/batch_id=3")
    with open(f"{local}/changelog/batch_id=3/part-00000.parquet", "w") as handle:
        handle.write("interrupted commit")
    with pytest.raises(RuntimeError, match="no commit marker"):
        channels.write_batch(spark.createDataFrame([("a", 1)], schema), f"{root}/changelog", 3)
    assert channels.write_batch(spark.createDataFrame([("a", 1)], schema), f"{root}/changelog", 4)
