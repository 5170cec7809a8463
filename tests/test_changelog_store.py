from pyspark.sql import functions as F

from streamtally.session import new_run_dir
from streamtally.sources import channels
from streamtally.streaming import changelog_store as store
from streamtally.streaming import jobs

BATCHES = [{"a": 1, "b": 1, "": 4}, {"a": 3}, {"b": 2, "c": 1}, {"a": 5}]


def publish(spark, root, batch_id):
    rows = spark.createDataFrame(list(BATCHES[batch_id].items()), "word string, count long")
    channels.write_batch(rows, root, batch_id)


def stored_updates(spark, root):
    return sorted(tuple(r) for r in store.read_changelog(spark, root).select("batch_id", "word", "count").collect())


def received(spark, group):
    return sorted(tuple(r) for r in store.read_deliveries(spark, group).select("published_in", "word", "count").collect())


def updates(*batches):
    return sorted((b, w, n) for b in batches for w, n in BATCHES[b].items())


def test_groups_keep_their_positions_through_upkeep(spark):
    run = new_run_dir(spark, "store-test")
    root, fast, slow, late = (f"{run}/{name}" for name in ("changelog", "fast", "slow", "late"))
    publish(spark, root, 0)
    store.remove_outdated(spark, root, [fast, slow])
    assert stored_updates(spark, root) == updates(0)
    assert store.read_as_group(spark, root, fast) == store.read_as_group(spark, root, slow) == 1
    publish(spark, root, 1)
    store.read_as_group(spark, root, fast)
    store.remove_outdated(spark, root, [fast, slow])
    # The later total of "a" outdates the first one, though one group has yet to read it.
    assert stored_updates(spark, root) == [(0, "", 4), (0, "b", 1), (1, "a", 3)]
    publish(spark, root, 2)
    assert store.read_as_group(spark, root, slow) == 3
    assert store.read_as_group(spark, root, slow) == 3
    store.remove_outdated(spark, root, [fast, slow])
    assert stored_updates(spark, root) == [(0, "", 4), (1, "a", 3), (2, "b", 2), (2, "c", 1)]
    publish(spark, root, 3)
    for group in (fast, slow):
        store.read_as_group(spark, root, group)
        assert received(spark, group) == updates(0, 1, 2, 3)
    store.remove_outdated(spark, root, [fast, slow])
    store.remove_outdated(spark, root, [fast, slow])
    store.read_as_group(spark, root, late)
    assert received(spark, late) == stored_updates(spark, root) == [
        (0, "", 4), (2, "b", 2), (2, "c", 1), (3, "a", 5)]
    totals = {r.word: r["count"] for r in jobs.changelog_snapshot(store.read_changelog(spark, root)).collect()}
    assert totals == {"": 4, "a": 5, "b": 2, "c": 1}


def test_upkeep_that_was_interrupted_is_not_read(spark):
    run = new_run_dir(spark, "store-test")
    root, group = f"{run}/changelog", f"{run}/group"
    for batch_id in (0, 1):
        publish(spark, root, batch_id)
    store.read_as_group(spark, root, group)
    # Made up for this test: merged updates whose write never finished.
    unfinished = f"{root}/{store.KEPT}/from=2-2-0"
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    spark.range(1).select(F.lit("x").alias("word"), F.lit(1).cast("long").alias("count"),
                          F.lit(0).cast("long").alias("batch_id")).write.parquet(unfinished)
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert stored_updates(spark, root) == updates(0, 1)
    store.remove_outdated(spark, root, [group])
    assert stored_updates(spark, root) == [(0, "", 4), (0, "b", 1), (1, "a", 3)]
