"""The stored changelog of the running count: reading it and keeping it short.

The counter writes one folder of updates per micro-batch.  Upkeep merges the folders
that every regular group has read into one, which keeps only the latest update of each
word, and readers then start from it.  A group's position is the number of the next
micro-batch it will read, so it stays valid whatever was merged.

The merged updates lie in a hidden folder below the changelog, named for the first
micro-batch that is still read from its own folder and for the newest one looked at.
A folder counts once it is complete.  Merged micro-batches are no longer read; nothing
is deleted here, as a reader may still hold them, so leave that to the storage's own
retention rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.schemas import GROUP_UPDATES, WORD_CHANGELOG
from streamtally.sources import channels, fs
from streamtally.sources.channels import COMMIT_MARKER

KEPT = "_kept"


class Kept(NamedTuple):
    """Merged updates: they replace all micro-batches before ``first_batch``."""

    first_batch: int
    end: int
    path: str


def newest_kept(spark: SparkSession, changelog_root: str) -> Kept | None:
    """The merged updates that readers start from, if there are any."""
    found = []
    for name in fs.list_children(spark, f"{changelog_root}/{KEPT}"):
        path = f"{changelog_root}/{KEPT}/{name}"
        if fs.exists(spark, f"{path}/{COMMIT_MARKER}"):
            found.append(Kept(*map(int, name.split("=")[1].split("-")[:2]), path))
    return max(found, default=None)


def read_changelog(spark: SparkSession, changelog_root: str) -> DataFrame:
    """The stored updates: word, count and the micro-batch that set it.

    After upkeep these are the merged ones and those of all later micro-batches.
    """
    updates = spark.read.schema(WORD_CHANGELOG).parquet(changelog_root)
    kept = newest_kept(spark, changelog_root)
    if kept is None:
        return updates
    return updates.where(F.col("batch_id") >= kept.first_batch).unionByName(
        spark.read.schema(WORD_CHANGELOG).parquet(kept.path))


def _next_batch(spark: SparkSession, root: str) -> int:
    """One past the newest complete micro-batch folder, 0 without any."""
    numbers = [int(name.split("=")[1]) for name in fs.list_children(spark, root) if name.startswith("batch_id=")]
    return max((n + 1 for n in numbers if channels.batch_committed(spark, root, n)), default=0)


def read_as_group(spark: SparkSession, changelog_root: str, deliveries: str) -> int:
    """Deliver all updates that a consumer group has not had yet; return its new position.

    Each delivery is one folder below ``deliveries``, named for its last micro-batch, and
    the newest complete one is the group's stored position.  Updates and position thus
    become visible together, and a delivery that failed is simply made again.
    """
    position, end = _next_batch(spark, deliveries), _next_batch(spark, changelog_root)
    if position < end:
        new = read_changelog(spark, changelog_root).where(F.col("batch_id").between(position, end - 1))
        channels.write_batch(new.withColumnRenamed("batch_id", "published_in"), deliveries, end - 1)
    return end


def read_deliveries(spark: SparkSession, deliveries: str) -> DataFrame:
    """All updates a consumer group has received: word, count, published_in."""
    return spark.read.schema(GROUP_UPDATES).parquet(deliveries).select("word", "count", "published_in")


def remove_outdated(spark: SparkSession, changelog_root: str, deliveries: list[str]) -> None:
    """Drop updates that a later one outdates and that all given groups have read.

    A group that joins later finds each word's latest total.  Run it between runs of the
    counter; running it again without new updates or reads changes nothing.
    """
    first = min(_next_batch(spark, group) for group in deliveries)
    end = _next_batch(spark, changelog_root)
    before = newest_kept(spark, changelog_root)
    if first == 0 or before and (before.first_batch, before.end) >= (first, end):
        return
    latest = read_changelog(spark, changelog_root).where(F.col("batch_id") < end).groupBy("word").agg(
        F.max(F.struct("batch_id", "count")).alias("m"))
    kept = latest.where(F.col("m.batch_id") < first).select("word", "m.count", "m.batch_id")
    attempt = len(fs.list_children(spark, f"{changelog_root}/{KEPT}"))
    kept.write.parquet(f"{changelog_root}/{KEPT}/from={first}-{end}-{attempt}")
