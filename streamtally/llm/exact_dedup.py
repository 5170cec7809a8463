"""Exact de-duplication: a Bloom filter of repeated hashes decides what shuffles.

The first pass counts hash cells, up to two, over all texts.  The second pass
tests every text: if all its cells were hit twice, it may repeat; otherwise it
is certainly alone and passes straight through.  Only possible repeats are
shuffled and compared by their full SHA-256.  A filter that is too small for the
corpus costs shuffling, never a wrong answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.staging import stored
from streamtally.sources.tables import read_table

CELLS_PER_TEXT = 12
SLICE_CELLS = 1 << 20
MAX_FILTER_MB = 256


def text_sha256(text: Column) -> Column:
    """Lowercase hex digest of a text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _cells(hashes: pd.Series, slices: int) -> np.ndarray:
    """Four filter cells per 64-bit hash, as a column each."""
    h = hashes.to_numpy(np.int64).view(np.uint64)
    step = (h * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    cells = np.uint64(slices * SLICE_CELLS)
    return np.stack([((h + np.uint64(k) * step) ^ (step >> np.uint64(17 + k))) % cells
                     for k in range(4)], axis=1).astype(np.int64)


def hit_cells(hashes: DataFrame, rows: int, times: int = 2,
              max_filter_mb: int = MAX_FILTER_MB) -> np.ndarray:
    """Bits of the filter cells that rows hit at least ``times`` times, 1 or 2.

    ``hashes`` has one 64-bit column.  Each task sends the cells it saw once and
    twice; they are added up per slice of the filter.  The driver gets one bit
    per cell, ``max_filter_mb`` at most.
    """
    slices = min(max(1, math.ceil(rows * CELLS_PER_TEXT / SLICE_CELLS)),
                 max_filter_mb * 8 * 1024 * 1024 // SLICE_CELLS)

    def count_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = _cells(batch.iloc[:, 0], slices)
            cells.sort(axis=1)
            own_repeat = np.zeros(cells.shape, bool)
            own_repeat[:, 1:] = cells[:, 1:] == cells[:, :-1]
            found, hits = np.unique(cells[~own_repeat], return_counts=True)
            home = found // SLICE_CELLS
            for part in np.unique(home):
                of = home == part
                inside = (found[of] % SLICE_CELLS).astype(np.uint32)
                yield pd.DataFrame({"slice": [int(part)], "once": [inside.tobytes()],
                                    "twice": [inside[hits[of] > 1].tobytes()]})

    def add_up(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(SLICE_CELLS, np.uint8)
        for batch in batches:
            for column in ("once", "twice"):
                for packed in batch[column]:
                    cells = np.frombuffer(packed, np.uint32)
                    seen[cells] = np.minimum(seen[cells] + 1, 2)
        yield pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(seen >= times).tobytes()]})

    merged = (hashes.mapInPandas(count_in_task, "slice long, once binary, twice binary")
              .groupBy("slice").applyInPandas(add_up, "slice long, bits binary"))
    bits = np.zeros((slices, SLICE_CELLS // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def all_hit(spark: SparkSession, bits: np.ndarray):
    """A column function: whether all cells of a 64-bit hash are set."""
    shared = spark.sparkContext.broadcast(bits)
    slices = len(bits) * 8 // SLICE_CELLS

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        cells = _cells(hashes, slices)
        hit = shared.value[cells >> 3] >> (7 - (cells & 7)) & 1
        return pd.Series(hit.all(axis=1))

    return test


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row, the row of equal text that stays: the largest ``doc_id``.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.  Null
    texts equal empty ones.  Rows that repeat a ``doc_id`` within a group count as
    members, and exactly one row of each group is kept; null ids rank last.
    """
    digests = stored(docs.select("doc_id", text_sha256(F.col("text")).alias("text_sha256"),
                                 F.monotonically_increasing_id().alias("row_no")), "digests")
    key = F.xxhash64("text_sha256")
    test = all_hit(digests.sparkSession,
                      hit_cells(digests.select(key), digests.count()))
    tested = digests.withColumn("may_repeat", test(key))
    alone = tested.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    repeats = tested.where("may_repeat").drop("may_repeat")
    # Written first, so that the join reads plain rows and a group that holds a
    # large share of them can be split.
    groups = stored(repeats.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row_no")).alias("keep"), F.count("*").alias("group_size")),
        "copy-groups")
    members = repeats.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("keep.row_no")).alias("kept"), "text_sha256")
    return alone.unionByName(members)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each text, the one with the largest ``doc_id``, whole.

    Rows that are certainly alone are passed on without a shuffle.  Of rows that
    agree in text and id, the one whose other columns hash highest stays.
    """
    columns = docs.columns
    key = F.xxhash64(text_sha256(F.col("text")))
    test = all_hit(docs.sparkSession, hit_cells(docs.select(key), docs.count()))
    flag = test(key)
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    others = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    kept = (docs.where(flag).select(text_sha256(F.col("text")).alias("digest"), row.alias("row"),
                                    F.struct("doc_id", others.alias("others")).alias("rank"))
            .groupBy("digest").agg(F.max_by("row", "rank").alias("row")).select("row.*"))
    return docs.where(~flag).unionByName(kept)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by equal text and name the row that stays."""
    return find_copies(read_table(spark, folder, "documents"))
