"""Near-duplicate documents by MinHash signatures and a Hamming join.

1. Every text becomes a set of word shingles and a signature.  Equal sets are one
   vertex from here on.
2. Signatures that differ in few positions share a chunk key.  Within each key,
   those close enough are joined to candidate clusters; no link can leave one.
3. The full sets of each cluster are compared, and real links make components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import shingles
from streamtally.llm.components import connected
from streamtally.llm.exact_dedup import all_hit, hit_cells
from streamtally.llm.staging import bound_batches, stored
from streamtally.sources.tables import read_table

PERCENT = 75
LONGEST_RUN = 4_000
BLOCK_SHINGLES = 300_000
# Vertices whose chunk keys are sent on together: about three megabytes.
KEYED_TOGETHER = 1_000


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles, digest of the set and signature of each row."""
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles.shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [shingles.signature(s).tobytes() for s in sets]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sketched, "doc_id long, n_shingles long, digest binary, signature binary")


def chunk_rows(vertices: DataFrame) -> DataFrame:
    """Each vertex under all its chunk keys, with its shortened signature."""
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), KEYED_TOGETHER):
                part = batch.iloc[at:at + KEYED_TOGETHER]
                all_ = np.frombuffer(b"".join(part["signature"]), np.uint32).reshape(len(part), -1)
                keys = shingles.chunk_keys(all_)
                short = shingles.shortened(all_)
                yield pd.DataFrame({
                    "key": keys.reshape(-1), "vertex": np.repeat(part["vertex"].to_numpy(), keys.shape[1]),
                    "short": np.repeat(np.array([s.tobytes() for s in short], object), keys.shape[1])})

    return vertices.select("vertex", "signature").mapInPandas(
        keyed, "key long, vertex long, short binary")


def candidate_links(vertices: DataFrame) -> DataFrame:
    """Links (low, high) that join all vertices with close signatures.

    Rows of a key arrive one after the other.  A key with more than LONGEST_RUN
    vertices is only named here, and its vertices are compared in blocks.
    """
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, common = None, None

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            keys, own = rows["key"].to_numpy(), rows["vertex"].to_numpy()
            short = np.frombuffer(b"".join(rows["short"]), np.uint8).reshape(len(rows), -1)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            found, long = [], []
            for a, b in zip(starts, np.r_[starts[1:], len(keys)]):
                if b - a > LONGEST_RUN:
                    long.append((keys[a], keys[a]))
                elif b - a > 1:
                    near = shingles.near_signatures(short[a:b])
                    found += [(own[a + i], own[a + j])
                              for i, j in shingles.spanning_stars(b - a, near)]
            pairs = np.array(found + long, np.int64).reshape(-1, 2)
            return pd.DataFrame({"low": pairs.min(axis=1), "high": pairs.max(axis=1),
                                 "is_key": np.arange(len(pairs)) >= len(found)})

        for batch in batches:
            if common is not None:
                batch = batch[batch["key"] != common]
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(held):
                continue
            keys = held["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if len(held) - whole > LONGEST_RUN:
                whole, common = len(held), keys[-1]
            if whole:
                yield links(held.iloc[:whole])
                held = held.iloc[whole:].reset_index(drop=True)
        if held is not None and len(held):
            yield links(held)

    rows = chunk_rows(vertices).repartition("key").sortWithinPartitions("key", "vertex")
    found = stored(rows.mapInPandas(joined, "low long, high long, is_key boolean"), "close-signatures")
    links = found.where("not is_key and low < high").select("low", "high")
    common = stored(found.where("is_key").select(F.col("low").alias("key")), "common-keys")
    if not common.isEmpty():
        links = links.unionByName(common_key_links(vertices, common))
    return links.distinct()


def common_key_links(vertices: DataFrame, keys: DataFrame) -> DataFrame:
    """Links between close signatures below keys with more than LONGEST_RUN vertices.

    The vertices of a key are dealt into blocks, and every two blocks meet once.
    """
    rows = stored(chunk_rows(vertices).join(keys, "key"), "common-key-rows")
    sizes = stored(rows.groupBy("key").agg(
        F.ceil(F.count("*") / LONGEST_RUN).cast("int").alias("blocks")), "common-key-blocks")
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    placed = (rows.join(sizes, "key").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("own != other")
              .select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                      "vertex", "short"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["vertex"].to_numpy()
        short = np.frombuffer(b"".join(rows["short"]), np.uint8).reshape(len(rows), -1)
        pairs = list(shingles.spanning_stars(len(own), shingles.near_signatures(short)))
        pairs = own[np.array(pairs, np.int64).reshape(-1, 2)]
        return pd.DataFrame({"low": pairs.min(axis=1), "high": pairs.max(axis=1)})

    return placed.groupBy("key", "a", "b").applyInPandas(compare, "low long, high long")


def real_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between vertices of a cluster whose full sets are similar enough.

    ``members`` has cluster, vertex, digest, n_shingles and first_id, a document
    with that set.  Only documents that may be among those are shuffled.  Clusters
    with many shingles are dealt into blocks, and every two blocks meet once.
    """
    spark = docs.sparkSession
    total = members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    dealt = members.join(stored(total, "cluster-sizes"), "cluster").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = stored(dealt.withColumn("own", own), "cluster-members")
    key = F.xxhash64(F.coalesce("doc_id", F.lit(-1)))
    ids = dealt.select(F.col("first_id").alias("doc_id"))
    test = all_hit(spark, hit_cells(ids.select(key), dealt.count(), times=1))

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles.shingle_set(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"digest": [xxhash.xxh3_128_digest(s) for s in sets], "set": sets})

    # Written, as two Python steps in one task take two workers, and both stay in memory.
    texts = stored(docs.select("doc_id", "text").where(test(key)).select("text"), "texts-to-compare")
    sets = texts.mapInPandas(with_sets, "digest binary, set binary")
    # Copies of a set count once.
    sets = sets.groupBy("digest").agg(F.first("set").alias("set"))
    placed = (dealt.join(sets, "digest").withColumn("other", other)
              .where((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
              .select("cluster", F.least("own", "other").alias("a"),
                      F.greatest("own", "other").alias("b"), "vertex", "set"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["vertex"].to_numpy())
        sets = [np.frombuffer(s, np.uint64) for s in rows.sort_values("vertex")["set"]]
        pairs = list(shingles.spanning_stars(len(own), shingles.similar_sets(sets, percent)))
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        return pd.DataFrame({"low": own[pairs[:, 0]], "high": own[pairs[:, 1]]})

    return placed.groupBy("cluster", "a", "b").applyInPandas(compare, "low long, high long")


def find_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents that a chain of near-duplicate links joins.

    Two documents are linked if their shingle sets share ``percent`` of their
    union.  Returns doc_id, n_shingles, component_id (the smallest ``doc_id``
    reachable) and kept.  Texts without words are linked to nothing; null ids are
    never the smallest, unless a component has no other.  Of rows that repeat an
    id, one is kept.
    """
    bound_batches(docs.sparkSession)
    rows = stored(sketch(docs).withColumn("row_no", F.monotonically_increasing_id()), "sketches")
    vertices = stored(
        rows.where("n_shingles > 0").groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
            F.min_by("row_no", F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
            .alias("first_row"))
        .withColumn("vertex", F.monotonically_increasing_id()), "distinct-sets")
    clusters = connected(candidate_links(vertices))
    roots = clusters.select(F.col("root").alias("vertex"), "root").distinct()
    members = clusters.unionByName(roots).withColumnRenamed("root", "cluster").join(
        vertices.select("vertex", "digest", "n_shingles", "first_id"), "vertex")
    groups = connected(real_links(docs, members, percent))
    rooted = vertices.join(groups, "vertex", "left").select(
        "digest", "first_id", "first_row", F.coalesce("root", "vertex").alias("root"))
    best = rooted.groupBy("root").agg(F.min_by(
        F.struct("first_id", "first_row"),
        F.struct(F.col("first_id").isNull(), "first_id", "first_row")).alias("best"))
    # Written, so that a set with many copies can be split in the join.
    named = stored(rooted.join(best, "root").select("digest", "best"), "set-components")
    linked = rows.where("n_shingles > 0").join(named, "digest").select(
        "doc_id", "n_shingles", F.col("best.first_id").alias("component_id"),
        (F.col("row_no") == F.col("best.first_row")).alias("kept"))
    alone = rows.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return linked.unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each component, with its columns.

    Only rows that may have to go are shuffled.  Rows with a null ``doc_id`` stay,
    and rows that share an id stay or go together.
    """
    dropped = stored(find_components(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
                     .where(~F.col("kept")).select("doc_id"), "near-copies")
    key = F.xxhash64(F.coalesce("doc_id", F.lit(-1)))
    test = all_hit(docs.sparkSession, hit_cells(dropped.select(key), dropped.count(), times=1))
    checked = docs.where(test(key)).join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return docs.where(~test(key)).unionByName(checked)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicates over all documents."""
    return find_components(read_table(spark, folder, "documents"))
