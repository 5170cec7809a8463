"""Nearest neighbours by beam search in one pruned graph per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm import pruned_graph
from streamtally.llm.staging import bound_batches, stored
from streamtally.sources.tables import read_table

SHARD_VECTORS = 8_000
QUERY_BLOCK = 500
QUERY_BEAM = 100


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector, as doubles."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & v.isNotNull())
            .where(finite & F.exists(v, lambda x: x != 0)))


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One graph per shard of about ``shard_vectors`` different vectors.

    Equal vectors are one vertex.  It carries their k + 1 smallest ids, and no
    other of them can be among any row's k nearest.
    """
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    vertices = stored(
        vectors.distinct().withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members")),
        "vertices")
    shards = max(1, math.ceil(vertices.count() / shard_vectors))

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("members", key=lambda m: m.str[0])
        vectors = np.stack(rows["embedding"].to_list())
        links, start = pruned_graph.build(vectors)
        return pd.DataFrame({
            "shard": [rows["shard"].iloc[0]], "dim": [vectors.shape[1]], "start": [start], "vectors": [vectors.tobytes()],
            "links": [links.astype(np.int64).tobytes()],
            "members": [np.concatenate(rows["members"].to_list()).astype(np.int64).tobytes()],
            "sizes": [rows["members"].str.len().to_numpy(np.int64).tobytes()]})

    return (vertices.withColumn("dim", F.size("embedding"))
            .withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
            .groupBy("dim", "shard").applyInPandas(
                graph, "shard long, dim int, start long, vectors binary, links binary, members binary, "
                       "sizes binary"))


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest other rows of each query, among vectors of equal length.

    Queries travel in blocks to every shard, while each graph moves once.  Distances
    are Euclidean, in double precision; ties go to the smaller id.
    """
    bound_batches(index.sparkSession)
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    packed = (queries.withColumn("dim", F.size("embedding"))
              .groupBy("dim", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                vectors = np.frombuffer(row.vectors).reshape(-1, row.dim)
                links = np.frombuffer(row.links, np.int64).reshape(len(vectors), -1)
                sizes = np.frombuffer(row.sizes, np.int64)
                members = np.frombuffer(row.members, np.int64)
                ends = np.cumsum(sizes)
                ids = np.array([q["vec_id"] for q in row.queries])
                asked = np.stack([np.asarray(q["embedding"]) for q in row.queries])
                found = pruned_graph.beam_search(vectors, links, row.start, asked, QUERY_BEAM)
                out = []
                for query, vector, near in zip(ids, asked, found):
                    near = near[near >= 0]
                    gap = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                    own = np.concatenate([members[ends[n] - sizes[n]:ends[n]] for n in near])
                    gap = np.repeat(gap, sizes[near])
                    other = own != query
                    best = np.lexsort((own[other], gap[other]))[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": own[other][best],
                                             "score": gap[other][best]}))
                yield pd.concat(out)

    shards = index.select("dim", "shard")
    sent = packed.join(F.broadcast(shards), "dim").repartition("dim", "shard")
    found = index.join(sent, ["dim", "shard"]).mapInPandas(walk, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Search all embeddings for the nearest of every hundredth vector."""
    vectors = usable(read_table(spark, folder, "embeddings"))
    index = stored(build_index(vectors, k), "vector-graphs")
    return search(index, vectors.where(F.col("vec_id") % 100 == 0).dropDuplicates(["vec_id"]), k)
