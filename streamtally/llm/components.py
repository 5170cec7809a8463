"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.staging import stored


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each vertex's neighbours to the smallest vertex next to it.

    With ``both_ways`` a vertex moves its larger neighbours, else its smaller ones
    and itself.  Either keeps components as they are.
    """
    back = edges.select(F.col("low").alias("at"), F.col("high").alias("to"))
    near = edges.select(F.col("high").alias("at"), F.col("low").alias("to"))
    near = near.unionByName(back) if both_ways else near
    # Written, so that a vertex with many links can be split in the join.
    least = stored(near.groupBy("at").agg(F.min("to").alias("least")), "least-neighbours")
    moved = near.join(least, "at").withColumn("root", F.least("at", "least"))
    if both_ways:
        moved = moved.where(F.col("to") > F.col("at")).select("to", "root")
    else:
        moved = moved.select(F.explode(F.array("to", "at")).alias("to"), "root")
    return (moved.where(F.col("to") != F.col("root"))
            .select(F.col("to").alias("high"), F.col("root").alias("low")).distinct())


def connected(edges: DataFrame) -> DataFrame:
    """Each linked vertex except a component's smallest, with that smallest one.

    ``edges`` has two number columns, ``low`` < ``high``.  Rounds of star steps
    flatten every component to a star.  Their number grows with the logarithm of
    the longest chain, and no round holds more edges than the one before.
    """
    edges = stored(edges.distinct(), "links")
    state = None
    while True:
        edges = stored(_star(_star(edges, True), False), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("high").alias("vertex"), F.col("low").alias("root"))
        state = seen
