"""A tree of conversation prefixes: where turns are shared, and what sharing saves.

Conversations may branch off another one: they continue after its first turns.  Each
node of the tree is a distinct run of first turns.  Nodes are found by fingerprints of
runs.  A fingerprint is a pair (length, polynomial hash), and joining two runs joins
their pairs: ``(m, a) + (n, b) = (m + n, a + b * radix ** m)``.  So a branched
conversation's prefixes follow from the fingerprints of the shared head and of its own
later turns, and its text is never put together.

Each prefix keeps a reference to its last turn and to the prefix before it.  All
prefixes of a node must agree in both, which proves their turns equal from the root
down; a disagreement fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.places import numbered, running_totals
from streamtally.llm.staging import stored

MODULUS = (1 << 61) - 1
# Two independent hashes, so that no two of many billions of prefixes share both.
RADICES = (1_000_003, 998_244_353)
HASHES = ("hash_a", "hash_b")
NODE = ["depth", *HASHES]
IDS_PER_PART = 100_000
WIDE = "decimal(20,0)"


def _times_power(value: Column, radix: int, exponent: Column) -> Column:
    """``value * radix ** exponent`` in the field of the modulus."""

    @F.pandas_udf("long")
    def power(exponents: pd.Series) -> pd.Series:
        return exponents.map({int(e): pow(radix, int(e), MODULUS) for e in exponents.unique()})

    return (value.cast("decimal(19,0)") * power(exponent).cast("decimal(19,0)")) % F.lit(MODULUS)


def _turn_hashes(digest: Column) -> list[Column]:
    """Two numbers below the modulus from a turn's SHA-256 in hex."""
    return [F.conv(F.substring(digest, at, 15), 16, 10).cast("long") for at in (1, 16)]


def _runs(turns: DataFrame, first: Column) -> DataFrame:
    """Fingerprints of the turns from place ``first`` of a conversation up to each turn.

    ``before_a`` and ``before_b`` are those of the run without its last turn.
    """
    later = turns.where(F.col("place") >= first)
    terms = later.select("conv_id", "place", "digest", "chars", *[
        _times_power(h, radix, F.col("place") - first).cast(WIDE).alias(name)
        for h, radix, name in zip(_turn_hashes(F.col("digest")), RADICES, HASHES)])
    own = [F.col(name).alias(f"own_{name[-1]}") for name in HASHES]
    totals = running_totals(terms.select("*", *own), "conv_id", "place", list(HASHES))
    return totals.select(
        "conv_id", "place", "digest", "chars",
        *[(F.col(n) % F.lit(MODULUS)).cast("long").alias(n) for n in HASHES],
        *[((F.col(n) - F.col(f"own_{n[-1]}")) % F.lit(MODULUS)).cast("long").alias(f"before_{n[-1]}")
          for n in HASHES])


def _joined(head: str, run: str, radix: int) -> Column:
    """Hash of a shared head of ``shared`` turns followed by a run."""
    powers = F.array(*[F.lit(pow(radix, n, MODULUS)) for n in range(MOST_SHARED + 1)])
    shifted = F.col(run).cast("decimal(19,0)") * F.get(powers, F.col("shared")).cast("decimal(19,0)")
    return ((F.col(head) + shifted % F.lit(MODULUS)) % F.lit(MODULUS)).cast("long")


MOST_SHARED = 255


def _prefixes(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per conversation and depth: the prefix, the one before it, its last turn."""
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("turns"))
    # ``shared`` turns exist in the other conversation; own turns before ``skipped`` give way.
    convs = stored(
        lengths.join(branches.select("conv_id", "base_id", F.col("shared").alias("skipped")), "conv_id", "left")
        .withColumn("skipped", F.coalesce("skipped", F.lit(0)))
        .join(lengths.select(F.col("conv_id").alias("base_id"), F.col("turns").alias("base_turns")),
              "base_id", "left")
        .select("conv_id", "base_id", "skipped", F.least(
            "skipped", F.coalesce("base_turns", F.lit(0))).cast("int").alias("shared"),
            F.greatest(F.col("turns") - F.col("skipped"), F.lit(0)).alias("own")), "conversations")
    bases = convs.where("shared > 0").groupBy("base_id").agg(F.max("shared").alias("most"))
    heads = stored(_runs(
        turns.join(bases.withColumnRenamed("base_id", "conv_id"), "conv_id")
        .where(F.col("place") < F.col("most")), F.lit(0)).withColumnRenamed("conv_id", "base_id"), "heads")
    ends = F.col("depth") == F.col("shared") + F.col("own")
    root = convs.select("conv_id", F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in (
        *HASHES, "before_a", "before_b")], F.lit("").alias("digest"), F.lit(0).alias("chars"),
        (F.col("shared") + F.col("own") == 0).alias("ends"))
    in_head = convs.join(heads, "base_id").where(F.col("place") < F.col("shared")).withColumn(
        "depth", F.col("place") + 1)
    full_heads = heads.select("base_id", (F.col("place") + 1).cast("int").alias("shared"),
                              *[F.col(n).alias(f"head_{n[-1]}") for n in HASHES])
    with_head = convs.where("own > 0").join(full_heads, ["base_id", "shared"], "left").select(
        "conv_id", "shared", "own", "skipped",
        *[F.coalesce(f"head_{n[-1]}", F.lit(0)).cast("long").alias(f"head_{n[-1]}") for n in HASHES])
    later = turns.join(convs.select("conv_id", "skipped"), "conv_id")
    after = _runs(later, F.col("skipped")).join(with_head, "conv_id").withColumn(
        "depth", F.col("shared") + F.col("place") - F.col("skipped") + 1).select(
        "conv_id", "depth", *[_joined(f"head_{n[-1]}", n, r).alias(n) for n, r in zip(HASHES, RADICES)],
        *[_joined(f"head_{n[-1]}", f"before_{n[-1]}", r).alias(f"before_{n[-1]}")
          for n, r in zip(HASHES, RADICES)], "digest", "chars", ends.alias("ends"))
    columns = ["conv_id", F.col("depth").cast("long"), *HASHES, "before_a", "before_b", "digest",
               F.col("chars").cast("long"), "ends"]
    return (root.select(*columns).unionByName(in_head.withColumn("ends", ends).select(*columns))
            .unionByName(after.select(*columns)))


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, whose parts arrive one after the other."""
    node, state = None, None
    for batch in batches:
        found = []
        for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
            if key != node:
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = key, sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
        yield pd.DataFrame(found, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])


def _end_hashes(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, in order.

    Ids are first joined in parts, so the task of a node where very many end reads
    few rows, and reads them one by one.
    """
    part = F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")
    parts = prefixes.where("ends").groupBy(*NODE, part).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(
        _hash_ids, "depth long, hash_a long, hash_b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Every distinct run of first turns, with what it shares and saves.

    ``turns``: conv_id, turn, role, text.  Turns are ordered by ``turn``, null first,
    and by role and text where numbers repeat; null roles and texts count as empty;
    rows without a conv_id are left out.  ``branches``: conv_id, base_id, shared, a
    row for each conversation that continues after the first ``shared`` turns (255 at
    most) of ``base_id``.  Its own first ``shared`` turns give way to them; a base that
    is missing or shorter lends what it has.

    Returns one row per node: conv_id (the smallest conversation that starts so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (ends of the tree below it),
    saved_tokens (characters in and below it that need not be stored or processed
    again), ends_sha256 (of the ids of conversations that end here).  An empty table
    gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").alias("turn_no"), F.char_length(text).alias("chars"),
        F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"))
    places = stored(numbered(plain, ["conv_id"], ["turn_no", "digest"], "turn-order"), "turns")
    prefixes = stored(_prefixes(places, branches), "prefixes")
    proof = F.struct("before_a", "before_b", "digest")
    nodes = stored(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.min(proof).alias("proof"), F.max(proof).alias("other_proof")), "prefix-nodes")
    if not nodes.where(F.col("proof") != F.col("other_proof")).isEmpty():
        raise ValueError("different turns have the same fingerprint; change the radices")

    parent = [F.col("proof.before_a").alias("hash_a"), F.col("proof.before_b").alias("hash_b")]
    below = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), *parent)
    children = below.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    saves = (F.col("n_convs") - 1) * F.col("chars")
    counted = stored(nodes.join(children, NODE, "left").withColumn("saves", saves)
                     .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                     .drop("chars", "other_proof"), "counted-nodes")
    # A node's smallest conversation stands for it.  Each conversation stands for an
    # unbroken run of nodes down to its end, so sums over a subtree are sums over the
    # conversations in it, less what this node's own one saves further up.
    stands_for = counted.groupBy("conv_id").agg(
        F.sum("saves").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    sums = prefixes.select("conv_id", *NODE).join(stands_for, "conv_id").groupBy(*NODE).agg(
        F.sum("saved").alias("saved"), F.sum("leaf").alias("n_leaves"))
    down_to = running_totals(counted.select("conv_id", *NODE, F.col("saves").alias("down_to"), "saves"),
                             "conv_id", "depth", ["down_to"])
    above = down_to.select(*NODE, (F.col("down_to") - F.col("saves")).alias("above"))
    # Written before the join with parents, so that a parent of very many can be split.
    summed = stored(counted.join(sums, NODE).join(above, NODE)
                    .join(_end_hashes(prefixes), NODE, "left"), "summed-nodes")
    parents = counted.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("up_a"),
                             F.col("hash_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (summed.withColumns({"up_a": F.col("proof.before_a"), "up_b": F.col("proof.before_b")})
            .join(parents, ["depth", "up_a", "up_b"], "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("saved") - F.col("above")).cast("long").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
