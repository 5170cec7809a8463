"""A Merkle manifest of documents: one root digest vouches for every row.

Documents are leaves of one tree per source, and the sources' roots are leaves of the
tree above them.  A parent is the SHA-256 of up to 16 digests.  It keeps a copy of the
hash state before each child, so checking another version of one document resumes
there and reads only that version's digest and the siblings to its right.

Spark builds and checks the trees in blocks of 4,096 neighbouring nodes, three levels
at once.  The nodes above a block reach it as one short path, so no task ever holds
more than a block, however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.places import numbered
from streamtally.llm.staging import stored

BRANCHES = 16
LEVELS = 3
BLOCK = BRANCHES ** LEVELS
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "tree string, block long, siblings array<string>, slots array<int>, subroot string, root string"


class Parent:
    """Up to 16 child digests and the hash states before each of them."""

    def __init__(self, children: bytes):
        self.children = children
        self.before = []
        state = sha256()
        for at in range(0, len(children), DIGEST):
            self.before.append(state.copy())
            state.update(children[at:at + DIGEST])
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[:slot * DIGEST] + self.children[(slot + 1) * DIGEST:]

    def fold(self, slot: int, digest: bytes) -> bytes:
        """This parent's digest if another one stood in ``slot``."""
        state = self.before[slot].copy()
        state.update(digest + self.children[(slot + 1) * DIGEST:])
        return state.hexdigest().encode()


def parents(digests: list[bytes], whole_tree: bool) -> list[list[Parent]]:
    """Parents of neighbouring nodes, level by level.

    A tree ends where one node is left.  A block of a larger tree always has three
    levels, even where its last run is a single node.
    """
    levels: list[list[Parent]] = []
    while len(digests) > 1 or not whole_tree and len(levels) < LEVELS:
        levels.append([Parent(b"".join(digests[i:i + BRANCHES]))
                       for i in range(0, len(digests), BRANCHES)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _block_parents(nodes: pd.DataFrame) -> list[list[Parent]]:
    # With exactly 4,096 nodes both readings give the same three levels.
    whole = int(nodes["block"].iloc[0]) == 0 and len(nodes) < BLOCK
    return parents([d.encode() for d in nodes["digest"]], whole)


def _path(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents of a block's node and its slot in each, from below."""
    for level in levels:
        yield level[place // BRANCHES], place % BRANCHES
        place //= BRANCHES


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    levels = _block_parents(nodes.sort_values("place"))
    digest = levels[-1][0].digest.decode() if levels else nodes["digest"].iloc[0]
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [digest]})


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, those of their blocks, up to one per tree."""
    found = [_in_blocks(nodes)]
    while True:
        tops = stored(found[-1].select("tree", "block", "place", "digest").groupBy("tree", "block")
                      .applyInPandas(_top, "tree string, place long, digest string"), "manifest-tops")
        found.append(_in_blocks(tops))
        if tops.where(F.col("place") > 0).isEmpty():
            return found


def _paths_of_blocks(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The way up from each node; each node is the top of a block one stage below."""
    nodes, top = nodes.sort_values("place"), above.iloc[0]
    levels = _block_parents(nodes)
    siblings, slots = [], []
    for i in range(len(nodes)):
        path = list(_path(levels, i))
        siblings.append([parent.children.decode() for parent, _ in path] + list(top["siblings"]))
        slots.append([slot for _, slot in path] + list(top["slots"]))
    return pd.DataFrame({"tree": nodes["tree"], "block": nodes["place"], "siblings": siblings,
                         "slots": slots, "subroot": top["subroot"], "root": top["root"]})


def _down(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the lowest stage's blocks, from those of the trees' roots."""
    for nodes in reversed(stages[1:-1]):
        above = (nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
                 .applyInPandas(_paths_of_blocks, PATH))
    return above


def _check(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Fold each presented digest up to the root and hash the siblings on its way."""
    leaves, top = leaves.sort_values("place"), above.iloc[0]
    levels = _block_parents(leaves)
    higher = [(Parent(run.encode()), slot) for run, slot in zip(top["siblings"], top["slots"])]
    proofs, folded = [], []
    for i, digest in enumerate(leaves["presented"]):
        proof, digest = sha256(), digest.encode()
        for parent, slot in [*_path(levels, i), *higher]:
            proof.update(parent.siblings(slot))
            digest = parent.fold(slot, digest)
        proofs.append(proof.hexdigest())
        folded.append(digest.decode())
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": top["subroot"],
                         "root": top["root"], "proof_sha256": proofs, "folded_root": folded})


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value.

    A null field is a hyphen, so it differs from every value.
    """
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def manifest(docs: DataFrame, presented_text: Column | None = None) -> DataFrame:
    """Digests of every document's way to the root, and whether its text is unchanged.

    ``presented_text`` is the text as a reader holds it, by default the table's own.
    The tree is built over the table; each document's presented version is then folded
    up to ``folded_root`` with the siblings from the tree, and ``verified`` tells
    whether that is the root.  Within a source, documents are ordered by ``doc_id``,
    nulls first, rows that share an id by their digest; the source null comes first.
    Repeated rows are leaves each.  An empty table gives no rows.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    own = [F.col(f) for f in FIELDS]
    digest = leaf_digest(own)
    rows = docs.select("doc_id", source.alias("tree"), digest.alias("digest"), (
        digest if presented_text is None else leaf_digest(own[:-1] + [presented_text])).alias("presented"))
    # Texts are read once, here.
    leaves = numbered(stored(rows, "manifest-leaves"), ["tree"], ["doc_id", "digest"], "manifest-order")
    by_source = _stages(leaves)
    sources = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    top_leaves = stored(numbered(sources, ["tree"], ["source"], "manifest-sources"), "manifest-sources")
    over_all = _stages(top_leaves)
    root = over_all[-1].select("tree", "block", F.array().cast("array<string>").alias("siblings"),
                               F.array().cast("array<int>").alias("slots"),
                               F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = (over_all[0].groupBy("tree", "block").cogroup(_down(over_all, root).groupBy("tree", "block"))
             .applyInPandas(_paths_of_blocks, PATH))
    roots = top_leaves.select(F.col("place").alias("block"), "source", "digest").join(above, "block").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), "siblings", "slots",
        F.col("digest").alias("subroot"), "root")
    checked = (by_source[0].groupBy("tree", "block").cogroup(_down(by_source, roots).groupBy("tree", "block"))
               .applyInPandas(_check, "doc_id long, leaf string, subroot string, root string, "
                                      "proof_sha256 string, folded_root string"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
