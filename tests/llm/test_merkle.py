import random
from hashlib import sha256

from pyspark.sql import functions as F

from streamtally.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, root string"


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return hashed("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashed("".join(below[i:i + 16])) for i in range(0, len(below), 16)])
    return levels


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """Whole trees in memory; every check hashes all siblings again."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(((r[0] or -1, leaf(*r[:5]), leaf(*r[:4], changed(r[4])), r[0])
                          for r in rows if r[1] == s)) for s in sources}
    trees = {s: plain_tree([m[1] for m in members[s]]) for s in sources}
    top = plain_tree([trees[s][-1][0] for s in sources])
    found = []
    for k, source in enumerate(sources):
        for at, (_, own, digest, doc_id) in enumerate(members[source]):
            proof = ""
            for levels, place in ((trees[source], at), (top, k)):
                for level in levels[:-1]:
                    run, slot = level[place // 16 * 16:place // 16 * 16 + 16], place % 16
                    proof += "".join(run[:slot] + run[slot + 1:])
                    digest = hashed("".join(run[:slot] + [digest] + run[slot + 1:]))
                    place //= 16
            root = top[-1][0]
            found.append((doc_id, own, trees[source][-1][0], root, hashed(proof), digest, digest == root))
    return found


def changed(text: str | None) -> str | None:
    return text and text.replace("x", "y")


def by_text(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


def test_manifest_matches_trees_in_memory(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "a", "b", "é", "", None]), None, i % 7 or None, draw.choice("xyz ") * (i % 9))
            for i in range(1, 700)]
    rows += [(900, "lone", "en", 1, None), (None, "a", None, None, ""), (None, "a", None, None, "x"),
             (5, "twice", "en", 1, "x"), (5, "twice", "en", 1, "x"), (901, "long", "de", 9, "ß x" * 90_000)]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    found = merkle.manifest(docs, F.replace("text", F.lit("x"), F.lit("y"))).collect()
    assert by_text(found) == by_text(plain_manifest(rows))


def test_sources_of_more_than_one_block(spark):
    sizes = {"below": 4095, "full": 4096, "above": 4097, "two and a bit": 2 * 4096 + 20}
    rows = [(i, source, "en", 1, f"x{i}" if i % 1000 == 0 else "z")
            for source, size in sizes.items() for i in range(size)]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    found = merkle.manifest(docs, F.replace("text", F.lit("x"), F.lit("y"))).collect()
    # The in-memory version sorts a missing id first, as -1; here no id is missing.
    assert by_text(found) == by_text(plain_manifest([(r[0] or 0, *r[1:]) for r in rows]))
    assert sum(not r.verified for r in found) == sum(r[4] != "z" for r in rows)


def test_unchanged_documents_are_verified(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, "text", "own", "own") for i in range(40)], SCHEMA)
    found = merkle.manifest(docs).collect()
    assert all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert merkle.manifest(docs.limit(0)).count() == 0


def test_folding_resumes_a_kept_state():
    digests = [hashed(str(i)).encode() for i in range(11)]
    parent = merkle.Parent(b"".join(digests))
    for slot in range(11):
        other = digests[:slot] + [hashed("new").encode()] + digests[slot + 1:]
        assert parent.fold(slot, hashed("new").encode()) == merkle.Parent(b"".join(other)).digest
