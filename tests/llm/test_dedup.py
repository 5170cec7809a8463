import random
from itertools import combinations

import numpy as np

from streamtally.llm import exact_dedup, near_dedup, shingles

SCHEMA = "doc_id long, text string, digest string, row string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(count)]


def edited(base: list[str], places: list[int]) -> str:
    return " ".join(f"new{i}" if i in places else w for i, w in enumerate(base))


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "a"), (2, "a "), (3, "a"), (4, None), (5, ""), (6, "A"), (None, "a"), (7, "x" * 200_000),
            (8, "x" * 200_000), (8, "x" * 200_000)]
    docs = spark.createDataFrame([(i, t, "own", None) for i, t in rows], SCHEMA)
    found = exact_dedup.find_copies(docs).collect()
    assert len(found) == len(rows)
    kept = sorted((r.doc_id, r.group_size) for r in found if r.kept)
    assert kept == [(2, 1), (3, 3), (5, 2), (6, 1), (8, 3)]
    assert {r.keep_id for r in found if r.doc_id in (None, 1, 3)} == {3}
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 5, 6, 8]


def test_empty_tables_have_no_copies(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
    assert near_dedup.find_components(docs).count() == 0
    assert near_dedup.drop_near_duplicates(docs).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base, other = words(1, 120), words(2, 60)
    texts = [edited(base, [k * 7 % 120 for k in range(n)]) for n in range(12)]
    texts += [edited(base, []).upper(), "\t".join(base), " ".join(other), " ".join(other[:50]),
              " ".join(other + base[:20]), "one two", "one  two", "two one", "", None, " \n",
              " ", "ab " * 40_000]
    docs = spark.createDataFrame([(i + 10, t, "own", None) for i, t in enumerate(texts)], SCHEMA)
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").encode().lower().split()
        sets[i + 10] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                root[a] = root[b] = min(root[a], root[b])
    found = near_dedup.find_components(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id for r in found if r.kept} == set(root.values())
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(root.values())


def test_close_signatures_share_a_chunk_key():
    draw = random.Random(3)
    one = shingles.signature(shingles.shingle_set(" ".join(words(4, 200))))
    for _ in range(50):
        two = one.copy()
        two[draw.sample(range(shingles.POSITIONS), shingles.MOST_DIFFERENT)] += 1
        keys = [set(shingles.chunk_keys(s[None])[0].tolist()) for s in (one, two)]
        assert keys[0] & keys[1]


def test_sets_at_the_limit_share_a_chunk_key():
    draw = np.random.default_rng(9)
    for _ in range(1500):
        both = draw.integers(0, 2**63, 800, np.uint64)
        pair = np.stack([shingles.signature(both[:700]), shingles.signature(both[100:])])
        keys = shingles.chunk_keys(pair)
        assert np.intersect1d(*keys).size
        assert shingles.near_signatures(shingles.shortened(pair))(0, np.array([1])).all()


def test_close_signatures_meet_below_very_common_keys(spark):
    signatures = np.random.default_rng(6).integers(0, 2**32, (9000, shingles.POSITIONS), np.uint32)
    signatures[:, :shingles.CHUNK] = 7
    # Two differences in each other chunk, so the common keys are the only shared ones.
    signatures[8000] = signatures[1000]
    signatures[8000].reshape(-1, shingles.CHUNK)[1:, :2] += 1
    vertices = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(signatures)],
                                     "vertex long, signature binary")
    assert [tuple(r) for r in near_dedup.candidate_links(vertices).collect()] == [(1000, 8000)]


def test_comparing_full_sets_takes_one_python_worker_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "doc_id long, text string")
    members = spark.createDataFrame([(0, i, bytearray([i]), 1, i) for i in (1, 2)],
                                    "cluster long, vertex long, digest binary, n_shingles int, first_id long")
    near_dedup.real_links(docs, members, 75).explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "ArrowEvalPython" not in plan
