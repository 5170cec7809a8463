import random
from collections import Counter

import numpy as np
import pytest

from streamtally.llm import languages

SCHEMA = "doc_id long, lang string, text string, score string, found string"
# Made-up syllables stand for three languages that share some letters.
SYLLABLES = {"aa": ["the", "ing", "and", "er"], "bb": ["der", "ung", "ich", "ß"], "cc": ["él", "que", "ión", "er"]}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    return [(i, lang, " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randrange(2, 40))),
             "own", "own") for i, lang in enumerate(draw.choices(list(SYLLABLES), k=600))]


def test_held_out_texts_are_recognised(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in languages.identify(docs, languages.fit(docs)).collect()}
    judged = [(r[1], found[r[0]].lang_pred) for r in rows if found[r[0]].held_out]
    assert len(judged) > 150
    assert sum(a == b for a, b in judged) >= 0.98 * len(judged)


def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = languages.fit(docs)
    odd = spark.createDataFrame([(1, "aa", None, "", ""), (1, None, "", "", ""), (None, None, "12 ?!", "", ""),
                                 (3, None, "THEING", "", ""), (3, None, "THEING", "", ""),
                                 (4, None, "que " * 90_000, "", "")], SCHEMA)
    found = languages.identify(odd, model).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "aa", "aa", "cc"]
    assert [r.score for r in found[:3]] == [0, 0, 0] and all(0 < r.score <= 1 for r in found[3:])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "some words", "", "")], SCHEMA)
    assert [r.lang_pred for r in languages.identify(docs, languages.fit(docs)).collect()] == ["und"]
    assert languages.identify(docs.limit(0), languages.fit(docs.limit(0))).count() == 0


def test_scores_match_adding_up_one_by_one(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = languages.fit(docs)
    texts = [r[2] for r in rows[:50]] + ["er", "a  b"]
    want = []
    for text in texts:
        counts = Counter(languages.buckets(languages.letters(text)).tolist())
        total = model.prior + sum(n * model.weights[b].astype(float) for b, n in counts.items())
        share = np.exp(total - total.max())
        want.append((model.names[int(total.argmax())], float(share.max() / share.sum())))
    for part in (1 << 17, 10):
        monkeypatch.setattr(languages, "PART", part)
        found = model.predict(texts)
        assert [f[0] for f in found] == [w[0] for w in want]
        assert np.allclose([f[1] for f in found], [w[1] for w in want])
