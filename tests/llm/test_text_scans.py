import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import licenses, secrets, subwords, toxicity, url_filter
from streamtally.llm.host_words import Segmenter
from streamtally.llm.trigrams import trigram_query

# All credentials below are made up for these tests.
KEY = "AKIA" + "B2" * 8
TEXTS = ["nothing", None, "", f"é {KEY} and password = 'hunter-22' 😀 Token:abc TOKEN:abcdef",
         "a" * 23 + " " + "0f" * 12, f"secret={KEY}", "secret: token : abcdefgh", "x " * 60_000 + KEY]


def test_secret_spans_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i // 2, t, "own") for i, t in enumerate(TEXTS)] + [(None, KEY, "own")],
                                 "doc_id long, text string, may_access string")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(TEXTS) + 1
    rules = secrets.RULES
    for row in found:
        expected = sorted((m.start(), k, m.end()) for k, rule in enumerate(rules)
                          for m in re.finditer(rule.pattern, row.text or "")
                          if len(m[rule.group]) >= rule.shortest)
        assert [(s.start, s.rank, s.end) for s in row.secret_spans] == expected
    clean = secrets.redact(docs.withColumn("secret_spans", F.lit("own")))
    assert clean.columns == [*docs.columns, "secret_spans"]
    assert not clean.where(F.contains("text", F.lit(KEY))).count()
    assert clean.where("text = 'nothing' and secret_spans = 'own'").count() == 1
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_texts_are_searched_for_secrets_where_they_lie(spark, capsys):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    for job in (secrets.find_secrets, secrets.redact):
        found = job(docs)
        capsys.readouterr()
        found.explain()
        plan = capsys.readouterr().out
        assert "Scan" in plan and "Exchange" not in plan and "Join" not in plan


def test_masking_secrets_needs_no_python_on_executors(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/python/here")
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert len(clean) == len(TEXTS)
    assert [i for i, text in clean.items() if "[secret]" in (text or "")] == [3, 4, 5, 7]


def test_secret_scan_needs_no_python_on_executors(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/python/here")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex)
             for r in secrets.scan_secrets(spark, str(tmp_path)).collect()}
    assert found == {0: (0, 0, 0), 1: (0, 0, 0), 2: (0, 0, 0), 3: (2, 1, 0), 4: (0, 0, 1),
                     5: (1, 1, 0), 6: (0, 0, 0), 7: (0, 1, 0)}


@pytest.mark.parametrize("most_words", [1, 1000])
def test_no_secret_is_lost_in_a_full_or_sliced_filter(spark, monkeypatch, most_words):
    monkeypatch.setattr(secrets, "MAX_FILTER_WORDS", most_words)
    monkeypatch.setattr(secrets, "SLICE_BITS", 3)
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 > 0, F.concat(F.lit("key "), F.lit(KEY))).otherwise("none").alias("text"))
    found = secrets.find_secrets(docs).where(F.size("secret_spans") == 1)
    assert sorted(r.doc_id for r in found.collect()) == [i for i in range(400) if i % 3]


def test_trigram_queries_hold_for_matches():
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("x*") == []
    assert trigram_query("(abc|xyz)d") == [frozenset({frozenset({"abc", "bcd"}),
                                                      frozenset({"xyz", "yzd"})})]
    assert trigram_query("AbC[0-9]+def") == [frozenset({frozenset({"abc"})}),
                                            frozenset({frozenset({"def"})})]


def test_licence_versions_are_told_apart(spark):
    rows = [(1, "Text. Licensed under the Apache License, Version 2.0. More text."),
            (2, "This work is licensed under the GNU General Public License, version 2."),
            (3, "This work is licensed under the GNU General Public License, version 3."),
            (4, "She has a driving license."), (5, None), (6, ""),
            (7, "word " * 50_000 + "Released under the MIT License. " + "word " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in
             licenses.find_licenses(docs).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["GPL-2.0"], 3: ["GPL-3.0"], 4: [], 5: [], 6: [],
                     7: ["MIT"]}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


GNU = ("# This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the "
       "GNU {}General Public License as published by\n# the Free Software Foundation{} either version {} "
       "of the License, or\n# (at your option) any later version.\n")


@pytest.mark.parametrize("license_id, notice", [
    ("GPL-2.0", GNU.format("program", ";", "", ";", 2)),
    ("GPL-3.0", GNU.format("program", ":", "", ",", 3)),
    ("LGPL-2.1", GNU.format("library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0", GNU.format("library", ":", "Lesser ", ",", 3)),
    ("AGPL-3.0", GNU.format("program", ":", "Affero ", ",", 3)),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or "
            "without fee is hereby granted, provided that the above\ncopyright notice and this "
            "permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the "
                "Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/"),
    *[(name, text) for name, text in licenses.TEMPLATES]])
def test_common_notices_are_named(license_id, notice):
    text = f"This is the text before it.\n\n{notice}\n\nAnd this is the text after it."
    assert [x["license"] for x in licenses.LicenseMatcher().find(text)] == [license_id]


def test_longest_url_rule_decides(spark):
    urls = ["http://WWW.example.com/en/1", "http://a.example.com/en/1?x=/de/", "http://b.net/es/",
            "http://b.net/de/", "http://x.com", "no scheme", None, "http://cheappills.org/a#b"]
    pages = spark.createDataFrame([(i, u, "Cheap pills!" if i == 7 else "plain", "own", "own", 1, 1)
                                   for i, u in enumerate(urls)] * 2,
                                  "page_id long, url string, text string, host string, match string, "
                                  "weight int, row_no int")
    words = spark.createDataFrame([("cheap", 50), ("pills", 40)], "word string, count long")
    judged = url_filter.judge(pages, words)
    assert judged.columns == ["page_id", "url", "match", "weight", "row_no", "host", "path", "rule", "verdict",
                              "log_odds"]
    rows = judged.collect()
    assert len(rows) == 2 * len(urls) and {(r.match, r.weight, r.row_no) for r in rows} == {("own", 1, 1)}
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[2][2:] == ("net/es/", "block")
    assert found[4] == ("x.com", "", None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7] == ("cheappills.org", "/a", None, "block")
    assert url_filter.judge(pages.limit(0), words.limit(0)).count() == 0


def test_rare_words_count_in_large_tables(spark):
    texts = spark.createDataFrame([("ab " * 2_100_000 + "rare",)], "text string")
    assert {r["word"]: r["count"] for r in url_filter.word_counts(texts).collect()} == {
        "ab": 2_100_000, "rare": 1}
    # Made-up urls: one very long, and one of an unwanted page with a word seen only once.
    pages = spark.createDataFrame([(1, "http://x.org/" + "ab/" * 2_100_000, "ab"), (2, "http://warez.org/", "warez")],
                                  "page_id long, url string, text string")
    words = spark.createDataFrame([("ab", 50), ("org", 40)], "word string, count long")
    found = {r.page_id: r for r in url_filter.judge(pages, words).drop("url", "path").collect()}
    assert (found[1].verdict, found[2].verdict) == ("allow", "block")
    allowed, blocked = 2_100_002 + 4 + 1, 2 + 4 + 1
    assert found[2].log_odds == pytest.approx(
        np.log(2 / blocked) - np.log(1 / allowed) + np.log(2 / blocked) - np.log(2 / allowed))


def test_urls_are_judged_by_what_pages_like_them_say(spark):
    # Made-up sites.  No url holds an unwanted word; the texts of two sites do.
    sites = {"luckyspin": "Our casino", "goldenwheel": "casino, poker", "gardenclub": "roses", "bookclub": "novels"}
    fetched = [(f"http://{site}.org/{n}", text) for site, text in sites.items() for n in range(20)]
    unseen = [(f"http://{name}.org/new", None) for name in ("luckywheel", "goldenspin", "gardenbook")]
    words = spark.createDataFrame([(w, 10) for w in ("lucky", "spin", "golden", "wheel", "garden", "club", "book")],
                                  "word string, count long")
    found = url_filter.judge(spark.createDataFrame(fetched + unseen, "url string, text string"), words)
    verdicts = {r.url: r.verdict for r in found.collect()}
    assert all(verdicts[url] == ("block" if "casino" in text else "allow") for url, text in fetched)
    assert [verdicts[url] for url, _ in unseen] == ["block", "block", "allow"]


def plain_log_odds(examples: list[tuple[list[str], int]], tokens: list[str]) -> float:
    """Naive Bayes with add-one smoothing, worked out from all examples in one place."""
    seen = [Counter(t for ts, blocked in examples if blocked == kind for t in ts) for kind in (0, 1)]
    kinds = len(seen[0] | seen[1])
    pages = [sum(blocked == kind for _, blocked in examples) for kind in (0, 1)]
    odds = [np.log(pages[kind] + 1) + sum(np.log((seen[kind][t] + 1) / (seen[kind].total() + kinds + 1))
                                          for t in tokens if t in seen[0] | seen[1]) for kind in (0, 1)]
    return odds[1] - odds[0]


def test_url_odds_match_a_plain_computation(spark):
    draw = np.random.default_rng(3)
    names = ["red", "blue", "shop", "deal"]
    rows, examples = [], []
    for n in range(60):
        host, path = draw.choice(names, 2), draw.choice(names, 3)
        blocked = int(draw.random() < (0.8 if "deal" in host else 0.1))
        rows.append((n, f"http://{''.join(host)}.org/{'/'.join(path)}", "spam" if blocked else "ham"))
        examples.append(([f"h:{w}" for w in (*host, "org")] + [f"p:{w}" for w in path], blocked))
    words = spark.createDataFrame([(w, 5) for w in (*names, "org")], "word string, count long")
    found = url_filter.judge(spark.createDataFrame(rows, "n int, url string, text string"), words).collect()
    assert {r.n: r.log_odds for r in found} == pytest.approx(
        {n: plain_log_odds(examples, tokens) for n, (tokens, _) in enumerate(examples)})


def test_names_split_into_their_words():
    assert Segmenter({"free": 9, "bets": 5, "fr": 2}).split("freebets") == ["free", "bets"]


def test_toxicity_is_learnt_and_reaches_misspellings(spark):
    draw = np.random.default_rng(1)
    plain = [f"word{n}" for n in range(300)]
    rows, labels = [], []
    for i in range(600):
        text = list(draw.choice(plain, 40))
        if i % 3 == 0:
            text[5] = text[20] = "horrible" if i % 2 else "nastyman"
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows + [(900, None), (901, " "), (0, rows[0][1])],
                                 "doc_id long, text string")
    known = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, known)
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_score(spark, model)("text").alias("score")).collect()
    unseen = [r for r in scored if r.held_out and r.doc_id < 900]
    right = sum((r.score >= toxicity.THRESHOLD) == (r.doc_id % 3 == 0) for r in unseen)
    assert right >= 0.95 * len(unseen)
    assert all(r.score == 0 for r in scored if r.doc_id >= 900)
    ordinary, misspelt = model.scores([" ".join(plain[:20] + [w] * 2) for w in ("wordy", "horribble")])
    assert misspelt > ordinary
    assert toxicity.drop_toxic(docs.limit(0), known.limit(0)).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_one_class_gives_constant_scores(spark, labels):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert (model.scores(["any"])[0] > 0.5) == (labels == [(1, 1)])


def test_a_single_short_word_has_ngrams():
    # The marked word "<a>" is a run of three characters and the whole word.
    together, sizes = subwords.word_ngrams(["a", "longer"], 1 << 18)
    for word in ("a", "é"):
        alone, count = subwords.word_ngrams([word], 1 << 18)
        assert count.tolist() == [2] and len(alone) == 2
    assert subwords.word_ngrams(["a"], 1 << 18)[0].tolist() == together[:sizes[0]].tolist()
    model = subwords.train(["a", "b c"], [1, 0])
    assert model.scores(["a"])[0] > model.scores(["b c"])[0]
