import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from streamtally.llm import packing, pruned_graph, sentencepieces, sharding, vector_graph, word_tokens
from streamtally.llm.word_tokens import WordTokenizer

TEXTS = ["", None, "Hello, World!  It's 2024", "a\x1cb\x1fc", "é ́x ΑΣ Σ", "naïve word x",
         "tab\tline\n\nend ", " lead", "😀😀 漢字", "long " * 30_000, "<|endoftext|> x", "w" * 3000]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_packed_pieces_give_back_every_token(spark):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS * 9)] + [(0, "", "own")]
    pieces = packing.pack_documents(documents(spark, rows), packing.tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    own: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for p in pieces:
        own.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, text, _ in rows[1:-1]:
        ids = [x for p in sorted(own[i], key=lambda p: p.start) for x in np.frombuffer(p.ids, "<u4")]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    assert len(own[0]) == 2
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(documents(spark, []), packing.tokenizer_file()).count() == 0


@pytest.mark.parametrize("text", ["\u09df, x", "\u095c. x", "J\u030c x", "<|ENDOFTEXT|> x",
                                  "a\u0301, e\u0301.", "<|endoftext|>, x", "it's, 'd. (a1b2)... _x_ ,. ½²!", "..., a"])
def test_ids_equal_those_of_the_whole_text(text):
    whole = Tokenizer.from_file(packing.tokenizer_file()).encode(text, add_special_tokens=False).ids
    assert WordTokenizer(packing.tokenizer_file()).ids([text])[0].tolist() == whole


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(word_tokens, "CACHED_WORDS", 5)
    tokenizer = WordTokenizer(packing.tokenizer_file())
    whole = Tokenizer.from_file(packing.tokenizer_file())
    texts = [f"some words{i % 7}, and more{i % 3} {'long' * (i % 2) * 20}." for i in range(40)]
    for at in range(0, 40, 4):
        found = [i.tolist() for i in tokenizer.ids(texts[at:at + 4])]
        assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts[at:at + 4]]


def test_pieces_equal_the_original_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = SentencePieceProcessor(model_file=path)
    docs = documents(spark, [(i, t, "own") for i, t in enumerate(TEXTS)])
    for row in sentencepieces.encode(docs, path).collect():
        assert row.ids == original.encode(row.text or "")
        assert row.round_trip
    assert sentencepieces.encode(docs.limit(0), path).count() == 0


def test_clashing_columns_are_replaced(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([("a b", "own", "own", "own")], "text string, ids string, found string, row string")
    encoded = sentencepieces.encode(docs, path)
    assert encoded.columns == ["text", "found", "row", "ids", "round_trip"]
    assert encoded.first().round_trip


def test_a_difference_in_any_text_is_noticed():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        tokenizer = sentencepieces.PieceTokenizer(file.read(), checked_share=2**40)
    tokenizer.encode(["same words"])
    tokenizer._backend = Tokenizer(models.BPE({"<unk>": 0}, [], unk_token="<unk>"))
    with pytest.raises(ValueError, match="differ"):
        tokenizer.encode(["other words"])


def smallest_capacity(sizes: list[int], shards: int) -> int:
    def fits(capacity):
        used, room = 0, 0
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards
    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_largest_shard_is_as_small_as_possible(spark, shards):
    rows = [(i, "x" * (i * 37 % 200) + str(i % 50), "own") for i in range(120)]
    rows += [(500 + i, "copy", "own") for i in range(60)] + [(900, None, None), (901, "", None)]
    docs = documents(spark, rows)
    found = sharding.assign_shards(docs, shards).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    homes, loads, slots = {}, [0] * shards, {}
    for r in found:
        assert r.size == len(texts[r.doc_id]) + 1
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        assert homes.setdefault(texts[r.doc_id], r.shard) == r.shard
        loads[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ends = sharding.group_ends(spark.createDataFrame(
        [(zlib.crc32(t.encode()).to_bytes(4, "big").hex(), len(t) + 1) for t in texts.values()],
        "digest string, size long")).orderBy("end").collect()
    cuts = sharding.best_cuts(spark.createDataFrame(ends), shards)
    parts = np.diff([0, *cuts])
    assert cuts[-1] == sum(e.group_size for e in ends)
    assert parts.max() == smallest_capacity([e.group_size for e in ends], shards)


def test_few_or_no_rows_leave_shards_empty(spark):
    assert sharding.assign_shards(documents(spark, [])).count() == 0
    assert sharding.assign_shards(documents(spark, [(1, "a", None)])).first().slot == 0


def test_graph_search_finds_the_nearest(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(700, 16))
    vectors[300:400] = vectors[5]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    rows += [(1000, None, None), (1100, [0.0] * 16, None), (1200, [float("nan")] * 16, None),
             (1300, [None] * 16, None), (None, [1.0] * 16, None), (1400, [1.0, 2.0], None)]
    usable = vector_graph.usable(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, shard string"))
    index = vector_graph.build_index(usable, 10, shard_vectors=200)
    found = vector_graph.search(index, usable.where("vec_id % 100 = 0"), 10).collect()
    hits = 0
    for query in range(0, 700, 100):
        gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(700), gaps)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], gaps[[r.vec_id for r in own]], atol=1e-12)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 70
    assert {r.query_id for r in found} == set(range(0, 700, 100))
    assert vector_graph.search(vector_graph.build_index(usable.limit(0), 10), usable.limit(0), 10).count() == 0


def test_pruned_lists_hold_no_point_itself():
    vectors = np.random.default_rng(4).normal(size=(300, 8))
    links, _ = pruned_graph.build(vectors)
    assert not (links == np.arange(300)[:, None]).any()


def test_open_windows_hold_only_what_is_left_of_a_document():
    packer = packing.Packer(window=8)
    packer.add(1, np.arange(8 * 1000 + 3, dtype="<u4"))
    assert len(packer.full) == 1000
    [[(doc_id, start, ids, total)]] = packer.levels[3]
    assert (doc_id, start, ids.tolist(), total) == (1, 8000, [8000, 8001, 8002], 8003)
    assert ids.base is None
