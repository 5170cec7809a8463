"""The tokenizer and codecs against plain Python models."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions import codec
from streamtally.functions import text as tx

ALPHABET = st.sampled_from(list("ab \t\n\r-.,!?:\"'") + ["\u00a0", "\u2007", "\u3000", "\x1c", "Ż", "Ó"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(value, delimiter):
    pieces = value.split(delimiter)
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    if value and all(p == "" for p in pieces):
        return []
    return pieces


def model_tokens(value):
    if value is None:
        return None
    cleaned = value.lower().translate(str.maketrans("", "", '!,.?-:"'))
    return [s for line in java_split(cleaned, "\n") for t in java_split(line, "\t")
            for s in java_split(t, " ")]


JAVA_WS = re.compile("[\t-\r\x1c-\x20\u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]+")


def model_whitespace_tokens(value):
    return [t for t in JAVA_WS.split(value) if t]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokens_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "v string")
    got = [r.t for r in df.select(tx.tokens(F.col("v")).alias("t")).collect()]
    assert got == [model_tokens(t) for t in texts] + [None]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_whitespace_tokens_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.t for r in df.select(tx.whitespace_tokens(F.col("v")).alias("t")).collect()]
    assert got == [model_whitespace_tokens(t) for t in texts]


def test_fixed_cases(spark):
    cases = {
        "Red, red! BLUE?": ["red", "red", "blue"], "": [""], "-": [""], " ": [], "\n": [],
        "a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"], "a - b": ["a", "", "b"],
        "a -": ["a"], "a \nb": ["a", "b"], "a\n\nb": ["a", "", "b"], "a\n \nb": ["a", "b"],
        "a\tb\t": ["a", "b"], "a\r\nb": ["a\r", "b"],
        "well-known 3.14 10:30": ["wellknown", "314", "1030"],
        "it's (ok); \"yes\"": ["it's", "(ok);", "yes"], "ŻÓŁW Łąka": ["żółw", "łąka"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", tx.tokens(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_java_trim_removes_controls_only(spark):
    df = spark.createDataFrame([("\t NA \x01",), (" x ",)], "v string")
    got = [r.t for r in df.select(tx.java_trim(F.col("v")).alias("t")).collect()]
    assert got == ["NA", " x "]


def test_long_codec_round_trip_at_limits(spark):
    values = [0, 1, -1, 255, 2**31, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    encoded = df.select("n", codec.encode_long(F.col("n")).alias("b"))
    rows = encoded.select("n", "b", codec.decode_long(F.col("b")).alias("back")).collect()
    for r in rows:
        assert bytes(r.b) == r.n.to_bytes(8, "big", signed=True)
        assert r.back == r.n


def test_decode_rejects_wrong_length(spark):
    import pytest
    df = spark.createDataFrame([(bytes([1, 2, 3]),)], "b binary")
    with pytest.raises(Exception, match="8 bytes"):
        df.select(codec.decode_long(F.col("b"))).collect()


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_chained_explodes_give_the_same_words(spark, texts):
    from streamtally.operators import text as ops
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(len(texts), None)],
                               "id int, v string")
    chained = sorted((r.id, r.word) for r in ops.explode_words(df, "v", ["id"]).collect())
    positioned = sorted((r.id, r.word) for r in ops.explode_tokens(df, "v", ["id"]).collect())
    assert chained == positioned


LINE_ALPHABET = st.sampled_from(list("0123456789+-, \tABNaÎl.") + ["\x01", " "])


def model_country(line):
    fields = java_split(line, ",")
    if len(fields) < 3:
        return None
    controls = "".join(chr(c) for c in range(0x21))
    ident = fields[0].strip(controls)
    if not re.fullmatch(r"[+-]?[0-9]+", ident) or not -(2**31) <= int(ident) < 2**31:
        return None
    return int(ident), fields[1].strip(controls), fields[2].strip(controls)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=LINE_ALPHABET, max_size=16), min_size=1, max_size=30))
def test_country_lines_match_model(spark, lines):
    from streamtally.sources import files
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    parsed = {r.line_no: r for r in files.parse_country_lines(df).collect()}
    for i, line in enumerate(lines):
        expected = model_country(line)
        row = parsed[i]
        if expected is None:
            assert row.reason is not None, line
        else:
            assert row.reason is None and (row.country_id, row.code, row.name) == expected, line
