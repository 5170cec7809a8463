"""Secrets in document texts, found by an inverted index of trigrams.

Each rule is a regular expression.  The trigrams that its matches must hold make
a Boolean query over an index of (trigram, document) rows.  Only documents that
satisfy the query are searched with the expression.  A rule without mandatory
trigrams is searched for in every text.

What the index finds goes back to the documents as a Bloom filter, so no text is
shuffled.  A false hit costs one search and adds no match.  All steps are built-in
column functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.staging import stored
from streamtally.llm.trigrams import Query, trigram_query
from streamtally.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group whose length must suffice."""

    kind: str
    pattern: str
    group: int
    shortest: int


# Keyword assignments, cloud access keys and long hexadecimal strings, then
# published formats of private keys and service tokens.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    Rule("hex", r"([0-9a-f]{24,})", 1, 24),
    Rule("private_key", r"(-----BEGIN [A-Z ]*PRIVATE KEY-----)", 1, 1),
    Rule("code_host", r"(gh[pousr]_[A-Za-z0-9]+)", 1, 40),
    Rule("chat", r"(xox[abprs]-[A-Za-z0-9-]+)", 1, 20),
    Rule("maps", r"(AIza[A-Za-z0-9_-]+)", 1, 39),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:long,rank:int,kind:string,end:long>>"
# The filter of candidates consists of 64-bit words, 64 MB at most, in slices of 4,096.
CANDIDATES_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 23
SLICE_BITS = 12


def _holds(query: Query) -> Column:
    """The Boolean query over a document's indexed trigrams."""
    has = {t: F.max(F.col("trigram") == t) for t in {t for c in query for o in c for t in o}}
    return reduce(and_, (reduce(or_, (reduce(and_, (has[t] for t in sorted(option)))
                                      for option in sorted(clause, key=sorted)))
                         for clause in query))


def build_index(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Postings: one row per document and trigram that some rule asks for."""
    wanted = sorted({t for q in queries.values() for c in q for o in c for t in o})
    text = docs.select("doc_id", F.lower("text").alias("text"))
    found = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t))
                                      for t in wanted]))
    return text.select("doc_id", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """For each document, which rules' queries its postings satisfy."""
    flags = index.groupBy("doc_id").agg(*[_holds(q).alias(f"may_{kind}")
                                          for kind, q in queries.items()])
    return flags.where(reduce(or_, (F.col(f"may_{kind}") for kind in queries)))


def _rule_bits(kind: str) -> Column:
    """Up to four bits of a 64-bit word that stand for ``doc_id`` and a rule."""
    key, one = F.xxhash64("doc_id", F.lit(kind)), F.lit(1).cast("long")
    places = [F.shiftrightunsigned(key, at).bitwiseAND(63).cast("int") for at in (0, 6, 12, 18)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, p) for p in places])


def may_match(word: Column, kind: str) -> Column:
    """Whether the filter's word for ``doc_id`` holds all bits of a rule."""
    return word.bitwiseAND(_rule_bits(kind)) == _rule_bits(kind)


def _in_order(place: str, value: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(place, value)))[value].alias(value)


def filter_word(flags: DataFrame, queries: dict[str, Query]) -> Column:
    """The word that a Bloom filter of the candidates holds for ``doc_id``.

    It has the bits of every rule that the document is a candidate for, and few others.
    """
    flags = stored(flags, "secret-candidates")
    words = min(flags.count() // CANDIDATES_PER_WORD + 1, MAX_FILTER_WORDS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(words))
    none = F.lit(0).cast("long")
    bits = reduce(Column.bitwiseOR, [F.when(F.col(f"may_{kind}"), _rule_bits(kind)).otherwise(none)
                                     for kind in queries])
    every = flags.sparkSession.range(words).select(F.col("id").alias("place"), none.alias("word"))
    merged = (flags.select(place.alias("place"), bits.alias("word")).unionByName(every)
              .groupBy("place").agg(F.bit_or("word").alias("word")))
    slices = (merged.groupBy(F.shiftright("place", SLICE_BITS).alias("slice"))
              .agg(_in_order("place", "word")))
    whole = stored(slices.agg(_in_order("slice", "word")), "candidate-filter").scalar()
    return whole[F.shiftright(place, SLICE_BITS)][place.bitwiseAND((1 << SLICE_BITS) - 1)]


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule as (start, kind, end) in code points, from the left.

    What lies between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    value = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"),
                         value.alias("value"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["whole"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                        F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"),
                        F.when(m["value"] >= rule.shortest, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.regexp_like(text, pattern),
                  F.aggregate(steps, start, step, lambda s: s["spans"])
                  ).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                 column: str = "secret_spans") -> DataFrame:
    """Add ``column`` with all rules' matches, by start and then by rule order.

    Null texts hold none.  Documents are looked up by ``doc_id``; rows that share
    an id, null included, are candidates together and then searched each.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    index = stored(build_index(docs, queries), "trigram-index")
    word = "word".ljust(max(map(len, docs.columns)) + 1, "_")  # longer than any column there is
    marked = docs.withColumn(word, filter_word(candidates(index, queries), queries))
    text = F.coalesce("text", F.lit(""))
    found = []
    for rank, rule in enumerate(rules):
        spans = spans_of(text, rule, rank)
        found.append(F.when(may_match(F.col(word), rule.kind), spans)
                     .otherwise(F.array().cast(SPANS)) if rule.kind in queries else spans)
    return marked.select(*[docs[c] for c in docs.columns if c != column],
                         F.array_sort(F.concat(*found)).alias(column))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by a mask; all documents stay.

    Overlapping matches become one mask.  ``n_chars``, if there, follows the text.
    """
    column = "_".join(["spans", *docs.columns])  # unlike any column there is
    found = find_secrets(docs, rules, column)
    text, spans = F.col("text"), F.col(f"`{column}`")

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"),
                             (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mask)))
                        .otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    changed = found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.size(spans) > 0, length)
                                     .otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_report(spans_per_doc: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return spans_per_doc.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                                _joined(spans).alias("spans"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Search all documents for secrets."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return secret_report(find_secrets(docs))
