"""Allowing and blocking urls, by rules first and by the words they hold else."""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.host_words import LONGEST_WORD, Segmenter
from streamtally.llm.staging import stored
from streamtally.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# A page whose text holds one of these words is an example of the blocked class.
UNWANTED = ("ads", "adult", "bets", "betting", "casino", "escort", "gambling", "loans", "pills",
            "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lowered) and ``path``; both empty without a ``://``."""
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    after = F.when(F.contains("url", F.lit("://")), after).otherwise(F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (pages.withColumn("host", F.translate(F.regexp_extract(after, r"^[^/?#]*", 0),
                                                 upper, lower))
            .withColumn("path", F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits a row's host and path, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}")))
                & F.startswith("path", F.lit(rule.path)))
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"),
                                      F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word of 2 to 63 letters occurs in a ``text`` column."""
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    return stored(words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count(),
                  "word-counts")


def split_names(names: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """``name`` and the ``words`` it splits into, for distinct names.

    Every part of a name is looked up in the word table by a join, so the table
    can have any size, and a name travels with the words inside it only.
    """
    names = stored(names.withColumn("name_id", F.monotonically_increasing_id()), "url-names")
    places = F.sequence(F.lit(1), F.length("name"))
    stretches = names.select("name_id", F.explode(F.transform(
        places, lambda at: F.substring("name", at, F.lit(LONGEST_WORD)))).alias("stretch"))
    parts = stretches.select("name_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("stretch")),
        lambda size: F.substring("stretch", F.lit(1), size))).alias("word"))
    known = parts.join(words, "word").groupBy("name_id").agg(
        F.collect_set(F.struct("word", "count")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, word: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([Segmenter({} if w is None else dict(zip(w, c)), total).split(n)
                          for n, w, c in zip(name, word, count)], dtype="object")

    return names.join(known, "name_id", "left").select(
        "name", split("name", "known.word", "known.count").alias("words"))


def url_tokens(parts: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """``row_no``, ``blocked`` and ``token``: words of each host (h:) and path (p:)."""
    def marked(mark: str, column: str, pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(column), F.lit(pattern), 0),
                           lambda name: F.struct(F.lit(mark).alias("mark"), name.alias("name")))

    found = parts.select("row_no", "blocked", F.inline(F.concat(
        marked("h:", "host", "[a-z]+|[0-9]+"), marked("p:", "path", "[a-z]+"))))
    splits = split_names(found.select("name").distinct(), words, total)
    return found.join(splits, "name").select(
        "row_no", "blocked", "mark", F.explode("words").alias("word")).select(
        "row_no", "blocked", F.concat("mark", "word").alias("token"))


def token_weights(tokens: DataFrame) -> DataFrame:
    """What each token adds to the log odds of the blocked class, with add-one smoothing."""
    counts = stored(tokens.where(F.col("blocked").isNotNull()).groupBy("token").agg(
        F.sum(1 - F.col("blocked")).alias("allowed"), F.sum("blocked").alias("blocked")),
        "token-counts")
    kinds, allowed, blocked = counts.agg(F.count("*"), F.coalesce(F.sum("allowed"), F.lit(0)),
                                         F.coalesce(F.sum("blocked"), F.lit(0))).first()
    return counts.select("token", (F.log((F.col("blocked") + 1) / (blocked + kinds + 1))
                                   - F.log((F.col("allowed") + 1) / (allowed + kinds + 1)))
                         .alias("weight"))


def judge(pages: DataFrame, words: DataFrame, rules: tuple[Rule, ...] = RULES,
          unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Replace ``text`` by host, path, rule, verdict and log_odds for every page.

    The longest fitting rule decides.  Without one, naive Bayes does, over the
    words that the host and path split into: positive log odds block.  It learns
    which urls lead to unwanted texts from all pages with a ``text``; a page
    without one (null) is only judged.  A url without host and path is allowed,
    having nothing against it.  Input columns named like a result are replaced.
    """
    says_unwanted = F.col("text").rlike(rf"(?i)\b({'|'.join(unwanted)})\b").cast("int")
    own = pages.drop("text", "host", "path", "rule", "verdict", "log_odds").columns
    parts = stored(with_parts(pages.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("page"), "url", says_unwanted.alias("blocked"),
        F.monotonically_increasing_id().alias("row_no"))), "url-parts")
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    tokens = stored(url_tokens(parts, words, total), "url-tokens")
    allowed, blocked = parts.agg(F.count_if(F.col("blocked") == 0), F.count_if(F.col("blocked") == 1)).first()
    prior = math.log((blocked + 1) / (allowed + 1))
    # Added up in order of size, so that equal urls get equal sums.
    odds = tokens.join(token_weights(tokens), "token").groupBy("row_no").agg(
        F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda a, b: a + b)
        .alias("weight"))
    log_odds = F.coalesce("weight", F.lit(0.0)) + prior
    learnt = F.when((log_odds > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return (parts.join(odds, "row_no", "left").withColumn("match", matching_rule(rules)).select(
        "page.*", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learnt).alias("verdict"), log_odds.alias("log_odds")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page; words and examples come from the pages' texts."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", F.regexp_replace("html", "<[^>]*>", " ").alias("text"))
    return judge(pages, word_counts(pages)).drop("url")
