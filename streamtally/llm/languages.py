"""Language of a text, by naive Bayes over hashed character n-grams.

Runs of one to four characters are hashed into a fixed number of buckets.  Training
counts them per language in Spark tasks; scoring adds up the rows of one matrix of log
probabilities, which is shared with all tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.staging import bound_batches
from streamtally.sources.tables import read_table

LONGEST = 4
BUCKETS = 1 << 17
TEXTS_PER_LANGUAGE = 3_000
UNKNOWN = "und"
# Characters looked at together; it bounds the memory of a batch with long texts.
PART = 1 << 17
_STEP = np.uint32(0x9E3779B1)
_GAP = np.uint32(32)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed third, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(point).isalpha() for point in range(sys.maxunicode + 1)])


def letters(text: str) -> np.ndarray:
    """Code points of a lower-cased text, with one gap for what lies between words."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    inside = _is_letter()[points]
    return np.where(inside, points, _GAP)[inside | np.concatenate(([True], inside[:-1]))]


def buckets(points: np.ndarray, starts: int | None = None) -> np.ndarray:
    """Bucket of every n-gram but the gap alone, of those that begin in the first ``starts``."""
    grams, found = np.zeros(len(points), np.uint32), []
    for n in range(LONGEST):
        size = max(0, len(points) - n)
        grams = (grams[:size] + points[n:] + np.uint32(1)) * _STEP
        grams ^= grams >> np.uint32(15)
        found.append((grams if n else grams[points != _GAP])[:starts])
    return np.concatenate(found) % np.uint32(BUCKETS)


@dataclass
class LanguageModel:
    """Log probabilities: a row per bucket and a column per language."""

    names: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability.

        A batch is a sparse matrix: the buckets of each text, or part of a long one, lie
        one after the other, and each run is added up over the matrix of weights.
        """
        totals, rows, runs, waiting = [], [], [], 0

        def add_up() -> None:
            starts = np.cumsum([0] + [len(run) for run in runs[:-1]])
            sums = np.add.reduceat(self.weights[np.concatenate(runs)], starts, dtype=np.float64)
            for row, found in zip(rows, sums):
                totals[row] = totals[row] + found
            rows.clear()
            runs.clear()

        for row, text in enumerate(texts):
            points = letters(text or "")
            known = len(points) > 1 and self.names
            totals.append(self.prior if known else None)
            for at in range(0, len(points) if known else 0, PART):
                rows.append(row)
                runs.append(buckets(points[at:at + PART + LONGEST - 1], PART))
                waiting += len(runs[-1])
                if waiting >= PART:
                    add_up()
                    waiting = 0
        if runs:
            add_up()
        return [self._best(total) for total in totals]

    def _best(self, total: np.ndarray | None) -> tuple[str, float]:
        if total is None:
            return UNKNOWN, 0.0
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.names[best], float(share[best] / share.sum())


def fit(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn every language that a document outside the held-out third is marked with.

    About ``texts_per_language`` texts of each are counted, drawn by a hash of their id;
    shares of the languages are those of all documents.  Ties go to the first name.
    """
    known = docs.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    rows = {r.lang: r.texts for r in known.groupBy("lang").agg(F.count("*").alias("texts")).collect()}
    names = sorted(rows)
    # One row per language, so it is small enough to go to every task.
    sizes = F.broadcast(docs.sparkSession.createDataFrame(list(rows.items()), "lang string, texts long"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = known.join(sizes, "lang").where(draw * F.col("texts") < texts_per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(BUCKETS, np.int64)
                for text in texts:
                    counts += np.bincount(buckets(letters(text)), minlength=BUCKETS)
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    bound_batches(docs.sparkSession)
    counted = (drawn.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
               .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")))
    weights = np.ones((BUCKETS, len(names)))
    for row in counted.toLocalIterator():
        found = np.array(row.counts, np.int64).reshape(-1, 2)
        weights[found[:, 0], names.index(row.lang)] += found[:, 1]
    prior = np.log(np.array([rows[n] for n in names], float) / max(1, sum(rows.values())))
    return LanguageModel(names, prior, np.log(weights / weights.sum(axis=0)).astype(np.float32))


def language(spark: SparkSession, model: LanguageModel):
    """A column function: a text's language and its probability."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(texts), columns=["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns doc_id, held_out, lang_pred and score.  Null texts and those without a
    letter are ``und`` with score 0.  Repeated rows are judged each.
    """
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language(docs.sparkSession, model)(F.col("text")).alias("found")
                       ).select("doc_id", "held_out", "found.*")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the languages of two thirds of the documents and predict them for all."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, fit(docs))
