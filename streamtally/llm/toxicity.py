"""Toxicity scores from a subword classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import subwords
from streamtally.llm.staging import bound_batches
from streamtally.sources.tables import read_table

ROWS_PER_CLASS = 2_500
THRESHOLD = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed third, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame,
        rows_per_class: int = ROWS_PER_CLASS) -> subwords.SubwordClassifier:
    """Train on at most ``rows_per_class`` labelled texts of each class.

    The rows are drawn by a hash of their id from all that are not held out, so
    the sample, and with it the model, has the same size for any corpus.  A
    document labelled several times counts as toxic if any label says so; rows
    without a label or an id are left out.
    """
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
                    & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(rows_per_class) for kind in (0, 1)]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(sample, "doc_id").orderBy("doc_id", "text").limit(4 * rows_per_class).collect())
    return subwords.train([r.text for r in rows], [r.toxic for r in rows])


def toxicity_score(spark: SparkSession, model: subwords.SubwordClassifier):
    """A column function: the probability that a text is toxic."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts), dtype="float64")

    return score


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every whole document text; 0.7 and more counts as toxic.

    Null, empty and blank texts score 0.  Repeated rows get the same score each.
    """
    docs = read_table(spark, folder, "documents")
    score = toxicity_score(spark, fit(docs, read_table(spark, folder, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that score below the threshold, with their columns."""
    score = toxicity_score(docs.sparkSession, fit(docs, labels))
    return docs.where(score(F.col("text")) < THRESHOLD)
