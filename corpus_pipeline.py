"""From raw documents to packed training sequences, one stored stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm import exact_dedup, near_dedup, packing, secrets, toxicity
from streamtally.llm.staging import stored
from streamtally.sources.tables import read_table


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the last of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, passwords and tokens in the texts by a mask."""
    return secrets.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("toxicity", keep_civil),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_variant),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
