"""Tables written to the shared folder, and bounded memory in Python workers."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from streamtally.session import ensure_conf, new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and read them back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no earlier work, and values such as row numbers stay fixed.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send texts to Python in batches of a few megabytes, however long they are.

    A session that sets its own size keeps it.
    """
    ensure_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", size)


@lru_cache(maxsize=1)
def known_words(job: str) -> dict:
    """What a worker remembers of words, for one kind of job at a time.

    Workers are reused.  When another kind of job starts, the words of the one
    before are let go, so that memory does not add up.
    """
    return {}
