"""Reading the input tables of a data set folder.

A data set folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Batch reads use ``spark.read.parquet``; streaming reads
use the folder as a file source restricted to that table's files, with the
table's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamtally.session import new_run_dir
from streamtally.sources import fs


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, from its earliest record.

    A table stored as a folder of part files is watched as it is.  A file
    stream source needs a folder, so a table stored as a single file is read
    by watching the data set folder with a filter that admits only that file.
    The limits bound a micro-batch, so that a long backlog is worked off in parts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(folder, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table below the shared root and read it back.

    For results that several later steps need: they start from the same files, and
    Spark plans their joins from the table's true size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
