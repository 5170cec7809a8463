"""Text-file sources and comma-separated sinks.

* Country file: headerless ``id, CODE, Name`` lines, parsed by position.
* Retail exports: headerless, unquoted comma-separated lines; the writer
  never overwrites a target and the loader sets aside lines that fail to
  parse instead of guessing.
* Text files: whole files as ``(path, body)`` rows through the binary file
  source, which has a fixed schema and fails on a file it cannot read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions import text as tx
from streamtally.schemas import RETAIL_FILE_SCHEMAS
from streamtally.sources import fs

_INT_TEXT = r"^[+-]?[0-9]+\z"
_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1


def parse_country_lines(lines: DataFrame) -> DataFrame:
    """Every country line with its parsed fields and a rejection reason.

    Lines split at every comma with trailing empty fields dropped; at least
    three fields are needed, the trimmed first one a 32-bit integer.  Fields
    beyond the third are ignored, which cuts a name at its first comma.
    ``reason`` is null for a valid line.
    """
    fields = tx.split_on(F.col("line"), ",")
    id_text = tx.java_trim(F.element_at(fields, 1))
    as_long = F.when(id_text.rlike(_INT_TEXT), id_text.try_cast("long"))
    reason = (F.when(F.size(fields) < 3, F.lit("fewer than three fields"))
              .when(as_long.isNull() | (as_long < _INT_MIN) | (as_long > _INT_MAX),
                    F.lit("id is not a 32-bit integer")))
    return lines.select(
        "line_no", "line",
        F.when(reason.isNull(), as_long.cast("int")).alias("country_id"),
        F.when(reason.isNull(), tx.java_trim(F.element_at(fields, 2))).alias("code"),
        F.when(reason.isNull(), tx.java_trim(F.element_at(fields, 3))).alias("name"),
        reason.alias("reason"),
    )


def valid_countries(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_no", "country_id", "code", "name")


def rejected_countries(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def csv_line(df: DataFrame) -> F.Column:
    """All columns in order, joined by commas; a null becomes an empty field."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def write_csv(df: DataFrame, target: str) -> None:
    """Write headerless, unquoted comma-separated lines; fail if ``target`` exists."""
    if fs.exists(df.sparkSession, target):
        raise FileExistsError(f"target already exists: {target}")
    df.select(csv_line(df).alias("value")).write.mode("errorifexists").text(target)


def _parse_field(field: F.Column, dtype: T.DataType) -> tuple[F.Column, F.Column]:
    """Typed value of a text field and whether it parsed.

    An empty numeric field is a null, as the writer puts it; text fields
    are taken as they are.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        value = F.when(field.rlike(_INT_TEXT), field.try_cast(dtype))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(field.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                       field.try_cast("double"))
    else:
        return field, F.lit(True)
    return value, value.isNotNull() | (field == F.lit(""))


def parse_csv_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows of comma-separated ``value`` lines, by position.

    Adds ``reason``: null for a good line, otherwise why it was set aside
    (wrong field count or a field that does not parse).
    """
    fields = F.split(F.col("value"), ",", -1)
    parsed, checks = [], []
    for i, field in enumerate(schema.fields):
        value, ok = _parse_field(F.element_at(fields, i + 1), field.dataType)
        parsed.append(value.alias(field.name))
        checks.append(ok)
    all_ok = checks[0]
    for ok in checks[1:]:
        all_ok = all_ok & ok
    reason = (F.when(F.size(fields) != len(schema.fields), F.lit("wrong field count"))
              .when(~all_ok, F.lit("unparsable field")))
    return lines.select("value", *[F.when(reason.isNull(), p).alias(f.name)
                                   for p, f in zip(parsed, schema.fields)], reason.alias("reason"))


def read_retail_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Parse one exported retail table; rejected lines keep their reason."""
    lines = spark.read.text(f"{folder.rstrip('/')}/{table}")
    return parse_csv_lines(lines, RETAIL_FILE_SCHEMAS[table])


# The binary file source's own, fixed layout.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole text files below ``path`` as (file_id, path, modified_at, length, body).

    ``file_id`` is a 64-bit hash of the path, stable across runs.  Bodies are
    decoded as UTF-8.  A listed file that cannot be read fails the job.
    Spark's file scan skips zero-length files; they hold no tokens.
    """
    return _as_text_files(spark.read.format("binaryFile").load(path))


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files arriving below ``path``, each read once, as a stream."""
    return _as_text_files(spark.readStream.format("binaryFile").schema(BINARY_FILE).load(path))


def _as_text_files(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("modificationTime").alias("modified_at"),
        "length",
        F.decode("content", "UTF-8").alias("body"),
    )
