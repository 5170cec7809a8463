"""Console sessions: lines typed until the ``exit`` sentinel.

The sentinel of a session is its smallest ``seq`` whose line is exactly
``exit``.  Whether a line comes after it is looked up in blocks of the session,
so a session holding a large share of all lines is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions import text as tx
from streamtally.operators.ordering import with_prior_max

SENTINEL = "exit"


def with_sentinel(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct lines with ``is_sentinel`` and ``sent``.

    A line is sent if neither it nor an earlier line of its session is the
    sentinel.  Sessions are looked through in blocks, so a long one is split.
    """
    marked = lines.select(*(columns or lines.columns)).withColumn(
        "is_sentinel", (F.col("line") == F.lit(SENTINEL)).cast("int"))
    ordered = with_prior_max(marked, ["session_id"], "seq", "is_sentinel", "ended",
                             distinct_on=["session_id", "seq"])
    return ordered.withColumn(
        "sent", (F.col("is_sentinel") == 0) & (F.coalesce("ended", F.lit(0)) == 0)).drop("ended")


def lines_to_send(lines: DataFrame) -> DataFrame:
    """Line records published to the text channel: everything before the sentinel."""
    return with_sentinel(lines, ["session_id", "seq", "line"]).where("sent").select(
        "session_id", "seq", F.lit(None).cast("string").alias("record_key"), F.col("line").alias("value"))


def session_summary(lines: DataFrame) -> DataFrame:
    marked = with_sentinel(lines)
    return marked.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("lines_received"),
        F.count_if("sent").alias("lines_sent"),
        F.min(F.when(F.col("is_sentinel") == 1, F.col("seq"))).alias("sentinel_seq"),
        F.count_if(F.col("sent") & tx.is_blank(F.col("line"))).alias("blank_lines_sent"),
        F.min("typed_at").alias("first_typed_at"),
        F.max("typed_at").alias("last_typed_at"),
    )
