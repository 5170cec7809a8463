"""Fixed schemas of every table and channel.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_RECORDS = T.StructType([
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])

COUNT_CHANGELOG = T.StructType([
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("produced_at", T.TimestampType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

CONSOLE_LINES = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("typed_at", T.TimestampType()),
])

TEXT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("body", T.StringType()),
])

# Text channel fed by the producers.  A record is known by its producer, the file
# or session it comes from, and its number there, however often it is published.
PRODUCED_RECORDS = T.StructType([
    T.StructField("producer", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
])
PRODUCED_KEY = ("producer", "source_id", "record_no")

# Token channel written by the cleanser.
TOKENS = T.StructType([
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("token_no", T.IntegerType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("word", T.StringType()),
])

# What passed the cleanser's stages in one micro-batch.
TAP_METRICS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("null_values", T.LongType()),
    T.StructField("tokens", T.LongType()),
    T.StructField("empty_tokens", T.LongType()),
])

# Stored totals that new counts are merged into.
WORD_TOTALS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])

# Running-count changelog: one row per changed word per micro-batch.
WORD_CHANGELOG = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

# What a consumer group received: the updates and the micro-batch that published each.
GROUP_UPDATES = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("published_in", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

# Line channel: records published by the console and file producers.
LINE_RECORDS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Retail tables as they are written to and read from comma-separated files.
RETAIL_FILE_SCHEMAS = {
    "clients": T.StructType([T.StructField("client_id", T.LongType())]),
    "countries": T.StructType([
        T.StructField("country_id", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "points_of_sale": T.StructType([
        T.StructField("shop_id", T.LongType()),
        T.StructField("country_id", T.IntegerType()),
    ]),
    "commodities": T.StructType([
        T.StructField("commodity_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "purchases": T.StructType([
        T.StructField("purchase_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("commodity_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("pos_id", T.LongType()),
    ]),
}

# Purchases completed by the sales load, and those it sets aside.
SALES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("commodity_id", T.LongType()),
    T.StructField("pos_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
])
SET_ASIDE_PURCHASES = T.StructType([*SALES.fields[:5], T.StructField("reason", T.StringType())])
