"""Explicit schemas of the tables the jobs read and write.

Every reader applies one of these schemas instead of inferring types, so a
file with a drifted type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of one invoice line, in their canonical order.
LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("invoice_ts", T.TimestampNTZType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

ARRIVING_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        *LINE_SCHEMA.fields,
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType(), False),
        T.StructField("pattern", T.StringType(), False),
        T.StructField("segment", T.StringType(), False),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.IntegerType(), False),
        T.StructField("as_of", T.TimestampNTZType(), False),
        T.StructField("country", T.StringType(), True),
        T.StructField("months", T.IntegerType(), False),
        T.StructField("discount_rate", T.DoubleType(), False),
        T.StructField("purchase_penalizer", T.DoubleType(), False),
        T.StructField("spend_penalizer", T.DoubleType(), False),
    ]
)

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

# Results stored from a run of another model library.
LIBRARY_PARAMETER_SCHEMA = T.StructType(
    [
        T.StructField("parameter", T.StringType(), False),
        T.StructField("value", T.DoubleType(), False),
    ]
)

LIBRARY_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("clv", T.DoubleType(), True),
    ]
)

# Per-customer table of the segmentation job.
RFM_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("recency", T.LongType(), True),
        T.StructField("frequency", T.LongType(), True),
        T.StructField("monetary", T.DoubleType(), True),
    ]
)

# Per-customer table that the lifetime-value models take (times in weeks).
MODEL_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("recency", T.DoubleType(), True),
        T.StructField("tenure", T.DoubleType(), True),
        T.StructField("frequency", T.LongType(), True),
        T.StructField("monetary", T.DoubleType(), True),
    ]
)
