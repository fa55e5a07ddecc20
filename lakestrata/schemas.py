"""Record layouts: transaction contract, broker envelope, check results, shoppers."""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction fields in contract order; attrs exists only in landed files.
TRANSACTION_FIELDS = [
    ("event_id", T.StringType()),
    ("timestamp", T.LongType()),
    ("amount", T.DoubleType()),
    ("customer_id", T.LongType()),
    ("store_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("currency", T.StringType()),
    ("payment_method", T.StringType()),
    ("channel", T.StringType()),
    ("attrs", T.StringType()),
]

LANDED_TRANSACTION = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])
MESSAGE_PAYLOAD = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS if n != "attrs"])
LANDED_COLUMNS = [n for n, _ in TRANSACTION_FIELDS]
PAYLOAD_COLUMNS = [n for n, _ in TRANSACTION_FIELDS if n != "attrs"]

# The minimal contract the standard checks hold Bronze transactions to.
BRONZE_CONTRACT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
])
STREAM_BRONZE_CONTRACT = T.StructType(BRONZE_CONTRACT.fields + [T.StructField("event_time", T.TimestampType())])
SILVER_CONTRACT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
])

# Broker message envelope as a Kafka source delivers it.
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# One stored check result; the schema never depends on the values.
CHECK_RESULT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("severity", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("details", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
])
CHECK_RESULT_COLUMNS = [f.name for f in CHECK_RESULT.fields]

SHOPPER_ATTRIBUTES = ["full_name", "email", "country_code", "segment", "is_active"]
SHOPPER_STATE_COLUMNS = ["shopper_id", "full_name", "email", "country_code", "segment", "is_active",
                         "signup_ts", "updated_at", "last_change_seq"]

SEVERITIES = ("critical", "warning", "info")
