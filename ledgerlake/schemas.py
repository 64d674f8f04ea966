"""Declared schemas of the wire inputs and of the stored tables.

Nothing is inferred: files and messages are read against these types, and every
job emits exactly the stored column types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Domain constants of the payments feed.
BASE_CURRENCY = "TGRK"
QUOTED_CURRENCIES = ("PUNK", "RUB")
KNOWN_CURRENCIES = ("TGRK", "RUB", "PUNK")
SOURCE_FILES = "batch_s3"
SOURCE_TOPIC = "stream_kafka"
MAX_UINT32 = 4294967295

# Reporting horizon of the feed: 30 days from Monday 2026-04-27 00:00 UTC.
HORIZON_START = "2026-04-27 00:00:00"
HORIZON_END = "2026-05-27 00:00:00"
HORIZON_FIRST_DAY = "2026-04-27"
HORIZON_LAST_DAY = "2026-05-26"
SLOT_MINUTES = 10
TOPIC_PARTITIONS = 6
# Days whose files were delivered after the horizon.
DELIVERY_FIRST_DAY = "2026-05-27"
DELIVERY_LAST_DAY = "2026-05-29"

# --- wire formats: one JSON object per line in the feed folders ----------------

SLOT_FILE = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_uuid", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("promo_code_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.LongType()),
])

CANCELLATION_FILE = T.StructType([
    T.StructField("cancellation_id", T.LongType()),
    T.StructField("original_transaction_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("cancelled_at", T.StringType()),
    T.StructField("refund_amount", T.IntegerType()),
])

RATE_FILE = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("rate_tgrk_punk", T.DoubleType()),
    T.StructField("rate_tgrk_rub", T.DoubleType()),
])

USER_FILE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_uuid", T.StringType()),
    T.StructField("is_test_user", T.StringType()),
])

TEST_USER_FILE = T.StructType([T.StructField("test_user_uuid", T.StringType())])

PROMO_FILE = T.StructType([
    T.StructField("promo_code_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("max_uses", T.LongType()),
    T.StructField("expiry_date", T.StringType()),
])

TOPIC_MESSAGE = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# --- stored tables -----------------------------------------------------------------

TRANSACTIONS_RAW = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_uuid", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("promo_code_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("_batch_id", T.StringType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_loaded_at", T.TimestampType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_RAW.fields]
CLEAN_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != "_batch_id"]

CANCELLATIONS_RAW = T.StructType([
    T.StructField("cancellation_id", T.LongType()),
    T.StructField("original_transaction_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("cancelled_at", T.TimestampType()),
    T.StructField("refund_amount", T.IntegerType()),
    T.StructField("_batch_date", T.DateType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_loaded_at", T.TimestampType()),
])
CANCELLATION_COLUMNS = [f.name for f in CANCELLATIONS_RAW.fields]

RATES_RAW = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("rate_timestamp", T.TimestampType()),
    T.StructField("rate_tgrk_punk", T.DoubleType()),
    T.StructField("rate_tgrk_rub", T.DoubleType()),
    T.StructField("_batch_date", T.DateType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_loaded_at", T.TimestampType()),
])
RATE_COLUMNS = [f.name for f in RATES_RAW.fields]

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_uuid", T.StringType()),
    T.StructField("is_test_user", T.IntegerType()),
])

TEST_USERS = T.StructType([T.StructField("test_user_uuid", T.StringType())])

PROMO_CODES = T.StructType([
    T.StructField("promo_code_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("max_uses", T.LongType()),
    T.StructField("expiry_date", T.DateType()),
])

REJECTS = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("file_day", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])
REJECT_COLUMNS = [f.name for f in REJECTS.fields]
