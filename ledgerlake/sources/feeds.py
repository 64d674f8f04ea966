"""The delivered feeds as DataFrames from Parquet extracts.

``Feeds`` bundles the seven inputs of the warehouse in their delivered shape:
transaction file rows carry ``slot_day``/``slot`` and daily file rows carry
``file_day``, the folder keys of the files they came from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S

FEED_TABLES = (
    "slot_transactions",
    "topic_messages",
    "daily_cancellations",
    "daily_rates",
    "promo_catalog",
    "user_directory",
    "test_accounts",
)

_FILE_KEYS = {
    "slot_transactions": (S.SLOT_FILE, ["slot_day", "slot"]),
    "daily_cancellations": (S.CANCELLATION_FILE, ["file_day"]),
    "daily_rates": (S.RATE_FILE, ["file_day"]),
    "promo_catalog": (S.PROMO_FILE, []),
    "user_directory": (S.USER_FILE, []),
    "test_accounts": (S.TEST_USER_FILE, []),
    "topic_messages": (S.TOPIC_MESSAGE, []),
}


def delivered_schema(name: str) -> T.StructType:
    """Schema of a feed as delivered: its wire fields plus its folder keys."""
    wire, keys = _FILE_KEYS[name]
    fields = list(wire.fields) + [T.StructField(k, T.StringType()) for k in keys]
    return T.StructType(fields)


@dataclass
class Feeds:
    """The seven delivered inputs."""

    slot_transactions: DataFrame
    topic_messages: DataFrame
    daily_cancellations: DataFrame
    daily_rates: DataFrame
    promo_catalog: DataFrame
    user_directory: DataFrame
    test_accounts: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed extract from ``<folder>/<name>.parquet``, projected to its declared columns."""
    schema = delivered_schema(name)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, folder: str) -> Feeds:
    """All seven feeds from a folder of Parquet extracts."""
    return Feeds(**{name: read_table(spark, folder, name) for name in FEED_TABLES})
