"""Tables derived from the feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.plans.ledger import Ledger
from ledgerlake.sources.feeds import FEED_TABLES, Feeds


def test_stored_messages_are_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def passed(value):
        seen.add(1)
        return value

    # Messages made up for the test.
    messages = spark.range(30).selectExpr(
        "0 AS partition_id", "id AS offset_no", "timestamp_seconds(1777248000 + id) AS publish_time", "'k' AS key",
        """IF(id < 20, concat('{"_source":"transaction","transaction_id":', id, '}'), '{"_source":"exchange_rate","timestamp":1777248000}') AS value""")
    counted = messages.withColumn("value", F.udf(passed, "string")("value"))
    ledger = Ledger(Feeds(**dict.fromkeys(FEED_TABLES) | {"topic_messages": counted})).store_messages()
    assert (ledger.topic_transactions.count(), ledger.topic_rates.count()) == (20, 10)
    assert ledger.topic_transactions.agg(F.sum("transaction_id")).first()[0] == 190
    assert seen.value == 30
