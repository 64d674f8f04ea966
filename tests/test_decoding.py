"""Odd topic messages and id texts. All texts here are made up for the test, broken ones on purpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import views as V
from ledgerlake.functions.ids import uint32_id
from ledgerlake.functions.times import epoch_seconds, parse_cancel_time
from ledgerlake.plans import raw as R

HEAD = '{"_source":"transaction","transaction_id":7'
CASES = [
    (HEAD + "}", "transactions", None),
    (HEAD + "} \n", "transactions", None),
    (HEAD + ',"extra":{"a":{"b":"} x"}}}', "transactions", None),
    (HEAD + "} stray", "rejects", "not_json"),
    (HEAD + "}" + HEAD + "}", "rejects", "not_json"),
    (HEAD + "}," + HEAD + "}", "rejects", "not_json"),
    ("{'_source':'transaction','transaction_id':7}", "rejects", "not_json"),
    (HEAD + ',"created_at":9223372036854775807}', "rejects", "bad_field"),
    (HEAD.replace("7", "12.0") + "}", "rejects", "bad_field"),
    ("[1]", "rejects", "not_json"),
]


def _messages(spark, texts):
    rows = [(0, i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "partition_id int, offset_no long, value string")
    return df.withColumn("publish_time", F.lit("2026-05-01 10:00:00").cast("timestamp"))


def test_routes_of_odd_messages(spark):
    found = R.classify_messages(_messages(spark, [c[0] for c in CASES])).orderBy("offset_no").collect()
    assert [(r["value"], r["routed_to"], r["reject_reason"]) for r in found] == CASES


def test_numbers_keep_their_digits(spark):
    texts = [HEAD + f',"user_id":{user}}}' for user in ("12.0", "12", '"12"', '"12\\n"', "null")]
    classified = R.classify_messages(_messages(spark, texts))
    assert {r["user_id"] for r in R.topic_id_texts(classified).collect()} == {"12.0", "12", "12\n", None}
    assert sorted(r["user_id"] or 0 for r in R.topic_transactions(classified).collect()) == [0, 0, 0, 12, 12]


@pytest.mark.parametrize("text", ["42\n", "42 ", "\n42"])
def test_line_ends_are_not_part_of_ids_or_times(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        uint32_id(F.col("t")).alias("id"), parse_cancel_time(F.col("t")).alias("time")).first()
    assert row["id"] is None and row["time"] is None


def test_times_out_of_range_read_as_the_epoch(spark):
    df = spark.createDataFrame([(2**63 - 1,), (None,), (60,)], "s long")
    assert [r[0] for r in df.select(F.unix_seconds(epoch_seconds(F.col("s")))).collect()] == [0, 0, 60]


def test_a_filter_on_an_id_passes_over_other_kinds(spark, odd):
    rows = V.stream_cancellations(spark, odd)
    ids = [r[0] for r in rows.select("original_transaction_id").collect()]
    assert rows.filter("original_transaction_id != 0").count() == sum(1 for i in ids if i)
