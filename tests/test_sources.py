"""Extracts written as delivered files load to the same rows as the extracts themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake import session as ll_session
from ledgerlake.plans import delivery as DL
from ledgerlake.plans import warehouse as W
from ledgerlake.sources import feeds as FD
from ledgerlake.sources import lines as LN

from compare import rows_of_spark


def _as_files(rows, path, *keys):
    """The lines of delivered files: one JSON object per row, without its folder keys and null fields."""
    fields = [c for c in rows.columns if c not in keys]
    return rows.select(path.alias("path"), F.monotonically_increasing_id().alias("line_no"), F.to_json(F.struct(*fields)).alias("line"))


def test_delivered_files_load_like_extracts(spark, sf0001):
    feeds = FD.read_tables(spark, sf0001)
    slots, rates = feeds.slot_transactions, feeds.daily_rates
    users = feeds.user_directory.withColumn("is_test_user", F.coalesce(F.lower("is_test_user").isin("1", "true"), F.lit(False)).cast("int"))
    lines = (
        _as_files(slots, F.format_string("day=%s/slot=%s/transactions.jsonl", "slot_day", "slot"), "slot_day", "slot")
        .union(_as_files(rates, F.format_string("exchange_rates/day=%s/rates.jsonl", "file_day"), "file_day"))
        .union(_as_files(users, F.lit("reference/users.jsonl"))))
    files, extracts = (W.Warehouse(spark, ll_session.fresh_location(spark, name)) for name in ("files", "extracts"))
    DL.load_lines(files, lines)
    W.users_load(extracts, feeds.user_directory)
    W.slot_ingest(extracts, slots)
    W.rates_ingest(extracts, rates)
    for table in ("users", "raw_transactions", "raw_rates", "clean"):
        assert rows_of_spark(getattr(files, table)()) == rows_of_spark(getattr(extracts, table)())
    assert DL.line_log(files).filter("table_name = 'rejects'").count() == 0


def test_only_folders_of_the_range_are_read(spark):
    paths = ["day=2026-05-01/slot=10-00/transactions.jsonl", "day=2026-05-03/slot=10-00/transactions.jsonl",
             "cancellations/day=2026-05-02/cancellations.jsonl", "reference/users.jsonl"]
    lines = spark.createDataFrame([(p, 1, "{}") for p in paths], LN.LINES)
    kept = LN.lines_of_days(lines, LN.days_between("2026-05-01", "2026-05-02"))
    assert sorted(r["path"] for r in kept.collect()) == sorted(p for p in paths if "05-03" not in p)
