"""Delivered JSON-lines files: every line is loaded or quarantined, whatever the run."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake import session as ll_session
from ledgerlake import views as V
from ledgerlake.functions.times import parse_cancel_time
from ledgerlake.plans import delivery as DL
from ledgerlake.plans import warehouse as W
from ledgerlake.sources import lines as LN

DAYS = ["2026-05-27", "2026-05-28", "2026-05-29"]
WHOLE = {"transaction_id", "cancellation_id", "original_transaction_id", "update_id", "amount", "refund_amount", "timestamp",
         "created_at", "max_uses", "is_test_user", "user_id", "promo_code_id"}
FIELDS = {
    "transactions": "transaction_id user_id user_uuid amount currency transaction_type promo_code_id status created_at",
    "cancellations": "cancellation_id original_transaction_id reason cancelled_at refund_amount",
    "rates": "update_id timestamp rate_tgrk_punk rate_tgrk_rub",
    "users": "user_id user_uuid is_test_user",
    "test_users": "test_user_uuid",
    "promo_codes": "promo_code_id code max_uses expiry_date",
}
RECORD = {"transactions": "transaction_id", "cancellations": "cancellation_id", "rates": "update_id", "users": "user_id",
          "promo_codes": "promo_code_id"}


def _not_standard(text):
    raise ValueError(text)


def _fits(feed, name, value):
    if value is None:
        return True
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if name.startswith("rate_"):
        return number
    if feed == "transactions" and name in ("user_id", "promo_code_id"):
        return number or isinstance(value, str)
    if name not in WHOLE:
        return isinstance(value, str)
    limit = 2**31 if "amount" in name else 2**63
    return isinstance(value, int) and number and -limit <= value < limit


def plain_load(lines, cancel_times):
    """What should become of each line, found with Python's own JSON reader."""
    found = set()
    for path, line_no, line in set(lines):
        wanted = path.startswith("reference/") or any(f"day={day}/" in path for day in DAYS)
        if not wanted or line is None or not line.strip():
            continue
        feed = path.split("/")[-1].removesuffix(".jsonl")
        slot = re.search(r"day=([^/]+)/slot=([^/]+)/", path)
        day = re.search(r"day=([^/]+)/", path)
        key = "_".join(slot.groups()) if slot else day[1] if day else None
        table, record, time = feed, None, None
        try:
            row = json.loads(line, parse_constant=_not_standard)
            good = isinstance(row, dict) and all(_fits(feed, n, row.get(n)) for n in FIELDS[feed].split())
        except ValueError:
            good = False
        if good and feed == "cancellations":
            time = cancel_times.get(row.get("cancelled_at"))
            good = time is not None
        if good:
            record = row.get(RECORD.get(feed))
            if feed == "transactions":
                record = record or 0
            if feed in ("transactions", "rates"):
                seconds = row.get("created_at" if feed == "transactions" else "timestamp")
                time = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds or 0)
        found.add((path, line_no, table if good else "rejects", key, record, time))
    return found


def _extract(folder):
    return duckdb.sql(f"SELECT path, line_no, line FROM '{os.path.join(folder, 'file_lines.parquet')}'").fetchall()


def _cancel_times(spark, lines):
    """Readable times by their text; the formats have tests of their own."""
    texts = {m[1] for _, _, line in lines if line for m in re.finditer(r'"cancelled_at": ?"([^"]*)"', line)}
    rows = spark.createDataFrame([(t,) for t in texts] or [("",)], "t string").select("t", parse_cancel_time(F.col("t"))).collect()
    return {text: time for text, time in rows if time is not None}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_line_is_loaded_or_rejected(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = _extract(folder)
    got = V.delivered_files_load(spark, folder).collect()
    assert {tuple(r) for r in got} == plain_load(lines, _cancel_times(spark, lines))
    assert len(got) == len({(r["path"], r["line_no"]) for r in got})


# Made up: good lines, and lines broken in every way that deliveries showed or that a reader may let pass.
SLOT = ['{"transaction_id": 1, "user_id": "5", "user_uuid": "u", "amount": 5, "currency": "RUB", "transaction_type": "purchase", "status": "completed", "created_at": 1779840000}',
        '{"transaction_id": 2, "user_id": 5}', "", "{}", '{"transaction_id": 7} stray', '{"transaction_id": 8}{"transaction_id": 9}',
        '{"transaction_id": 10, "amount": 3000000000}', '{"transaction_id": 11, "amo', "{'transaction_id': 12}",
        '{"transaction_id": "x1"}', "stray", "null", "[]", "[{}]", '{"transaction_id": 1.5}', '{"status": NaN}', "  ", '{"new": {"a": [1]}, "transaction_id": 13}']
FILES = {
    "day=2026-05-27/slot=10-00/transactions.jsonl": SLOT,
    "day=2026-05-28/slot=10-10/transactions.jsonl": SLOT[:1],
    "day=2026-06-01/slot=10-10/transactions.jsonl": SLOT,
    "cancellations/day=2026-05-28/cancellations.jsonl": ['{"cancellation_id": 3, "cancelled_at": "2026-05-28 10:00:00"}', '{"cancellation_id": 4}',
                                                         '{"cancellation_id": 4, "cancelled_at": "soon"}'],
    "exchange_rates/day=2026-05-28/rates.jsonl": ['{"update_id": 1, "timestamp": 1779926400, "rate_tgrk_punk": 2, "rate_tgrk_rub": 0.5}'],
    "reference/users.jsonl": ['{"user_id": 5, "user_uuid": "u", "is_test_user": 0}', '{"user_id": "5"}'],
}


@pytest.fixture
def root(tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    return str(tmp_path)


def _tables(wh):
    return [sorted(map(str, df.collect())) for df in (
        DL.line_log(wh).drop(W.LOAD_ID), wh.raw_transactions(), wh.raw_cancellations(), wh.raw_rates(), wh.users(), wh.clean())]


def test_files_load_once_and_lose_no_line(spark, root):
    wh = W.Warehouse(spark, ll_session.fresh_location(spark, "delivery"))
    DL.load_lines(wh, LN.read_lines(spark, root, DAYS[:1]))
    DL.load_lines(wh, LN.read_lines(spark, root, DAYS))
    lines = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, 1)]
    log = DL.line_log(wh)
    got = log.select("path", "line_no", "table_name", "batch_key", "record_id", "event_time").collect()
    assert {tuple(r) for r in got} == plain_load(lines, _cancel_times(spark, lines)) and len(got) == 23
    rejects = log.filter("table_name = 'rejects'").select("path", "line_no", "raw_text").collect()
    assert len(rejects) == 15 and {tuple(r) for r in rejects} <= set(lines)
    assert sorted(r["transaction_id"] for r in wh.raw_transactions().collect()) == [0, 1, 1, 2, 13]
    assert [r["transaction_id"] for r in wh.clean().collect()] == [1]
    before = _tables(wh)
    DL.load_lines(wh, LN.read_lines(spark, root, DAYS))
    assert _tables(wh) == before


def test_a_load_that_stopped_is_completed(spark, root, monkeypatch):
    wh, whole = (W.Warehouse(spark, ll_session.fresh_location(spark, name)) for name in ("stopped", "whole"))

    def stop(*_):
        raise OSError("made up: the load stops here")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(W, "rates_ingest", stop)
        DL.load_lines(wh, LN.read_lines(spark, root, DAYS))
    for each in (wh, whole):
        DL.load_lines(each, LN.read_lines(spark, root, DAYS))
    assert _tables(wh) == _tables(whole)


def test_missing_files_are_no_lines(spark, tmp_path):
    lines = LN.read_lines(spark, str(tmp_path), DAYS)
    assert lines.count() == 0
    wh = W.Warehouse(spark, ll_session.fresh_location(spark, "nothing"))
    DL.load_lines(wh, lines)
    assert DL.line_log(wh).count() == wh.raw_transactions().count() == 0


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    path = tmp_path / "day=2026-05-27" / "slot=10-00" / "transactions.jsonl"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join(f"line {i}" for i in range(1, 2001)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1000")
    try:
        got = LN.read_lines(spark, str(tmp_path), DAYS).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(r["line_no"] for r in got) == list(range(1, 2001)) and all(r["line"] == f"line {r['line_no']}" for r in got)
