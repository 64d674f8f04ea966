"""Reports stored by day: what a late transaction rewrites, and that nothing else is touched."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake import session as ll_session
from ledgerlake import views as V
from ledgerlake.plans import report_days as RD
from ledgerlake.plans import warehouse as W

from compare import rows_of_spark

RAW = "transaction_id long, user_id long, user_uuid string, amount int, currency string, transaction_type string, promo_code_id long, status string, created_at timestamp, _batch_id string, _source string, _loaded_at timestamp"
DAY = {n: dt.date(2026, 5, n) for n in range(1, 10)}


def _row(transaction_id, user, day, arrived, amount=10):
    return (transaction_id, user, "u", amount, "TGRK", "purchase", None, "completed",
            dt.datetime(2026, 5, day, 12), "b", "files", dt.datetime(2026, 6, 1, arrived))


def _load(wh, *rows):
    typed = wh.spark.createDataFrame(list(rows), RAW)
    W.append_transactions(wh, typed.select(*W.S.TRANSACTION_COLUMNS), W.new_load_id("files"))
    W.validate_new_loads(wh)


def _changed(log):
    found = {}
    for r in log.filter("changed = 1").collect():
        found.setdefault(r["report"], set()).add(r["day"].day)
    return found


@pytest.fixture
def wh(spark):
    """Made up: user 1 pays on the 2nd, 3rd and 5th, user 2 on the 4th; the payment of the 2nd is cancelled on the 8th."""
    wh = W.Warehouse(spark, ll_session.fresh_location(spark, "days"))
    W.users_load(wh, spark.createDataFrame([(1, "u", "0"), (2, "v", "0")], "user_id long, user_uuid string, is_test_user string"))
    cancelled = spark.createDataFrame([(1, dt.datetime(2026, 5, 8, 12), 10)], "original_transaction_id long, cancelled_at timestamp, refund_amount int")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in W.S.CANCELLATIONS_RAW.fields if f.name not in cancelled.columns]
    W.append_cancellations(wh, cancelled.select("*", *missing), "files-1")
    _load(wh, _row(1, 1, 2, 0), _row(2, 1, 3, 0), _row(3, 1, 5, 0), _row(4, 2, 4, 0))
    RD.refresh_days(wh)
    return wh


def _assert_current(wh):
    for name in RD.REPORTS:
        assert rows_of_spark(RD.stored_report(wh, name)) == rows_of_spark(RD.report_of(wh, name)), name


def _files(wh):
    root = wh.path(RD.STORED).removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


def test_a_late_row_rewrites_its_day_only(wh):
    before = _files(wh)
    _load(wh, _row(5, 1, 3, 1))
    by_day = {3}
    assert _changed(RD.refresh_days(wh)) == {name: by_day for name in RD.REPORTS if name != "cancellation_summary"}
    assert all("day=2026-05-03" in f for f in before ^ _files(wh))
    _assert_current(wh)
    after = _files(wh)
    assert _changed(RD.refresh_days(wh)) == {} and _files(wh) == after


def test_a_moved_transaction_touches_every_day_that_read_it(wh):
    # The first payment of user 1 moves from the 2nd to the 9th, so the 3rd becomes the first day.
    _load(wh, _row(1, 1, 9, 1))
    changed = _changed(RD.refresh_days(wh))
    assert changed["revenue_daily"] == {2, 9} and changed["cohort_users"] == {2, 3, 9}
    assert changed["cancellation_summary"] == {8} and changed["test_vs_real"] == {9}
    assert RD.stored_report(wh, "revenue_daily").filter(F.col("day") == DAY[2]).count() == 0
    _assert_current(wh)


def test_a_repeated_row_changes_nothing(wh):
    before = _files(wh)
    _load(wh, _row(4, 2, 4, 1))  # test_vs_real counts raw rows, the others clean transactions
    assert _changed(RD.refresh_days(wh)) == {"test_vs_real": {4}}
    assert all("test_vs_real" in f for f in before ^ _files(wh))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_days_compare_with_whole_reports(spark, request, which):
    """The log equals a comparison of whole reports from the rows before and from all rows."""
    folder, until = request.getfixturevalue(which), "2026-05-26 00:00:00"
    got = {tuple(r) for r in V.changed_days_refresh(spark, folder, until).collect()}
    lg = V.ledger(spark, folder)
    held = [lg.raw_transactions.filter(F.col("_loaded_at") <= F.lit(until).cast("timestamp")), lg.raw_transactions]
    clean = [RD.C.clean_transactions(raw, lg.users) for raw in held]
    whole = {
        "hourly_distribution": [RD.M.hourly_distribution(c) for c in clean],
        "purchases_hourly": [RD.M.purchases_hourly(c) for c in clean],
        "revenue_daily": [RD.M.revenue_daily(c, lg.rates) for c in clean],
        "cancellation_summary": [RD.M.cancellation_summary(lg.cancellations, c) for c in clean],
        "test_vs_real": [RD.M.test_vs_real(raw, lg.users) for raw in held],
        "cohort_users": [RD.M.cohort_users(c) for c in clean],
    }
    want = set()
    for name, sides in whole.items():
        days = [{}, {}]
        for by_day, report in zip(days, sides):
            for row in report.collect():
                day = row["date"] if "date" in report.columns else row["dt"].date()
                by_day.setdefault(day, []).append(repr(tuple(row)))
        for day in days[0].keys() | days[1].keys():
            a, b = (sorted(d.get(day, [])) for d in days)
            want.add((name, day, len(a), len(b), int(a != b)))
    assert got == want


def test_loads_read_the_stored_messages(spark, sf0001, monkeypatch):
    """The topic is parsed once, not again for each table that is loaded from it."""
    read, tables = {}, {"append_cancellations": W.append_cancellations, "append_rates": W.append_rates, "append_transactions": W.append_transactions}
    for name, append in tables.items():
        monkeypatch.setattr(W, name, lambda wh, rows, load_id, name=name, append=append: (
            read.setdefault(name, []).extend(rows.inputFiles()), append(wh, rows, load_id)))
    monkeypatch.setattr(RD, "refresh_days", lambda wh: None)
    V.changed_days_refresh(spark, sf0001)
    for name in tables:
        assert any("/messages-" in path for path in read[name]), name
        assert not any("topic_messages" in path for path in read[name]), name
