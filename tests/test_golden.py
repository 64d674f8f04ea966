"""A small hand-built case through the whole chain, with every report's rows worked out by hand.

All rows are made up for the test.  Transactions land one per slot on
2026-06-01 in the order of their sequence number, so later sequence numbers
arrive later; the cases cover hour boundaries, missing, carried and zero
rates, negative refunds, a later invalid version, a later correction for an
earlier event, test, guest and unknown users, an unknown currency and an
unused promo code.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.plans import marts as M
from ledgerlake.plans.ledger import Ledger
from ledgerlake.sources.feeds import Feeds, delivered_schema

from compare import rows_of_spark

D = dt.date
T = dt.datetime


def _epoch(ts: T) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


# seq, id, user, amount, currency, type, promo, status, created_at
TRANSACTIONS = [
    (1, 1, "1", 100, "TGRK", "purchase", "10", "completed", T(2026, 4, 30, 10, 59)),
    (2, 2, "1", 200, "RUB", "purchase", "", "completed", T(2026, 4, 30, 11, 10)),
    (3, 3, "2", 400, "PUNK", "purchase", "10", "completed", T(2026, 5, 1, 9, 0)),
    (4, 4, "1", 1000, "RUB", "refund", "", "completed", T(2026, 5, 1, 9, 30)),
    (5, 5, "2", -30, "TGRK", "refund", "", "completed", T(2026, 5, 1, 9, 40)),
    (6, 6, "1", -40, "TGRK", "transfer", "", "completed", T(2026, 5, 2, 12, 30)),
    (7, 7, "1", 70, "TGRK", "purchase", "", "completed", T(2026, 4, 30, 12, 0)),
    (8, 7, "2", -70, "TGRK", "purchase", "", "completed", T(2026, 5, 2, 12, 10)),
    (9, 8, "2", 500, "RUB", "purchase", "", "completed", T(2026, 5, 2, 12, 20)),
    (10, 8, "2", 0, "RUB", "purchase", "", "completed", T(2026, 5, 2, 12, 25)),
    (11, 9, "3", 90, "TGRK", "purchase", "", "completed", T(2026, 5, 2, 13, 0)),
    (12, 10, "", 10, "TGRK", "purchase", "", "completed", T(2026, 5, 2, 13, 10)),
    (13, 11, "99", 10, "TGRK", "purchase", "", "completed", T(2026, 5, 2, 13, 20)),
    (14, 12, "1", 60, "TGRK", "purchase", "20", "failed", T(2026, 5, 2, 14, 0)),
    (15, 13, "1", 80, "PUNK", "purchase", "", "completed", T(2026, 5, 3, 10, 0)),
    (16, 14, "2", 7, "XXX", "purchase", "", "completed", T(2026, 5, 2, 15, 0)),
    (17, 1, "1", 100, "TGRK", "purchase", "10", "completed", T(2026, 4, 30, 10, 59)),
    (18, 6, "1", -50, "TGRK", "transfer", "", "completed", T(2026, 5, 2, 12, 0)),
]


@pytest.fixture(scope="module")
def ledger(spark):
    slot_rows = []
    for seq, tid, user, amount, cur, typ, promo, status, created in TRANSACTIONS:
        minutes = 10 * seq
        slot_rows.append((tid, user, f"uuid-{user}" if user else "", amount, cur, typ, promo, status,
                          _epoch(created), "2026-06-01", f"{minutes // 60:02d}-{minutes % 60:02d}"))
    users = [(1, "uuid-1", "0"), (2, "uuid-2", "0"), (3, "uuid-3", "1")]
    promos = [(10, "A", 1, "2026-04-30"), (20, "B", 8, "2026-05-02"), (30, "C", 0, "2026-06-01")]
    rates = [(1, _epoch(T(2026, 5, 1, 8)), 2.0, 50.0, "2026-05-01"),
             (2, _epoch(T(2026, 5, 1, 20)), 4.0, 100.0, "2026-05-01"),
             (3, _epoch(T(2026, 5, 3, 9)), 0.0, 80.0, "2026-05-03")]
    cancels = [(1, 1, "fraud", "2026-04-30 11:01:00", 100, "2026-04-30"),
               (2, 3, "user", "2026-05-01 12:30:00", 400, "2026-05-01"),
               (3, 4, "user", "2026-05-01 09:00:00", 10, "2026-05-01"),
               (4, 9, "user", "2026-05-02 14:00:00", 90, "2026-05-02")]

    def df(rows, name):
        return spark.createDataFrame(rows, delivered_schema(name))

    feeds = Feeds(
        slot_transactions=df(slot_rows, "slot_transactions"),
        topic_messages=df([], "topic_messages"),
        daily_cancellations=df(cancels, "daily_cancellations"),
        daily_rates=df(rates, "daily_rates"),
        promo_catalog=df(promos, "promo_catalog"),
        user_directory=df(users, "user_directory"),
        test_accounts=df([("uuid-3",)], "test_accounts"),
    )
    return Ledger(feeds)


def _h(m, d, h):
    return T(2026, m, d, h)


def test_clean_keeps_the_expected_versions(ledger):
    got = {(r["transaction_id"], r["amount"]) for r in ledger.clean.collect()}
    assert got == {(1, 100), (2, 200), (3, 400), (4, 1000), (5, -30), (6, -50), (7, -70), (8, 500),
                   (12, 60), (13, 80), (14, 7)}


def test_hourly_distribution(ledger):
    assert rows_of_spark(M.hourly_distribution(ledger.clean)) == sorted_rows([
        (_h(4, 30, 10), "purchase", "TGRK", 1, 100), (_h(4, 30, 11), "purchase", "RUB", 1, 200),
        (_h(5, 1, 9), "purchase", "PUNK", 1, 400), (_h(5, 1, 9), "refund", "RUB", 1, 1000),
        (_h(5, 2, 12), "purchase", "RUB", 1, 500), (_h(5, 2, 12), "transfer", "TGRK", 1, -50),
        (_h(5, 2, 14), "purchase", "TGRK", 1, 60), (_h(5, 2, 15), "purchase", "XXX", 1, 7),
        (_h(5, 3, 10), "purchase", "PUNK", 1, 80)])


def test_purchases_hourly(ledger):
    assert rows_of_spark(M.purchases_hourly(ledger.clean)) == sorted_rows([
        (_h(4, 30, 10), "TGRK", 1, 100), (_h(4, 30, 11), "RUB", 1, 200), (_h(5, 1, 9), "PUNK", 1, 400),
        (_h(5, 2, 12), "RUB", 1, 500), (_h(5, 2, 15), "XXX", 1, 7), (_h(5, 3, 10), "PUNK", 1, 80)])


def test_revenue_daily(ledger):
    assert rows_of_spark(M.revenue_daily(ledger.clean, ledger.rates)) == sorted_rows([
        (D(2026, 4, 30), 2, 100.0), (D(2026, 5, 1), 3, 120.0), (D(2026, 5, 2), 2, 12.0), (D(2026, 5, 3), 1, None)])


def test_promo_analysis(ledger):
    assert rows_of_spark(M.promo_analysis(ledger.clean, ledger.promo_codes, "2026-05-02")) == sorted_rows([
        (10, "A", 1, D(2026, 4, 30), 2, 200.0, 1, 1), (20, "B", 8, D(2026, 5, 2), 0, 0.0, 0, 0),
        (30, "C", 0, D(2026, 6, 1), 0, None, 0, 0)])


def test_cancellation_summary(ledger):
    assert rows_of_spark(M.cancellation_summary(ledger.cancellations, ledger.clean)) == sorted_rows([
        (D(2026, 4, 30), "fraud", 1, 100, 1.0), (D(2026, 5, 1), "user", 2, 410, 3.0),
        (D(2026, 5, 2), "user", 1, 90, None)])


def test_test_vs_real(ledger):
    assert rows_of_spark(M.test_vs_real(ledger.raw_transactions, ledger.users)) == sorted_rows([
        (D(2026, 4, 30), 0, "purchase", "completed", 4, 470), (D(2026, 5, 1), 0, "purchase", "completed", 1, 400),
        (D(2026, 5, 1), 0, "refund", "completed", 2, 970), (D(2026, 5, 2), 0, "purchase", "completed", 4, 437),
        (D(2026, 5, 2), 0, "purchase", "failed", 1, 60), (D(2026, 5, 2), 0, "transfer", "completed", 2, -90),
        (D(2026, 5, 2), 1, "purchase", "completed", 1, 90), (D(2026, 5, 3), 0, "purchase", "completed", 1, 80)])


def test_cohort_users(ledger):
    rows = rows_of_spark(M.cohort_users(ledger.clean))
    assert rows == sorted_rows([(D(2026, 4, 30), 2, 0), (D(2026, 5, 1), 2, 1), (D(2026, 5, 2), 0, 5),
                                (D(2026, 5, 3), 0, 1)])
    assert sum(r[1] + r[2] for r in rows) == ledger.clean.count()


def sorted_rows(rows):
    from compare import _key, _norm

    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def test_reports_come_ordered(ledger):
    rows = M.cancellation_summary(ledger.cancellations, ledger.clean).collect()
    assert [(r["date"], -r["cancel_count"]) for r in rows] == sorted((r["date"], -r["cancel_count"]) for r in rows)
    promo = [r["actual_uses"] for r in M.promo_analysis(ledger.clean, ledger.promo_codes, "2026-05-02").collect()]
    assert promo == sorted(promo, reverse=True)


def test_views_answer_sql(spark, sf0001):
    from ledgerlake import views as V

    names = V.register_views(spark, sf0001)
    assert "transactions_clean" in names
    n = spark.sql("SELECT count(*) AS n FROM transactions_clean").collect()[0]["n"]
    assert n == V.clean_transactions(spark, sf0001).count()
    got = spark.sql("SELECT sum(new_users + returning_users) AS s FROM cohort_users").collect()[0]["s"]
    assert got == n


def test_clean_refuses_empty_users(spark, ledger):
    from ledgerlake.plans.clean import EmptyUsersError, require_users

    with pytest.raises(EmptyUsersError):
        require_users(ledger.users.limit(0))


def test_promo_analysis_counting_unused_codes_as_one_use(ledger):
    rows = {r["promo_code_id"]: r for r in M.promo_analysis(
        ledger.clean, ledger.promo_codes, "2026-05-02", unused_count=1).collect()}
    assert (rows[20]["actual_uses"], rows[20]["usage_pct"], rows[20]["is_over_limit"]) == (1, 12.5, 0)
    assert (rows[30]["actual_uses"], rows[30]["usage_pct"], rows[30]["is_over_limit"]) == (1, None, 1)


def test_cohort_users_by_distinct_users(ledger):
    assert rows_of_spark(M.cohort_users(ledger.clean, unit="users")) == sorted_rows([
        (D(2026, 4, 30), 1, 0), (D(2026, 5, 1), 1, 1), (D(2026, 5, 2), 0, 2), (D(2026, 5, 3), 0, 1)])
