"""Reports on changes over time against independent SQL."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from ledgerlake import views as V
from ledgerlake.plans import history
from ledgerlake.plans import history_sql as HS

from compare import assert_same, duck

REPORTS = [
    "transaction_change_history",
    "report_days_changed",
    "revenue_restatements",
    "monthly_revenue_by_source",
    "stream_batch_lag_daily",
    "promo_limit_breaches",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(V, name)(spark, folder), duck(folder), getattr(HS, f"{name.upper()}_SQL"))


def test_states_of_one_id_are_numbered_across_hours(spark):
    # Made up: one id changes every 20 minutes, but keeps its contents at every fourth arrival and over an empty hour.
    minutes = [m for m in range(0, 3000, 20) if not 600 <= m < 720]
    amounts = [i - (i % 4 == 3) for i in range(len(minutes))]
    rows = spark.createDataFrame(list(zip(minutes, amounts)), "minute int, amount int").select(
        F.lit(0).cast("long").alias("transaction_id"), "amount",
        (F.lit("2026-05-01").cast("timestamp") + F.make_dt_interval(mins="minute")).alias("_loaded_at"),
        *[F.lit(None).cast("string").alias(c) for c in history.ARRIVAL_ORDER if c not in ("amount", "_loaded_at")])
    got = history.transaction_change_history(rows).orderBy("version_no").collect()
    assert [r["amount"] for r in got] == sorted(set(amounts))
    assert [r["version_no"] for r in got] == list(range(1, len(got) + 1))
    assert [r["valid_to"] for r in got] == [r["valid_from"] for r in got[1:]] + [None]
