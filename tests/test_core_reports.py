"""The clean table, raw loads and the seven reports against independent SQL."""

from __future__ import annotations

import pytest

from ledgerlake import views as V
from ledgerlake.plans import ledger_sql as LS
from ledgerlake.plans import marts_sql as MS

from compare import assert_same, duck

CASES = [
    ("stream_transactions", LS.STREAM_TRANSACTIONS_SQL),
    ("stream_cancellations", LS.STREAM_CANCELLATIONS_SQL),
    ("stream_rates", LS.STREAM_RATES_SQL),
    ("combined_raw_transactions", LS.COMBINED_RAW_TRANSACTIONS_SQL),
    ("clean_transactions", LS.CLEAN_TRANSACTIONS_SQL),
    ("hourly_distribution", MS.HOURLY_DISTRIBUTION_SQL),
    ("purchases_hourly", MS.PURCHASES_HOURLY_SQL),
    ("revenue_daily", MS.REVENUE_DAILY_SQL),
    ("promo_analysis", MS.PROMO_ANALYSIS_SQL),
    ("cancellation_summary", MS.CANCELLATION_SUMMARY_SQL),
    ("test_vs_real", MS.TEST_VS_REAL_SQL),
    ("cohort_users", MS.COHORT_USERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(V, name)(spark, folder), duck(folder), sql)
