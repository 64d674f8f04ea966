"""Operational, quality and business reports against independent SQL."""

from __future__ import annotations

import pytest

from ledgerlake import views as V
from ledgerlake.plans import reports_sql as RS

from compare import assert_same, duck

CASES = [
    ("closing_rates_daily", RS.CLOSING_RATES_DAILY_SQL),
    ("base_currency_amounts", RS.BASE_CURRENCY_AMOUNTS_SQL),
    ("currency_mix_daily", RS.CURRENCY_MIX_DAILY_SQL),
    ("rate_coverage_daily", RS.RATE_COVERAGE_DAILY_SQL),
    ("user_first_seen", RS.USER_FIRST_SEEN_SQL),
    ("first_day_flags", RS.FIRST_DAY_FLAGS_SQL),
    ("daily_active_users", RS.DAILY_ACTIVE_USERS_SQL),
    ("weekly_cohort_retention", RS.WEEKLY_COHORT_RETENTION_SQL),
    ("user_activity_summary", RS.USER_ACTIVITY_SUMMARY_SQL),
    ("top_users_daily", RS.TOP_USERS_DAILY_SQL),
    ("failure_rate_hourly", RS.FAILURE_RATE_HOURLY_SQL),
    ("cancellation_rate_daily", RS.CANCELLATION_RATE_DAILY_SQL),
    ("promo_usage_daily", RS.PROMO_USAGE_DAILY_SQL),
    ("expired_promo_uses", RS.EXPIRED_PROMO_USES_SQL),
    ("revenue_rolling_7d", RS.REVENUE_ROLLING_7D_SQL),
    ("hourly_volume_anomalies", RS.HOURLY_VOLUME_ANOMALIES_SQL),
    ("cancellation_latency", RS.CANCELLATION_LATENCY_SQL),
    ("unmatched_cancellations", RS.UNMATCHED_CANCELLATIONS_SQL),
    ("slot_inventory", RS.SLOT_INVENTORY_SQL),
    ("batch_load_counts", RS.BATCH_LOAD_COUNTS_SQL),
    ("ingest_rejects", RS.INGEST_REJECTS_SQL),
    ("cancel_time_parsing", RS.CANCEL_TIME_PARSING_SQL),
    ("id_text_typing", RS.ID_TEXT_TYPING_SQL),
    ("late_arrival_profile", RS.LATE_ARRIVAL_PROFILE_SQL),
    ("data_quality_report", RS.DATA_QUALITY_REPORT_SQL),
    ("duplicate_id_report", RS.DUPLICATE_ID_REPORT_SQL),
    ("batch_stream_reconciliation", RS.BATCH_STREAM_RECONCILIATION_SQL),
    ("user_directory_conflicts", RS.USER_DIRECTORY_CONFLICTS_SQL),
    ("test_account_mismatch", RS.TEST_ACCOUNT_MISMATCH_SQL),
    ("guest_and_unknown_daily", RS.GUEST_AND_UNKNOWN_DAILY_SQL),
    ("test_share_by_weekday", RS.TEST_SHARE_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(V, name)(spark, folder), duck(folder), sql)
