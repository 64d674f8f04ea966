"""Live reports and stream loads: final results against independent SQL."""

from __future__ import annotations

import pytest

from ledgerlake import views as V
from ledgerlake.plans import reports_sql as RS
from ledgerlake.streaming import live_sql as LQ

from compare import assert_same, duck

CASES = [
    ("stream_hourly_counts", LQ.STREAM_HOURLY_COUNTS_SQL),
    ("recent_activity_counter", LQ.RECENT_ACTIVITY_COUNTER_SQL),
    ("stream_user_running_totals", LQ.STREAM_USER_RUNNING_TOTALS_SQL),
    ("stream_replay_filter", LQ.STREAM_REPLAY_FILTER_SQL),
    ("stream_health_hourly", LQ.STREAM_HEALTH_HOURLY_SQL),
    ("stream_latest_versions", LQ.STREAM_LATEST_VERSIONS_SQL),
    ("stream_ingest", RS.STREAM_INGEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(V, name)(spark, folder), duck(folder), sql)


def test_publish_lag_counts_exact_and_quantiles_within_rank_error(spark, sf001):
    import math

    from pyspark.sql import functions as F

    tx = V.stream_transactions(spark, sf001).filter(F.col("created_at") > F.lit("1970-01-01").cast("timestamp"))
    lags = {}
    for r in tx.select(F.date_trunc("hour", "created_at").alias("dt"),
                       ((F.unix_micros("_loaded_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("lag")).collect():
        lags.setdefault(r["dt"], []).append(r["lag"])
    got = V.stream_publish_lag(spark, sf001).collect()
    assert {r["dt"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["dt"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, (v, values[:5])
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
