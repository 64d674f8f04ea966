"""Approximate, sampled, graph and learned jobs against exact counterparts and their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlake import views as V
from ledgerlake.plans import learned as L

from compare import duck
from ledgerlake.plans.ledger_sql import with_ledger


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_active_users_approx_within_five_percent(spark, folder):
    est = {r["date"]: (r["est_users"], r["tx_count"]) for r in V.daily_active_users_approx(spark, folder).collect()}
    exact = {r["date"]: (r["active_users"], r["tx_count"]) for r in V.daily_active_users(spark, folder).collect()}
    clean = V.clean_transactions(spark, folder)
    exact[None] = (clean.select("user_id").distinct().count(), clean.count())
    assert set(est) == set(exact)
    for d, (e, n) in est.items():
        users, rows = exact[d]
        assert n == rows
        assert abs(e - users) <= 0.05 * users


def test_amount_quantiles_rank_error(spark, folder):
    clean = V.clean_transactions(spark, folder).filter(
        (F.col("status") == "completed") & (F.col("transaction_type") == "purchase") & (F.col("amount") > 0))
    groups = {}
    for r in clean.select(F.to_date("created_at").alias("d"), "currency", "amount").collect():
        groups.setdefault((r["d"], r["currency"]), []).append(r["amount"])
    out = V.amount_quantiles_approx(spark, folder).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r["date"], r["currency"])])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(spark, folder):
    raw = V.combined_raw_transactions(spark, folder).filter(F.col("user_id").isNotNull())
    n = raw.count()
    exact = {r["user_id"]: r["count"] for r in raw.groupBy("user_id").count().collect()}
    got = {r["user_id"]: r["est_rows"] for r in V.heavy_hitter_users(spark, folder).collect()}
    for u, c in exact.items():
        if c >= 0.01 * n:
            assert u in got
    for u, e in got.items():
        assert exact[u] >= 0.009 * n
        assert abs(e - exact[u]) <= 0.001 * n


def test_promo_reach_bounds(spark, folder):
    clean = V.clean_transactions(spark, folder).filter(
        (F.col("status") == "completed") & F.col("promo_code_id").isNotNull())
    exact = {r["promo_code_id"]: (r["uses"], r["users"]) for r in clean.groupBy("promo_code_id").agg(
        F.count(F.lit(1)).alias("uses"), F.countDistinct("user_id").alias("users")).collect()}
    for r in V.promo_reach_approx(spark, folder).collect():
        uses, users = exact[r["promo_code_id"]]
        assert r["uses"] == uses
        assert abs(r["est_users"] - users) <= (2 if users < 40 else 0.05 * users)


def test_audit_sample_sizes_and_membership(spark, folder):
    sample = V.audit_sample_daily(spark, folder)
    clean = V.clean_transactions(spark, folder)
    per_day = {r["d"]: r["n"] for r in clean.groupBy(F.to_date("created_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got = {r["date"]: r["n"] for r in sample.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {d: min(50, n) for d, n in per_day.items()}
    assert sample.select("transaction_id").distinct().count() == sample.count()
    assert sample.join(clean, "transaction_id", "left_anti").count() == 0


def _components_by_union_find(pairs, users):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in users:
        find(("u", u))
    for u, x in pairs:
        a, b = find(("u", u)), find(("x", x))
        if a != b:
            parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        ids = [m[1] for m in members if m[0] == "u"]
        nx = sum(1 for m in members if m[0] == "x")
        for u in ids:
            out[u] = (min(ids), len(ids), nx)
    return out


def test_identity_links_match_union_find(spark, folder):
    con = duck(folder)
    pairs = con.sql(with_ledger("""
        SELECT DISTINCT user_id, lower(trim(user_uuid)) FROM (
          SELECT user_id, user_uuid FROM user_directory
          UNION ALL SELECT user_id, user_uuid FROM raw_tx)
        WHERE user_id IS NOT NULL AND user_uuid IS NOT NULL AND lower(trim(user_uuid)) <> ''
    """)).fetchall()
    users = [r[0] for r in con.sql(with_ledger("""
        SELECT DISTINCT user_id FROM (SELECT user_id FROM user_directory UNION ALL SELECT user_id FROM raw_tx)
        WHERE user_id IS NOT NULL""")).fetchall()]
    want = _components_by_union_find(pairs, users)
    got = {r["user_id"]: (r["component_id"], r["users"], r["uuids"]) for r in V.identity_links(spark, folder).collect()}
    assert got == want


def test_learned_jobs_score_every_row(spark, sf001):
    fraud = V.fraud_risk_scores(spark, sf001)
    assert fraud.count() == V.clean_transactions(spark, sf001).count()
    assert fraud.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    later = fraud.filter("held_out").selectExpr("double(was_fraud) AS label", "fraud_score")
    assert BinaryClassificationEvaluator(rawPredictionCol="fraud_score").evaluate(later) > 0.6
    detector = V.test_user_detector(spark, sf001)
    assert V.users_load(spark, sf001).join(detector, "user_id", "left_anti").count() == 0
    assert detector.filter(F.col("in_directory") == 0).count() > 0
    scored = detector.filter(F.col("labelled_test").isNotNull())
    agree = scored.filter(F.col("labelled_test") == F.col("predicted_test")).count() / scored.count()
    assert agree > 0.8
    segments = V.user_segments(spark, sf001)
    assert segments.select("segment").distinct().count() <= 5
    forecast = V.daily_volume_forecast(spark, sf001).collect()
    assert len(forecast) == 7 and all(r["forecast_tx_count"] >= 0 for r in forecast)


def _counted(spark, df, column):
    """``df``, and an accumulator of how often its rows are computed."""
    seen = spark.sparkContext.accumulator(0)

    def passed(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(passed, df.schema[column].dataType)(column)), seen


def test_forecast_computes_its_history_once(spark):
    days = spark.range(40).selectExpr("date_add(DATE'2026-04-01', int(id)) AS date", "100 + id % 7 AS tx_count", "10.0D * id AS revenue_tgrk")
    history, seen = _counted(spark, days, "tx_count")
    assert len(L.daily_volume_forecast(history).collect()) == 7
    assert seen.value == 40


def _traffic(spark):
    return spark.range(600).selectExpr(
        "id % 60 AS user_id", "timestamp_seconds(1777248000 + id * 3600) AS created_at", "IF(id % 5 = 0, 'failed', 'completed') AS status",
        "IF(id % 7 = 0, 'refund', 'purchase') AS transaction_type", "IF(id % 3 = 0, 'TGRK', 'RUB') AS currency", "int(id % 90 + 1) AS amount")


def test_segments_compute_profiles_once(spark):
    traffic, seen = _counted(spark, _traffic(spark), "amount")
    assert L.user_segments(traffic).count() == 60
    assert seen.value == 600


def test_detector_computes_profiles_once(spark):
    traffic, seen = _counted(spark, _traffic(spark), "amount")
    users = spark.range(50).selectExpr("id AS user_id", "int(id % 4 = 0) AS is_test_user")
    assert L.test_user_detector(traffic, users).count() == 60
    assert seen.value == 600
