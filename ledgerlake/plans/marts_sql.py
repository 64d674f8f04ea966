"""Reference SQL (DuckDB dialect) for the seven reports, used to test the Spark plans."""

from __future__ import annotations

from ledgerlake.plans.ledger_sql import with_ledger

HOURLY_DISTRIBUTION_SQL = with_ledger("""
SELECT date_trunc('hour', created_at) AS dt, transaction_type, currency,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM clean WHERE amount >= 0 OR transaction_type = 'transfer'
GROUP BY ALL
""")

PURCHASES_HOURLY_SQL = with_ledger("""
SELECT date_trunc('hour', created_at) AS dt, currency,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM clean WHERE transaction_type = 'purchase' AND status = 'completed' AND amount > 0
GROUP BY ALL
""")

REVENUE_DAILY_CTES = """
per_currency AS (
  SELECT CAST(created_at AS DATE) AS date, currency, count(*) AS n,
         sum(CASE WHEN transaction_type = 'refund' THEN -CAST(amount AS BIGINT) ELSE CAST(amount AS BIGINT) END) AS s
  FROM clean
  WHERE status = 'completed' AND transaction_type IN ('purchase', 'refund')
    AND NOT (transaction_type = 'purchase' AND amount < 0)
  GROUP BY ALL
), terms AS (
  SELECT p.date, p.currency, p.n,
         CAST(p.s AS DOUBLE) * CASE
           WHEN p.currency = 'RUB' THEN CASE WHEN c.rate_tgrk_rub IS NULL OR c.rate_tgrk_rub = 0 THEN NULL
                                             ELSE 1.0 / c.rate_tgrk_rub END
           WHEN p.currency = 'PUNK' THEN CASE WHEN c.rate_tgrk_punk IS NULL OR c.rate_tgrk_punk = 0 THEN NULL
                                              ELSE 1.0 / c.rate_tgrk_punk END
           ELSE 1.0 END AS term
  FROM per_currency p LEFT JOIN closing c USING (date)
)
"""

REVENUE_DAILY_SQL = with_ledger(", " + REVENUE_DAILY_CTES.strip() + """
SELECT date, CAST(sum(n) AS BIGINT) AS tx_count,
       round_even(list_reduce(list(term ORDER BY currency) FILTER (WHERE term IS NOT NULL), lambda a, b: a + b) * 100, 0)
         / 100 AS revenue_tgrk
FROM terms GROUP BY date
""").replace(")\n, per_currency", "),\nper_currency", 1)

PROMO_ANALYSIS_SQL = with_ledger("""
, uses AS (
  SELECT promo_code_id, count(*) AS n FROM clean
  WHERE status = 'completed' AND promo_code_id IS NOT NULL GROUP BY ALL
)
SELECT p.promo_code_id, p.code, p.max_uses, p.expiry_date,
       CAST(coalesce(u.n, 0) AS BIGINT) AS actual_uses,
       CASE WHEN p.max_uses = 0 THEN NULL
            ELSE round_even(CAST(coalesce(u.n, 0) AS DOUBLE) * 100.0 / p.max_uses * 10, 0) / 10 END AS usage_pct,
       CAST(coalesce(p.expiry_date < DATE '2026-05-27', false) AS INTEGER) AS is_expired,
       CAST(coalesce(u.n, 0) > p.max_uses AS INTEGER) AS is_over_limit
FROM promo_dim p LEFT JOIN uses u USING (promo_code_id)
""").replace(")\n, uses", "),\nuses", 1)

CANCELLATION_SUMMARY_SQL = with_ledger("""
SELECT CAST(k.cancelled_at AS DATE) AS date, k.reason,
       CAST(count(*) AS BIGINT) AS cancel_count,
       CAST(sum(k.refund_amount) AS BIGINT) AS total_refund,
       round_even(avg(CASE WHEN c.transaction_id IS NOT NULL AND c.created_at > TIMESTAMP '1970-01-01 00:00:00'
                           AND c.created_at <= k.cancelled_at
                      THEN date_diff('hour', date_trunc('hour', c.created_at), date_trunc('hour', k.cancelled_at))
                      END) * 10, 0) / 10 AS avg_hours_to_cancel
FROM cancels k LEFT JOIN clean c ON c.transaction_id = k.original_transaction_id
GROUP BY ALL
""")

TEST_VS_REAL_SQL = with_ledger("""
SELECT CAST(r.created_at AS DATE) AS date, u.is_test_user AS is_test, r.transaction_type, r.status,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(r.amount) AS BIGINT) AS total_amount
FROM raw_tx r JOIN users_dim u ON u.user_id = r.user_id
GROUP BY ALL
""")

COHORT_USERS_SQL = with_ledger("""
, firsts AS (SELECT user_id, CAST(min(created_at) AS DATE) AS first_date FROM clean GROUP BY user_id)
SELECT CAST(c.created_at AS DATE) AS date,
       CAST(count(*) FILTER (WHERE CAST(c.created_at AS DATE) = f.first_date) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE CAST(c.created_at AS DATE) <> f.first_date) AS BIGINT) AS returning_users
FROM clean c JOIN firsts f USING (user_id)
GROUP BY ALL
""").replace(")\n, firsts", "),\nfirsts", 1)
