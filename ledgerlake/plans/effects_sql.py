"""Reference SQL (DuckDB dialect) for refunds against payments and for the effect of promo codes."""

from __future__ import annotations

from ledgerlake.plans.ledger_sql import LEDGER_CTES

REFUND_RECONCILIATION_SQL = f"""
WITH {LEDGER_CTES.strip()},
refunds AS (
  SELECT original_transaction_id AS transaction_id, count(*) AS cancellations, CAST(coalesce(sum(refund_amount), 0) AS BIGINT) AS refunded
  FROM (SELECT DISTINCT original_transaction_id, reason, cancelled_at, refund_amount FROM cancels)
  WHERE original_transaction_id <> 0 GROUP BY ALL),
sides AS (
  SELECT transaction_id, user_id, currency, status, CASE WHEN status = 'completed' THEN abs(amount::BIGINT) ELSE 0 END AS paid,
         cancellations, refunded
  FROM clean JOIN refunds USING (transaction_id))
SELECT *, refunded - paid AS balance,
       CASE WHEN refunded = paid THEN 'full' WHEN refunded > paid THEN 'excess' WHEN refunded = 0 THEN 'none' ELSE 'partial' END AS outcome
FROM sides
"""

PROMO_EFFECT_SQL = f"""
WITH {LEDGER_CTES.strip()},
timed AS (SELECT *, CAST(created_at AS DATE) AS date FROM clean WHERE created_at <> TIMESTAMP '1970-01-01'),
first_use AS (
  SELECT promo_code_id, user_id, min(created_at) AS t FROM timed
  WHERE status = 'completed' AND promo_code_id IN (SELECT promo_code_id FROM promo_dim) GROUP BY ALL),
spent AS (
  SELECT user_id, created_at, amount::DOUBLE
    * CASE currency WHEN 'RUB' THEN 1 / nullif(rate_tgrk_rub, 0) WHEN 'PUNK' THEN 1 / nullif(rate_tgrk_punk, 0) ELSE 1 END AS value
  FROM timed LEFT JOIN closing USING (date) WHERE transaction_type = 'purchase' AND status = 'completed' AND amount > 0),
each_user AS (
  SELECT promo_code_id, f.user_id, t,
         sum(value) FILTER (s.created_at >= t - INTERVAL 7 DAY AND s.created_at < t) AS before,
         sum(value) FILTER (s.created_at > t AND s.created_at <= t + INTERVAL 7 DAY) AS after,
         count(s.created_at) FILTER (s.created_at > t AND s.created_at <= t + INTERVAL 7 DAY) AS later
  FROM first_use f LEFT JOIN spent s ON s.user_id = f.user_id GROUP BY ALL)
SELECT promo_code_id, count(*) AS users, count(*) FILTER (CAST(t AS DATE) = first_date) AS new_users,
       count(*) FILTER (later > 0) AS returned_users,
       coalesce(sum(before), 0) AS spend_before_tgrk, coalesce(sum(after), 0) AS spend_after_tgrk
FROM each_user JOIN (SELECT user_id, CAST(min(created_at) AS DATE) AS first_date FROM timed GROUP BY ALL) USING (user_id)
GROUP BY ALL
"""
