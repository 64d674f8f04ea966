"""Reference SQL (DuckDB dialect) for the final results of the live reports and stream loads."""

from __future__ import annotations

from ledgerlake.plans.ledger_sql import with_ledger

STREAM_HOURLY_COUNTS_SQL = with_ledger("""
SELECT date_trunc('hour', created_at) AS window_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       currency, CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM topic_tx
WHERE publish_time < date_trunc('hour', created_at) + INTERVAL 3 HOUR
GROUP BY ALL
""")

RECENT_ACTIVITY_COUNTER_SQL = with_ledger("""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM (
  SELECT t.*, date_trunc('minute', t.publish_time) - to_minutes(CAST(k AS BIGINT)) AS window_start
  FROM topic_tx t, range(0, 10) r(k)
) GROUP BY window_start
""")

STREAM_USER_RUNNING_TOTALS_SQL = with_ledger("""
SELECT user_id, currency, CAST(count(*) AS BIGINT) AS purchases, CAST(sum(amount) AS BIGINT) AS total,
       max(publish_time) AS last_seen
FROM topic_tx
WHERE user_id IS NOT NULL AND user_uuid <> '' AND currency <> '' AND transaction_type <> '' AND status <> ''
  AND amount <> 0 AND user_id IN (SELECT user_id FROM users_dim WHERE is_test_user = 0)
  AND status = 'completed' AND transaction_type = 'purchase' AND amount > 0
GROUP BY ALL
""")

STREAM_REPLAY_FILTER_SQL = with_ledger("""
SELECT partition_id, offset_no, publish_time FROM (
  SELECT partition_id, offset_no, publish_time,
         lag(publish_time) OVER (PARTITION BY value ORDER BY publish_time, partition_id, offset_no) AS prev
  FROM messages WHERE value IS NOT NULL AND value <> ''
) WHERE prev IS NULL OR publish_time - prev > INTERVAL 24 HOUR
""")

STREAM_HEALTH_HOURLY_SQL = with_ledger("""
SELECT date_trunc('hour', publish_time) AS dt, routed_to, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(coalesce(strlen(value), 0)) AS BIGINT) AS bytes
FROM msg_final GROUP BY ALL
""")

STREAM_LATEST_VERSIONS_SQL = with_ledger("""
SELECT transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status,
       created_at, _source, _loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
    _loaded_at DESC, created_at DESC, amount DESC, user_id DESC, currency DESC, transaction_type DESC,
    status DESC, promo_code_id DESC NULLS LAST, user_uuid DESC, _source DESC) AS rn
  FROM topic_tx
  WHERE user_id IS NOT NULL AND user_uuid <> '' AND currency <> '' AND transaction_type <> '' AND status <> ''
    AND amount <> 0 AND user_id IN (SELECT user_id FROM users_dim WHERE is_test_user = 0)
) WHERE rn = 1
""")
