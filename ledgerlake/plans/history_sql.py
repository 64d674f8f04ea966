"""Reference SQL (DuckDB dialect) for the reports on changes over time."""

from __future__ import annotations

from ledgerlake.plans.ledger_sql import LEDGER_CTES
from ledgerlake.plans.marts_sql import REVENUE_DAILY_SQL

_CONTENTS = "user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status, created_at"
_ORDER = """_loaded_at, created_at, amount, user_id, currency, transaction_type, status,
            promo_code_id NULLS FIRST, user_uuid, _source"""
_LATEST = """_loaded_at DESC, created_at DESC, amount DESC, user_id DESC, currency DESC, transaction_type DESC,
             status DESC, promo_code_id DESC NULLS LAST, user_uuid DESC, _source DESC"""
_VALUE = """CASE WHEN transaction_type = 'refund' THEN -amount::BIGINT ELSE amount::BIGINT END
  * CASE currency WHEN 'RUB' THEN 1 / nullif(rate_tgrk_rub, 0) WHEN 'PUNK' THEN 1 / nullif(rate_tgrk_punk, 0) ELSE 1 END"""
_COUNTED = """status = 'completed' AND transaction_type IN ('purchase', 'refund')
  AND NOT (transaction_type = 'purchase' AND amount < 0)"""
# The clean table as it was at the end of each day.
_SNAPSHOTS = f"""
days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2026-04-25', TIMESTAMP '2026-06-20', INTERVAL 1 DAY) t(d)),
snapshots AS (
  SELECT *, CAST(created_at AS DATE) AS date, hash({_CONTENTS}) AS contents
  FROM days JOIN valid_tx ON _loaded_at <= day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY day, transaction_id ORDER BY {_LATEST}) = 1
)"""


def _query(select: str, *ctes: str) -> str:
    return "WITH " + ",\n".join([LEDGER_CTES.strip(), *ctes]) + select


TRANSACTION_CHANGE_HISTORY_SQL = _query(f"""
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version_no, _loaded_at AS valid_from,
       lead(_loaded_at) OVER w AS valid_to, {_CONTENTS}
FROM states WHERE before IS DISTINCT FROM now
WINDOW w AS (PARTITION BY transaction_id ORDER BY {_ORDER})
""", f"""states AS (
  SELECT *, hash({_CONTENTS}) AS now, lag(hash({_CONTENTS})) OVER (PARTITION BY transaction_id ORDER BY {_ORDER}) AS before
  FROM valid_tx)""")

REPORT_DAYS_CHANGED_SQL = _query("""
SELECT arrival_date, date, CAST(sum(a) AS BIGINT) AS added, CAST(sum(r) AS BIGINT) AS removed, CAST(sum(c) AS BIGINT) AS changed
FROM (
  SELECT day AS arrival_date, new_date AS date, 1 AS a, 0 AS r, 0 AS c FROM steps WHERE new_date IS DISTINCT FROM old_date
  UNION ALL SELECT day, old_date, 0, 1, 0 FROM steps WHERE old_date IS NOT NULL AND new_date <> old_date
  UNION ALL SELECT day, new_date, 0, 0, 1 FROM steps WHERE new_date = old_date AND new_contents <> old_contents
) GROUP BY ALL
""", _SNAPSHOTS, """steps AS (
  SELECT n.day, n.date AS new_date, o.date AS old_date, n.contents AS new_contents, o.contents AS old_contents
  FROM snapshots n LEFT JOIN snapshots o ON o.transaction_id = n.transaction_id AND o.day = n.day - 1)""")

REVENUE_RESTATEMENTS_SQL = _query(f"""
SELECT f.date, age_days, CAST(count(k.date) AS BIGINT) AS tx_count, round_even(sum(k.value), 2) AS revenue_tgrk,
       any_value(f.tx_count) AS final_tx_count, any_value(f.revenue_tgrk) AS final_revenue_tgrk
FROM ({REVENUE_DAILY_SQL}) f CROSS JOIN (SELECT unnest([0, 1, 3, 7, 14]) AS age_days)
LEFT JOIN known k ON k.date = f.date AND k.day = f.date + age_days
GROUP BY ALL
""", _SNAPSHOTS, f"""known AS (
  SELECT day, s.date, {_VALUE} AS value FROM snapshots s LEFT JOIN closing c ON c.date = s.date WHERE {_COUNTED})""")

MONTHLY_REVENUE_BY_SOURCE_SQL = _query(f"""
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS month, _source AS source,
       CAST(count(*) AS BIGINT) AS tx_count, round_even(sum({_VALUE}), 2) AS revenue_tgrk,
       CAST(count(*) FILTER (paths = 1) AS BIGINT) AS only_tx_count,
       round_even(sum({_VALUE}) FILTER (paths = 1), 2) AS only_revenue_tgrk
FROM clean JOIN (SELECT transaction_id, count(DISTINCT _source) AS paths FROM valid_tx GROUP BY ALL) USING (transaction_id)
LEFT JOIN closing ON date = CAST(created_at AS DATE)
WHERE {_COUNTED} GROUP BY ALL
""")

STREAM_BATCH_LAG_DAILY_SQL = _query("""
SELECT CAST(file_at - INTERVAL 10 MINUTE AS DATE) AS date, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(count(*) FILTER (lag < 0) AS BIGINT) AS topic_first, avg(lag) AS mean_lag_s,
       quantile_disc(lag, 0.5) AS median_lag_s, min(lag) AS min_lag_s, max(lag) AS max_lag_s
FROM (SELECT *, (epoch_us(topic_at) - epoch_us(file_at)) / 1e6 AS lag FROM arrivals WHERE file_at IS NOT NULL AND topic_at IS NOT NULL)
GROUP BY ALL
""", """arrivals AS (
  SELECT transaction_id, user_id, created_at, min(_loaded_at) FILTER (_source = 'batch_s3') AS file_at,
         min(_loaded_at) FILTER (_source <> 'batch_s3') AS topic_at
  FROM raw_tx GROUP BY ALL)""")

PROMO_LIMIT_BREACHES_SQL = _query("""
SELECT promo_code_id, max_uses, max(created_at) FILTER (number = max_uses) AS limit_reached_at,
       min(created_at) FILTER (number > max_uses) AS first_over_at, CAST(count(*) FILTER (number > max_uses) AS BIGINT) AS over_uses,
       CAST(count(DISTINCT user_id) FILTER (number > max_uses) AS BIGINT) AS over_users,
       max(created_at) FILTER (number > max_uses) AS last_over_at
FROM uses JOIN promo_dim USING (promo_code_id) GROUP BY ALL HAVING count(*) > max_uses
""", """uses AS (
  SELECT *, row_number() OVER (PARTITION BY promo_code_id ORDER BY created_at, transaction_id) AS number
  FROM clean WHERE status = 'completed')""")
