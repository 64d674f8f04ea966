"""Reference SQL (DuckDB dialect) for the loads and the operational and business reports."""

from __future__ import annotations

from ledgerlake.plans.ledger_sql import TX_COLUMNS, cancel_time_sql, uint32_sql, with_ledger
from ledgerlake.plans.marts_sql import REVENUE_DAILY_CTES


def _more(ctes: str, select: str) -> str:
    """The warehouse CTEs, extra CTEs, then a final select."""
    return with_ledger(", " + ctes.strip() + "\n" + select.strip()).replace(")\n, ", "),\n", 1)


# --- loads -----------------------------------------------------------------------------------

SLOT_INGEST_SQL = with_ledger(f"SELECT {TX_COLUMNS} FROM file_tx")
SLOT_RANGE_BACKFILL_SQL = SLOT_INGEST_SQL
CANCELLATIONS_INGEST_SQL = with_ledger("SELECT * FROM file_cancel")
RATES_INGEST_SQL = with_ledger("SELECT * FROM file_rate")
USERS_LOAD_SQL = with_ledger("SELECT * FROM users_dim")
TEST_USERS_LOAD_SQL = "SELECT DISTINCT test_user_uuid FROM test_accounts"
PROMO_CODES_LOAD_SQL = with_ledger("SELECT * FROM promo_dim")
STREAM_INGEST_SQL = with_ledger("SELECT partition_id, offset_no, kind, routed_to FROM msg_final")
VALID_TRANSACTION_VERSIONS_SQL = with_ledger("SELECT * FROM valid_tx")
CLEAN_COMPACTION_SQL = with_ledger("SELECT * FROM clean")
CLEAN_MONTH_CATALOG_SQL = with_ledger("""
SELECT CAST(year(created_at) * 100 + month(created_at) AS INT) AS month, count(*) AS tx_count,
       count(DISTINCT user_id) AS users, min(created_at) AS first_at, max(created_at) AS last_at
FROM clean GROUP BY 1""")
# Without the size of the largest round, which depends on how the backlog was cut.
TOPIC_BACKLOG_SQL = with_ledger("""
SELECT partition_id, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (routed_to = 'transactions') AS transactions,
       count(*) FILTER (routed_to = 'cancellations') AS cancellations, count(*) FILTER (routed_to = 'rates') AS rates,
       count(*) FILTER (routed_to = 'rejects') AS rejects, count(*) FILTER (routed_to = 'dropped') AS dropped
FROM msg_final GROUP BY partition_id""")

# --- rates, base currency and users over time ------------------------------------------------

CLOSING_RATES_DAILY_SQL = with_ledger("SELECT * FROM closing")

_BASE = """
base AS (
  SELECT c.transaction_id, CAST(c.created_at AS DATE) AS date, c.currency, c.status,
         CASE WHEN c.transaction_type = 'refund' THEN -CAST(c.amount AS BIGINT) ELSE CAST(c.amount AS BIGINT) END
           AS signed_amount,
         CASE WHEN c.currency = 'RUB' THEN CASE WHEN k.rate_tgrk_rub IS NULL OR k.rate_tgrk_rub = 0 THEN NULL
                                                ELSE 1.0 / k.rate_tgrk_rub END
              WHEN c.currency = 'PUNK' THEN CASE WHEN k.rate_tgrk_punk IS NULL OR k.rate_tgrk_punk = 0 THEN NULL
                                                 ELSE 1.0 / k.rate_tgrk_punk END
              ELSE 1.0 END AS factor
  FROM clean c LEFT JOIN closing k ON k.date = CAST(c.created_at AS DATE)
)
"""

BASE_CURRENCY_AMOUNTS_SQL = _more(_BASE, """
SELECT transaction_id, date, currency, signed_amount, CAST(signed_amount AS DOUBLE) * factor AS amount_tgrk
FROM base
""")

CURRENCY_MIX_DAILY_SQL = _more(_BASE + """,
per AS (
  SELECT date, currency, count(*) AS tx_count, CAST(sum(signed_amount) AS BIGINT) AS native_total,
         max(factor) AS factor
  FROM base WHERE status = 'completed' GROUP BY ALL
)
""", """
SELECT date, currency, CAST(tx_count AS BIGINT) AS tx_count,
       tx_count / sum(tx_count) OVER (PARTITION BY date) AS share,
       native_total,
       round_even(CAST(native_total AS DOUBLE) * factor * 100, 0) / 100 AS tgrk_total
FROM per
""")

RATE_COVERAGE_DAILY_SQL = _more("""
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-04-27', DATE '2026-05-27', INTERVAL 1 DAY) t(d)),
ups AS (SELECT CAST(rate_timestamp AS DATE) AS date, count(DISTINCT update_id) AS n
        FROM rates WHERE update_id IS NOT NULL GROUP BY ALL),
close_all AS (
  SELECT date, update_id, rate_timestamp, rate_tgrk_punk, rate_tgrk_rub FROM (
    SELECT d.date, r.update_id, r.rate_timestamp, r.rate_tgrk_punk, r.rate_tgrk_rub,
           row_number() OVER (PARTITION BY d.date ORDER BY r.rate_timestamp DESC NULLS LAST,
             r.update_id DESC NULLS LAST, r.rate_tgrk_punk DESC NULLS LAST, r.rate_tgrk_rub DESC NULLS LAST) AS rn
    FROM days d LEFT JOIN rates r ON CAST(r.rate_timestamp AS DATE) <= d.date)
  WHERE rn = 1
)
""", """
SELECT d.date, CAST(coalesce(u.n, 0) AS BIGINT) AS updates, c.update_id AS closing_update_id,
       c.rate_tgrk_punk, c.rate_tgrk_rub,
       CAST(coalesce(u.n, 0) = 0 AND c.rate_timestamp IS NOT NULL AS INTEGER) AS carried,
       CAST(coalesce(c.rate_tgrk_punk = 0 OR c.rate_tgrk_rub = 0, false) AS INTEGER) AS zero_quote
FROM days d LEFT JOIN ups u USING (date) LEFT JOIN close_all c USING (date)
""")

_FIRSTS = """
firsts AS (SELECT user_id, min(created_at) AS first_seen, CAST(min(created_at) AS DATE) AS first_date
           FROM clean GROUP BY user_id)
"""

USER_FIRST_SEEN_SQL = _more(_FIRSTS, """
SELECT f.user_id, f.first_seen, f.first_date, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(count(*) FILTER (WHERE CAST(c.created_at AS DATE) = f.first_date) AS BIGINT) AS tx_on_first_date
FROM firsts f JOIN clean c USING (user_id)
GROUP BY f.user_id, f.first_seen, f.first_date
""")

FIRST_DAY_FLAGS_SQL = _more(_FIRSTS, """
SELECT c.transaction_id, c.user_id, c.created_at,
       CAST(CAST(c.created_at AS DATE) = f.first_date AS INTEGER) AS is_new
FROM clean c JOIN firsts f USING (user_id)
""")

DAILY_ACTIVE_USERS_SQL = _more(_FIRSTS, """
SELECT CAST(c.created_at AS DATE) AS date,
       CAST(count(DISTINCT c.user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT c.user_id) FILTER (WHERE f.first_date = CAST(c.created_at AS DATE)) AS BIGINT) AS new_users,
       CAST(count(*) AS BIGINT) AS tx_count
FROM clean c JOIN firsts f USING (user_id)
GROUP BY 1
""")

WEEKLY_COHORT_RETENTION_SQL = _more(_FIRSTS + """,
acts AS (
  SELECT DISTINCT c.user_id, CAST(date_trunc('week', c.created_at) AS DATE) AS week,
         CAST(date_trunc('week', f.first_seen) AS DATE) AS cohort_week
  FROM clean c JOIN firsts f USING (user_id)
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM acts GROUP BY 1)
""", """
SELECT a.cohort_week, CAST(date_diff('day', a.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS active_users, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM acts a JOIN sizes s USING (cohort_week)
GROUP BY a.cohort_week, a.week, s.cohort_size
""")

USER_ACTIVITY_SUMMARY_SQL = with_ledger("""
SELECT user_id, currency, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_count,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed' AND transaction_type = 'purchase' AND amount > 0), 0)
            AS BIGINT) AS purchase_total,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed' AND transaction_type = 'refund'), 0)
            AS BIGINT) AS refund_total,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM clean GROUP BY ALL
""")

TOP_USERS_DAILY_SQL = _more("""
per AS (SELECT CAST(created_at AS DATE) AS date, user_id, count(*) AS tx_count FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY tx_count DESC, user_id ASC) AS rank,
                  sum(tx_count) OVER (PARTITION BY date) AS total FROM per)
""", """
SELECT date, CAST(rank AS INTEGER) AS rank, user_id, CAST(tx_count AS BIGINT) AS tx_count,
       tx_count / total AS share
FROM ranked WHERE rank <= 10
""")

FAILURE_RATE_HOURLY_SQL = with_ledger("""
SELECT date_trunc('hour', created_at) AS dt, transaction_type, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_count,
       round_even(100.0 * count(*) FILTER (WHERE status = 'failed') / count(*) * 100, 0) / 100 AS failed_pct
FROM clean GROUP BY ALL
""")

CANCELLATION_RATE_DAILY_SQL = with_ledger("""
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(count(*) FILTER (WHERE transaction_id IN (SELECT original_transaction_id FROM cancels)) AS BIGINT)
         AS cancelled_count,
       round_even(100.0 * count(*) FILTER (WHERE transaction_id IN (SELECT original_transaction_id FROM cancels))
                  / count(*) * 100, 0) / 100 AS cancel_pct
FROM clean GROUP BY ALL
""")

PROMO_USAGE_DAILY_SQL = with_ledger("""
SELECT CAST(created_at AS DATE) AS date, promo_code_id, CAST(count(*) AS BIGINT) AS uses,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(sum(amount) AS BIGINT) AS amount
FROM clean WHERE status = 'completed' AND promo_code_id IS NOT NULL GROUP BY ALL
""")

EXPIRED_PROMO_USES_SQL = with_ledger("""
SELECT c.promo_code_id, p.expiry_date, CAST(count(*) AS BIGINT) AS late_uses,
       CAST(count(DISTINCT c.user_id) AS BIGINT) AS late_users,
       min(c.created_at) AS first_late_use, max(c.created_at) AS last_late_use
FROM clean c JOIN promo_dim p USING (promo_code_id)
WHERE c.status = 'completed' AND p.expiry_date IS NOT NULL AND p.expiry_date < CAST(c.created_at AS DATE)
GROUP BY ALL
""")

HOURLY_VOLUME_ANOMALIES_SQL = _more("""
hours AS (SELECT h AS dt FROM range(TIMESTAMP '2026-04-27 00:00:00', TIMESTAMP '2026-05-27 00:00:00',
                                    INTERVAL 1 HOUR) t(h)),
counts AS (SELECT date_trunc('hour', created_at) AS dt, count(*) AS n FROM clean GROUP BY 1),
hourly AS (SELECT h.dt, CAST(coalesce(c.n, 0) AS BIGINT) AS tx_count FROM hours h LEFT JOIN counts c USING (dt)),
stats AS (SELECT dt, tx_count,
                 avg(tx_count) OVER (PARTITION BY isodow(dt), hour(dt)) AS mean,
                 stddev_samp(tx_count) OVER (PARTITION BY isodow(dt), hour(dt)) AS stdev
          FROM hourly)
""", """
SELECT dt, tx_count, mean, stdev,
       CASE WHEN stdev <> 0 THEN (tx_count - mean) / stdev END AS z,
       CAST(coalesce(abs(CASE WHEN stdev <> 0 THEN (tx_count - mean) / stdev END) > 3, false) AS INTEGER) AS anomaly
FROM stats
""")

# --- cancellations, loads and data quality -------------------------------------------------

CANCELLATION_LATENCY_SQL = with_ledger("""
SELECT k.cancellation_id, k.original_transaction_id, k.reason, k.cancelled_at, c.created_at,
       CAST(c.transaction_id IS NOT NULL AS INTEGER) AS matched,
       CASE WHEN c.transaction_id IS NOT NULL AND c.created_at > TIMESTAMP '1970-01-01 00:00:00'
                 AND k.cancelled_at >= c.created_at
            THEN date_diff('hour', date_trunc('hour', c.created_at), date_trunc('hour', k.cancelled_at)) END
         AS hours_to_cancel,
       CAST(coalesce(c.transaction_id IS NOT NULL AND k.cancelled_at < c.created_at, false) AS INTEGER) AS early
FROM cancels k LEFT JOIN clean c ON c.transaction_id = k.original_transaction_id
""")

UNMATCHED_CANCELLATIONS_SQL = with_ledger("""
SELECT k.cancellation_id, k.original_transaction_id, k.reason, k.cancelled_at, k.refund_amount, k._source,
       CAST(k.original_transaction_id IN (SELECT transaction_id FROM raw_tx) AS INTEGER) AS in_raw
FROM cancels k WHERE k.original_transaction_id NOT IN (SELECT transaction_id FROM clean)
""")

SLOT_INVENTORY_SQL = """
WITH slots AS (
  SELECT s AS slot_start FROM range(TIMESTAMP '2026-04-27 00:00:00', TIMESTAMP '2026-05-27 00:00:00',
                                    INTERVAL 10 MINUTE) t(s)
), per AS (
  SELECT strptime(slot_day || ' ' || slot, '%Y-%m-%d %H-%M') AS slot_start, count(*) AS file_rows,
         count(DISTINCT transaction_id) AS distinct_ids,
         count(*) FILTER (WHERE created_at IS NOT NULL AND created_at > 0
                          AND make_timestamp(created_at * 1000000) < strptime(slot_day || ' ' || slot, '%Y-%m-%d %H-%M'))
           AS late_rows
  FROM slot_transactions GROUP BY 1
)
SELECT strftime(s.slot_start, '%Y-%m-%d_%H-%M') AS batch_id, s.slot_start,
       CAST(coalesce(p.file_rows, 0) AS BIGINT) AS file_rows,
       CAST(coalesce(p.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(p.late_rows, 0) AS BIGINT) AS late_rows
FROM slots s LEFT JOIN per p USING (slot_start)
"""

BATCH_LOAD_COUNTS_SQL = with_ledger("""
SELECT table_name, batch_key, source, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'transactions_raw' AS table_name, _batch_id AS batch_key, _source AS source FROM raw_tx
  UNION ALL
  SELECT 'cancellations_raw', strftime(_batch_date, '%Y-%m-%d'), _source FROM cancels
  UNION ALL
  SELECT 'exchange_rates_raw', strftime(_batch_date, '%Y-%m-%d'), _source FROM rates
) GROUP BY ALL
""")

INGEST_REJECTS_SQL = with_ledger("""
SELECT 'topic' AS origin, partition_id, offset_no, CAST(NULL AS VARCHAR) AS file_day, value AS raw_text,
       reject_reason AS reason
FROM msg_final WHERE routed_to = 'rejects'
UNION ALL
SELECT 'cancellation_file', CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), file_day, cancel_text, 'bad_time'
FROM file_cancel_parsed WHERE cancelled_at IS NULL
""")

CANCEL_TIME_PARSING_SQL = with_ledger("""
SELECT t AS cancelled_at_text, """ + cancel_time_sql('t') + """ AS parsed FROM (
  SELECT cancelled_at AS t FROM daily_cancellations
  UNION
  SELECT cancel_text FROM msg_final WHERE kind = 'cancellation'
  ) WHERE t IS NOT NULL
""")

DUPLICATE_ID_REPORT_SQL = with_ledger("""
SELECT transaction_id, CAST(count(DISTINCT (user_id, created_at)) AS BIGINT) AS pairs,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM raw_tx GROUP BY transaction_id
HAVING count(DISTINCT (user_id, created_at)) >= 2
""")

BATCH_STREAM_RECONCILIATION_SQL = _more("""
recent AS (SELECT * FROM raw_tx WHERE created_at >= TIMESTAMP '2026-04-30 00:00:00'),
tuples AS (
  SELECT transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status, created_at,
         sum(CASE WHEN _source = 'batch_s3' THEN 1 ELSE 0 END) AS f,
         sum(CASE WHEN _source = 'batch_s3' THEN 0 ELSE 1 END) AS t
  FROM recent GROUP BY ALL
),
per AS (SELECT transaction_id, sum(f) AS file_rows, sum(t) AS topic_rows, max(CAST(f = 0 OR t = 0 AS INTEGER)) AS one_sided
        FROM tuples GROUP BY 1)
""", """
SELECT transaction_id, CAST(file_rows AS BIGINT) AS file_rows, CAST(topic_rows AS BIGINT) AS topic_rows,
       CASE WHEN file_rows > 0 AND topic_rows > 0 THEN 'both' WHEN file_rows > 0 THEN 'file_only' ELSE 'topic_only' END
         AS presence,
       CAST(CASE WHEN file_rows > 0 AND topic_rows > 0 THEN one_sided ELSE 0 END AS INTEGER) AS differs
FROM per
""")

USER_DIRECTORY_CONFLICTS_SQL = with_ledger("""
SELECT user_id, CAST(count(DISTINCT (user_uuid, is_test_user)) AS BIGINT) AS versions,
       CAST(count(DISTINCT user_uuid) AS BIGINT) AS uuids,
       CAST(count(DISTINCT lower(user_uuid)) AS BIGINT) AS uuids_folded,
       CAST(count(DISTINCT is_test_user) AS BIGINT) AS flags, CAST(count(*) AS BIGINT) AS rows
FROM users_typed GROUP BY user_id
HAVING count(DISTINCT (user_uuid, is_test_user)) >= 2
""")

TEST_ACCOUNT_MISMATCH_SQL = _more("""
listed AS (SELECT DISTINCT lower(trim(test_user_uuid)) AS uuid FROM test_accounts),
owners AS (
  SELECT uuid, user_id, is_test_user FROM (
    SELECT lower(trim(user_uuid)) AS uuid, user_id, is_test_user,
           row_number() OVER (PARTITION BY lower(trim(user_uuid)) ORDER BY user_id, is_test_user) AS rn
    FROM users_dim WHERE user_uuid IS NOT NULL) WHERE rn = 1
)
""", """
SELECT coalesce(l.uuid, o.uuid) AS uuid, CAST(l.uuid IS NOT NULL AS INTEGER) AS in_list,
       o.user_id, CAST(o.is_test_user AS INTEGER) AS user_flag
FROM listed l FULL OUTER JOIN owners o ON l.uuid = o.uuid
WHERE (l.uuid IS NOT NULL AND (o.user_id IS NULL OR o.is_test_user = 0))
   OR (o.is_test_user = 1 AND l.uuid IS NULL)
""")

GUEST_AND_UNKNOWN_DAILY_SQL = with_ledger("""
SELECT CAST(created_at AS DATE) AS date,
       CASE WHEN user_id IS NULL THEN 'guest' ELSE 'unknown' END AS category,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS BIGINT) AS amount,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_ids
FROM raw_tx
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users_dim)
GROUP BY ALL
""")

TEST_SHARE_BY_WEEKDAY_SQL = with_ledger("""
SELECT CAST(isodow(r.created_at) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE u.is_test_user = 1) AS BIGINT) AS test_rows,
       count(*) FILTER (WHERE u.is_test_user = 1) / count(*) AS test_share
FROM raw_tx r JOIN users_dim u USING (user_id)
GROUP BY 1
""")

DATA_QUALITY_REPORT_SQL = _more("""
flagged AS (
  SELECT r.*, u.is_test_user AS flag,
         r.user_id IS NULL AS no_user,
         (r.user_uuid = '' OR r.currency = '' OR r.transaction_type = '' OR r.status = '') AS empty_field
  FROM raw_tx r LEFT JOIN users_dim u USING (user_id)
),
firsts AS (
  SELECT transaction_id, arg_min(_source, (_loaded_at, _source)) AS first_source FROM raw_tx GROUP BY 1
),
rules AS (
  SELECT 'no_user' AS rule, no_user AS hit, _source FROM flagged
  UNION ALL SELECT 'empty_field', empty_field, _source FROM flagged
  UNION ALL SELECT 'zero_amount', amount = 0, _source FROM flagged
  UNION ALL SELECT 'negative_amount', amount < 0, _source FROM flagged
  UNION ALL SELECT 'unknown_user', user_id IS NOT NULL AND flag IS NULL, _source FROM flagged
  UNION ALL SELECT 'test_user', coalesce(flag = 1, false), _source FROM flagged
  UNION ALL SELECT 'unknown_currency', currency NOT IN ('TGRK', 'RUB', 'PUNK'), _source FROM flagged
  UNION ALL SELECT 'valid', NOT no_user AND NOT empty_field AND amount <> 0 AND coalesce(flag = 0, false), _source
            FROM flagged
  UNION ALL
  SELECT 'repeated_id', row_number() OVER (PARTITION BY transaction_id ORDER BY
           CASE WHEN r._source = f.first_source THEN 0 ELSE 1 END) > 1, r._source
  FROM raw_tx r JOIN firsts f USING (transaction_id)
)
""", """
SELECT rule, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS row_count,
       count(*) FILTER (WHERE hit) / count(*) AS share,
       CAST(count(*) FILTER (WHERE hit AND _source = 'batch_s3') AS BIGINT) AS per_source_batch,
       CAST(count(*) FILTER (WHERE hit AND _source = 'stream_kafka') AS BIGINT) AS per_source_stream
FROM rules GROUP BY rule
""")

REVENUE_ROLLING_7D_SQL = _more(REVENUE_DAILY_CTES + """,
rev AS (
  SELECT date, CAST(sum(n) AS BIGINT) AS tx_count,
         round_even(list_reduce(list(term ORDER BY currency) FILTER (WHERE term IS NOT NULL),
                                lambda a, b: a + b) * 100, 0) / 100 AS revenue_tgrk
  FROM terms GROUP BY date
)
""", """
SELECT date,
       round_even(sum(revenue_tgrk) OVER w * 100, 0) / 100 AS revenue_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_present,
       CAST(sum(tx_count) OVER w AS BIGINT) AS tx_count_7d
FROM rev
WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""")

ID_TEXT_TYPING_SQL = with_ledger(f"""
SELECT field, text, {uint32_sql('text')} AS id FROM (
  SELECT 'user_id' AS field, user_id AS text FROM slot_transactions
  UNION SELECT 'promo_code_id', promo_code_id FROM slot_transactions
  UNION SELECT 'user_id', json_extract_string(jo, '$.user_id') FROM msg_final WHERE routed_to = 'transactions'
  UNION SELECT 'promo_code_id', json_extract_string(jo, '$.promo_code_id') FROM msg_final
        WHERE routed_to = 'transactions'
)
""")

LATE_ARRIVAL_PROFILE_SQL = with_ledger("""
SELECT source, arrival_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 600) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE delay > 3 * 86400) AS BIGINT) AS very_late_rows,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM (
  SELECT 'file' AS source,
         CAST(strptime(slot_day || ' ' || slot, '%Y-%m-%d %H-%M') AS DATE) AS arrival_date,
         CAST(epoch(strptime(slot_day || ' ' || slot, '%Y-%m-%d %H-%M')) + 600 - created_at AS DOUBLE) AS delay
  FROM slot_transactions WHERE created_at IS NOT NULL AND created_at <> 0
  UNION ALL
  SELECT 'topic', CAST(_loaded_at AS DATE),
         (epoch_us(_loaded_at) - epoch_us(created_at)) / 1e6
  FROM topic_tx WHERE created_at <> TIMESTAMP '1970-01-01 00:00:00'
) GROUP BY ALL
""")


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql.strip()})"


def _marts_refresh_sql() -> str:
    from ledgerlake.plans import ledger_sql as LS
    from ledgerlake.plans import marts_sql as MS

    parts = [
        ("users", USERS_LOAD_SQL), ("test_users", TEST_USERS_LOAD_SQL), ("promo_codes", PROMO_CODES_LOAD_SQL),
        ("transactions_raw", LS.COMBINED_RAW_TRANSACTIONS_SQL), ("cancellations_raw", with_ledger("SELECT * FROM cancels")),
        ("exchange_rates_raw", with_ledger("SELECT * FROM rates")), ("transactions_clean", LS.CLEAN_TRANSACTIONS_SQL),
        ("hourly_distribution", MS.HOURLY_DISTRIBUTION_SQL), ("purchases_hourly", MS.PURCHASES_HOURLY_SQL),
        ("revenue_daily", MS.REVENUE_DAILY_SQL), ("promo_analysis", MS.PROMO_ANALYSIS_SQL),
        ("cancellation_summary", MS.CANCELLATION_SUMMARY_SQL), ("test_vs_real", MS.TEST_VS_REAL_SQL),
        ("cohort_users", MS.COHORT_USERS_SQL),
    ]
    return "\nUNION ALL\n".join(_count_of(n, s) for n, s in parts)


# Row counts of every table the full refresh writes.
MARTS_REFRESH_SQL = _marts_refresh_sql()
