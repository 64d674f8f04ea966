"""Reference SQL (DuckDB dialect) for the warehouse tables, used to test the Spark plans.

The feed extracts are expected as views named after the feeds
(``slot_transactions``, ``topic_messages``, ...).  ``LEDGER_CTES`` derives every
warehouse table as a common table expression, written independently of the
Spark code; each query's SQL appends its final ``SELECT``.
"""

from __future__ import annotations


def uint32_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,10}}') "
        f"AND TRY_CAST({expr} AS UBIGINT) <= 4294967295 THEN TRY_CAST({expr} AS BIGINT) END"
    )


def epoch_sql(expr: str) -> str:
    return f"make_timestamp(CAST(coalesce({expr}, 0) AS BIGINT) * 1000000)"


def cancel_time_sql(expr: str) -> str:
    return f"""coalesce(
      CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%S') END,
      CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
           THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END,
      CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime({expr}, '%d.%m.%Y %H:%M') END,
      CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime({expr}, '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_full_match({expr}, '[0-9]{{4}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime({expr}, '%Y %b %d %H:%M') END,
      CASE WHEN regexp_full_match({expr}, '[0-9]{{1,10}}')
           THEN make_timestamp(TRY_CAST({expr} AS BIGINT) * 1000000) END
    )::TIMESTAMP"""


def _absent(field: str) -> str:
    return f"(json_type(jo, '$.{field}') IS NULL OR json_type(jo, '$.{field}') = 'NULL')"


def _kind(field: str, kinds: str) -> str:
    if kinds == _INT:
        return (f"({_absent(field)} OR (json_type(jo, '$.{field}') IN ('BIGINT', 'UBIGINT') "
                f"AND TRY_CAST(json_extract(jo, '$.{field}') AS BIGINT) IS NOT NULL))")
    return f"({_absent(field)} OR json_type(jo, '$.{field}') IN ({kinds}))"


_INT = "'BIGINT'"
_TEXT = "'VARCHAR'"
_NUM = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_NUM_TEXT = "'BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR'"


def _int32(field: str) -> str:
    return (f"({_absent(field)} OR TRY_CAST(json_extract(jo, '$.{field}') AS BIGINT) "
            f"BETWEEN -2147483648 AND 2147483647)")


_TX_KINDS = " AND ".join([
    _kind("transaction_id", _INT), _kind("user_id", _NUM_TEXT), _kind("user_uuid", _TEXT),
    _kind("amount", _INT), _int32("amount"), _kind("currency", _TEXT), _kind("transaction_type", _TEXT),
    _kind("promo_code_id", _NUM_TEXT), _kind("status", _TEXT), _kind("created_at", _INT),
])
_CANCEL_KINDS = " AND ".join([
    _kind("original_transaction_id", _INT), _kind("reason", _TEXT), _kind("cancelled_at", _TEXT),
    _kind("refund_amount", _INT), _int32("refund_amount"),
])
_RATE_KINDS = " AND ".join([
    _kind("update_id", _INT), _kind("timestamp", _INT), _kind("rate_tgrk_punk", _NUM),
    _kind("rate_tgrk_rub", _NUM),
])

LEDGER_CTES = f"""
users_typed AS (
  SELECT user_id, user_uuid,
         CASE WHEN lower(trim(is_test_user)) IN ('1', 'true') THEN 1 ELSE 0 END AS is_test_user
  FROM user_directory
),
users_dim AS (
  SELECT user_id, user_uuid, is_test_user FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY user_uuid DESC NULLS LAST, is_test_user DESC) AS rn
    FROM users_typed) WHERE rn = 1
),
promo_dim AS (
  SELECT promo_code_id, code, max_uses, expiry_date FROM (
    SELECT *, row_number() OVER (PARTITION BY promo_code_id
                                 ORDER BY code DESC NULLS LAST, max_uses DESC, expiry_date DESC NULLS LAST) AS rn
    FROM (SELECT promo_code_id, code, coalesce(max_uses, 0) AS max_uses,
                 CASE WHEN regexp_full_match(expiry_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN CAST(try_strptime(expiry_date, '%Y-%m-%d') AS DATE) END AS expiry_date
          FROM promo_catalog)) WHERE rn = 1
),
file_tx AS (
  SELECT CAST(coalesce(transaction_id, 0) AS BIGINT) AS transaction_id,
         {uint32_sql('user_id')} AS user_id,
         coalesce(user_uuid, '') AS user_uuid,
         CAST(coalesce(amount, 0) AS INTEGER) AS amount,
         coalesce(currency, '') AS currency,
         coalesce(transaction_type, '') AS transaction_type,
         {uint32_sql('promo_code_id')} AS promo_code_id,
         coalesce(status, '') AS status,
         {epoch_sql('created_at')} AS created_at,
         slot_day || '_' || slot AS _batch_id,
         'batch_s3' AS _source,
         strptime(slot_day || ' ' || slot, '%Y-%m-%d %H-%M') + INTERVAL 10 MINUTE AS _loaded_at
  FROM slot_transactions
),
messages AS (
  SELECT partition_id, offset_no, CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS publish_time, value
  FROM (SELECT *, row_number() OVER (PARTITION BY partition_id, offset_no) AS rn FROM topic_messages)
  WHERE rn = 1
),
msg_kinds AS (
  SELECT *,
         CASE WHEN obj AND {_kind('_source', _TEXT)} THEN json_extract_string(jo, '$._source') END AS kind,
         json_extract_string(jo, '$.cancelled_at') AS cancel_text
  FROM (SELECT *, CASE WHEN obj THEN j END AS jo
        FROM (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj
              FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM messages)))
),
msg_routed AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR value = '' THEN 'empty'
      WHEN NOT obj THEN 'not_json'
      WHEN NOT {_kind('_source', _TEXT)} THEN 'bad_field'
      WHEN kind = 'transaction' AND NOT ({_TX_KINDS}) THEN 'bad_field'
      WHEN kind = 'cancellation' AND NOT ({_CANCEL_KINDS}) THEN 'bad_field'
      WHEN kind = 'exchange_rate' AND NOT ({_RATE_KINDS}) THEN 'bad_field'
      WHEN kind = 'cancellation' AND cancel_text IS NOT NULL AND {cancel_time_sql('cancel_text')} IS NULL
        THEN 'bad_time'
    END AS reject_reason
  FROM msg_kinds
),
msg_final AS (
  SELECT *,
    CASE
      WHEN reject_reason IS NOT NULL THEN 'rejects'
      WHEN kind = 'transaction' AND NOT {_absent('transaction_id')} THEN 'transactions'
      WHEN kind = 'cancellation' AND NOT {_absent('original_transaction_id')} AND cancel_text IS NOT NULL
        THEN 'cancellations'
      WHEN kind = 'exchange_rate' THEN 'rates'
      ELSE 'dropped'
    END AS routed_to
  FROM msg_routed
),
topic_tx AS (
  SELECT CAST(json_extract(jo, '$.transaction_id') AS BIGINT) AS transaction_id,
         {uint32_sql("json_extract_string(jo, '$.user_id')")} AS user_id,
         coalesce(json_extract_string(jo, '$.user_uuid'), '') AS user_uuid,
         CAST(coalesce(CAST(json_extract(jo, '$.amount') AS BIGINT), 0) AS INTEGER) AS amount,
         coalesce(json_extract_string(jo, '$.currency'), '') AS currency,
         coalesce(json_extract_string(jo, '$.transaction_type'), '') AS transaction_type,
         {uint32_sql("json_extract_string(jo, '$.promo_code_id')")} AS promo_code_id,
         coalesce(json_extract_string(jo, '$.status'), '') AS status,
         {epoch_sql("CAST(json_extract(jo, '$.created_at') AS BIGINT)")} AS created_at,
         'stream_' || strftime({epoch_sql("CAST(json_extract(jo, '$.created_at') AS BIGINT)")}, '%Y-%m-%d') AS _batch_id,
         'stream_kafka' AS _source,
         publish_time AS _loaded_at,
         publish_time
  FROM msg_final WHERE routed_to = 'transactions'
),
topic_cancel AS (
  SELECT CAST(NULL AS BIGINT) AS cancellation_id,
         CAST(json_extract(jo, '$.original_transaction_id') AS BIGINT) AS original_transaction_id,
         coalesce(json_extract_string(jo, '$.reason'), '') AS reason,
         {cancel_time_sql('cancel_text')} AS cancelled_at,
         CAST(coalesce(CAST(json_extract(jo, '$.refund_amount') AS BIGINT), 0) AS INTEGER) AS refund_amount,
         CAST({cancel_time_sql('cancel_text')} AS DATE) AS _batch_date,
         'stream_kafka' AS _source,
         publish_time AS _loaded_at
  FROM msg_final WHERE routed_to = 'cancellations'
),
topic_rate AS (
  SELECT CAST(json_extract(jo, '$.update_id') AS BIGINT) AS update_id,
         {epoch_sql("CAST(json_extract(jo, '$.timestamp') AS BIGINT)")} AS rate_timestamp,
         coalesce(CAST(json_extract(jo, '$.rate_tgrk_punk') AS DOUBLE), 0.0) AS rate_tgrk_punk,
         coalesce(CAST(json_extract(jo, '$.rate_tgrk_rub') AS DOUBLE), 0.0) AS rate_tgrk_rub,
         CAST({epoch_sql("CAST(json_extract(jo, '$.timestamp') AS BIGINT)")} AS DATE) AS _batch_date,
         'stream_kafka' AS _source,
         publish_time AS _loaded_at
  FROM msg_final WHERE routed_to = 'rates'
),
file_cancel_parsed AS (
  SELECT cancellation_id,
         CAST(coalesce(original_transaction_id, 0) AS BIGINT) AS original_transaction_id,
         coalesce(reason, '') AS reason,
         {cancel_time_sql('cancelled_at')} AS cancelled_at,
         CAST(coalesce(refund_amount, 0) AS INTEGER) AS refund_amount,
         CAST(file_day AS DATE) AS _batch_date,
         'batch_s3' AS _source,
         CAST(CAST(file_day AS DATE) + 1 AS TIMESTAMP) AS _loaded_at,
         cancelled_at AS cancel_text,
         file_day
  FROM daily_cancellations
),
file_cancel AS (
  SELECT cancellation_id, original_transaction_id, reason, cancelled_at, refund_amount,
         _batch_date, _source, _loaded_at
  FROM file_cancel_parsed
  WHERE cancelled_at IS NOT NULL
    AND _batch_date NOT IN (SELECT _batch_date FROM topic_cancel WHERE _batch_date IS NOT NULL)
),
file_rate AS (
  SELECT update_id, {epoch_sql('"timestamp"')} AS rate_timestamp,
         coalesce(rate_tgrk_punk, 0.0) AS rate_tgrk_punk, coalesce(rate_tgrk_rub, 0.0) AS rate_tgrk_rub,
         CAST(file_day AS DATE) AS _batch_date, 'batch_s3' AS _source,
         CAST(CAST(file_day AS DATE) + 1 AS TIMESTAMP) AS _loaded_at
  FROM daily_rates
  WHERE CAST(file_day AS DATE) NOT IN (SELECT _batch_date FROM topic_rate WHERE _batch_date IS NOT NULL)
),
raw_tx AS (
  SELECT transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status,
         created_at, _batch_id, _source, _loaded_at FROM file_tx
  UNION ALL
  SELECT transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status,
         created_at, _batch_id, _source, _loaded_at FROM topic_tx
),
cancels AS (SELECT * FROM file_cancel UNION ALL SELECT * FROM topic_cancel),
rates AS (SELECT * FROM file_rate UNION ALL SELECT * FROM topic_rate),
valid_tx AS (
  SELECT transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status,
         created_at, _source, _loaded_at
  FROM raw_tx
  WHERE user_id IS NOT NULL AND user_uuid <> '' AND currency <> '' AND transaction_type <> ''
    AND status <> '' AND amount <> 0
    AND user_id IN (SELECT user_id FROM users_dim WHERE is_test_user = 0)
),
clean AS (
  SELECT transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, status,
         created_at, _source, _loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      _loaded_at DESC, created_at DESC, amount DESC, user_id DESC, currency DESC, transaction_type DESC,
      status DESC, promo_code_id DESC NULLS LAST, user_uuid DESC, _source DESC) AS rn
    FROM valid_tx) WHERE rn = 1
),
closing AS (
  SELECT date, update_id, rate_timestamp, rate_tgrk_punk, rate_tgrk_rub FROM (
    SELECT d.date, r.update_id, r.rate_timestamp, r.rate_tgrk_punk, r.rate_tgrk_rub,
           row_number() OVER (PARTITION BY d.date ORDER BY r.rate_timestamp DESC NULLS LAST,
             r.update_id DESC NULLS LAST, r.rate_tgrk_punk DESC NULLS LAST, r.rate_tgrk_rub DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT CAST(created_at AS DATE) AS date FROM clean) d
    LEFT JOIN rates r ON CAST(r.rate_timestamp AS DATE) <= d.date)
  WHERE rn = 1
)
"""


def with_ledger(select: str) -> str:
    """A full query: the warehouse CTEs followed by ``select``."""
    return "WITH " + LEDGER_CTES.strip() + "\n" + select.strip() + "\n"


TX_COLUMNS = ("transaction_id, user_id, user_uuid, amount, currency, transaction_type, promo_code_id, "
              "status, created_at, _batch_id, _source, _loaded_at")

STREAM_TRANSACTIONS_SQL = with_ledger(f"SELECT {TX_COLUMNS} FROM topic_tx")
STREAM_CANCELLATIONS_SQL = with_ledger("SELECT * FROM topic_cancel")
STREAM_RATES_SQL = with_ledger("SELECT * FROM topic_rate")
COMBINED_RAW_TRANSACTIONS_SQL = with_ledger("SELECT * FROM raw_tx")
CLEAN_TRANSACTIONS_SQL = with_ledger("SELECT * FROM clean")
