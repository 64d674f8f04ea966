"""Every job as a function of a session and a folder of feed extracts.

Each function reads the delivered feeds from ``folder`` (one Parquet extract
per feed), derives the warehouse tables with :class:`~ledgerlake.plans.ledger.Ledger`
and returns the job's result as a lazy DataFrame.  Jobs that write tables do so
under a fresh folder in the session's shared root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session as _session
from ledgerlake.plans import catalog as CT
from ledgerlake.plans import clean as C
from ledgerlake.plans import delivery as DL
from ledgerlake.plans import effects as EF
from ledgerlake.plans import estimates as E
from ledgerlake.plans import history as H
from ledgerlake.plans import learned as L
from ledgerlake.plans import marts as M
from ledgerlake.plans import raw as R
from ledgerlake.plans import reports as P
from ledgerlake.plans import refresh as REF
from ledgerlake.plans import report_days as RD
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.ledger import Ledger
from ledgerlake.schemas import (
    CANCELLATION_COLUMNS,
    CLEAN_COLUMNS,
    DELIVERY_FIRST_DAY,
    DELIVERY_LAST_DAY,
    HORIZON_END,
    HORIZON_START,
    RATE_COLUMNS,
    SOURCE_FILES,
    TOPIC_PARTITIONS,
    TRANSACTION_COLUMNS,
)
from ledgerlake.sources import lines as LN
from ledgerlake.sources.feeds import read_tables
from ledgerlake.streaming import live as LV
from ledgerlake.streaming import topic as TS
from ledgerlake.streaming import versions as VS

# Date the promo report tests expiry against when none is given: the end of
# the feed's horizon.
DEFAULT_AS_OF = HORIZON_END[:10]


def ledger(spark: SparkSession, folder: str) -> Ledger:
    """The warehouse tables over the feed extracts in ``folder``."""
    _session.prepare(spark)
    return Ledger(read_tables(spark, folder))


# --- loads and raw tables (read-only forms) ------------------------------------------

def stream_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger(spark, folder).topic_transactions.select(*TRANSACTION_COLUMNS)


def stream_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return ledger(spark, folder).topic_cancellations.select(*CANCELLATION_COLUMNS)


def stream_rates(spark: SparkSession, folder: str) -> DataFrame:
    return ledger(spark, folder).topic_rates.select(*RATE_COLUMNS)


def combined_raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger(spark, folder).raw_transactions


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table, stored by month; refuses to run while the users dimension is empty."""
    lg = ledger(spark, folder)
    C.require_users(lg.users)
    return CT.store_clean_rows(_warehouse(spark, "clean"), lg.clean).select(*CLEAN_COLUMNS)


# --- the seven reports ------------------------------------------------------------------

def hourly_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return M.hourly_distribution(ledger(spark, folder).clean)


def purchases_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return M.purchases_hourly(ledger(spark, folder).clean)


def revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return M.revenue_daily(lg.clean, lg.rates)


def promo_analysis(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    lg = ledger(spark, folder)
    return M.promo_analysis(lg.clean, lg.promo_codes, as_of)


def cancellation_summary(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return M.cancellation_summary(lg.cancellations, lg.clean)


def test_vs_real(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return M.test_vs_real(lg.raw_transactions, lg.users)


def cohort_users(spark: SparkSession, folder: str) -> DataFrame:
    return M.cohort_users(ledger(spark, folder).clean)


# --- rates, base currency and users over time ------------------------------------------------

def closing_rates_daily(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.closing_rates_daily(lg.clean, lg.rates)


def base_currency_amounts(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.base_currency_amounts(lg.clean, lg.rates)


def rate_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    return P.rate_coverage_daily(spark, ledger(spark, folder).rates)


def user_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_first_seen(ledger(spark, folder).clean)


def first_day_flags(spark: SparkSession, folder: str) -> DataFrame:
    return P.first_day_flags(ledger(spark, folder).clean)


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return P.daily_active_users(ledger(spark, folder).clean)


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return P.weekly_cohort_retention(ledger(spark, folder).clean)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_activity_summary(ledger(spark, folder).clean)


def top_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_users_daily(ledger(spark, folder).clean)


def failure_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return P.failure_rate_hourly(ledger(spark, folder).clean)


def cancellation_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.cancellation_rate_daily(lg.clean, lg.cancellations)


def promo_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    return P.promo_usage_daily(ledger(spark, folder).clean)


def expired_promo_uses(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.expired_promo_uses(lg.clean, lg.promo_codes)


def revenue_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    return P.revenue_rolling_7d(revenue_daily(spark, folder))


def currency_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.currency_mix_daily(P.base_rows(lg.clean, lg.rates))


def hourly_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return P.hourly_volume_anomalies(spark, ledger(spark, folder).clean)


# --- cancellations, loads and data quality ----------------------------------------------

def cancellation_latency(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.cancellation_latency(lg.cancellations, lg.clean)


def unmatched_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.unmatched_cancellations(lg.cancellations, lg.clean, lg.raw_transactions)


def slot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return P.slot_inventory(spark, ledger(spark, folder).feeds.slot_transactions)


def batch_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.batch_load_counts(lg.raw_transactions, lg.cancellations, lg.rates)


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return P.ingest_rejects(ledger(spark, folder).rejects)


def cancel_time_parsing(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.cancel_time_parsing(lg.feeds.daily_cancellations, lg.messages)


def id_text_typing(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.id_text_typing(lg.feeds.slot_transactions, R.topic_id_texts(lg.messages))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.late_arrival_profile(lg.feeds.slot_transactions, lg.topic_transactions)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.data_quality_report(lg.raw_transactions, lg.users)


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_id_report(ledger(spark, folder).raw_transactions)


def batch_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return P.batch_stream_reconciliation(ledger(spark, folder).raw_transactions)


def user_directory_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_directory_conflicts(ledger(spark, folder).feeds.user_directory)


def test_account_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.test_account_mismatch(lg.feeds.test_accounts, lg.users)


def guest_and_unknown_daily(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.guest_and_unknown_daily(lg.raw_transactions, lg.users)


def test_share_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return P.test_share_by_weekday(lg.raw_transactions, lg.users)


# --- estimates, identities and learned scores ---------------------------------------------

def daily_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return E.daily_active_users_approx(ledger(spark, folder).clean)


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return E.amount_quantiles_approx(ledger(spark, folder).clean)


def heavy_hitter_users(spark: SparkSession, folder: str) -> DataFrame:
    return E.heavy_hitter_users(ledger(spark, folder).raw_transactions)


def promo_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    return E.promo_reach_approx(ledger(spark, folder).clean)


def audit_sample_daily(spark: SparkSession, folder: str) -> DataFrame:
    return E.audit_sample_daily(ledger(spark, folder).clean, k=50)


def identity_links(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return E.identity_links(lg.feeds.user_directory, lg.raw_transactions)


def fraud_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return L.fraud_risk_scores(lg.clean, spark.read.parquet(f"{folder}/fraud_cancellations.parquet"))


def test_user_detector(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return L.test_user_detector(lg.raw_transactions, lg.users)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    return L.user_segments(ledger(spark, folder).clean)


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    # Transactions without a time are stamped with the epoch, which is no day of business.
    return L.daily_volume_forecast(revenue_daily(spark, folder), history_from="1970-01-02")


# --- changes over time -----------------------------------------------------------------------

def transaction_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.transaction_change_history(ledger(spark, folder).valid_versions)


def report_days_changed(spark: SparkSession, folder: str) -> DataFrame:
    return H.report_days_changed(ledger(spark, folder).valid_versions)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder).store_messages()
    versions = _session.written(lg.valid_versions, "versions")
    return H.revenue_restatements(versions, C.current_versions(versions), lg.rates)


def monthly_revenue_by_source(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return H.monthly_revenue_by_source(lg.valid_versions, lg.clean, lg.rates)


def stream_batch_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return H.stream_batch_lag_daily(lg.file_transactions, lg.topic_transactions)


def promo_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return H.promo_limit_breaches(lg.clean, lg.promo_codes)


# --- refunds and promo codes -----------------------------------------------------------------

def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return EF.refund_reconciliation(lg.cancellations, lg.clean)


def promo_effect(spark: SparkSession, folder: str) -> DataFrame:
    lg = ledger(spark, folder)
    return EF.promo_effect(lg.clean, lg.promo_codes, lg.rates)


# --- jobs that write the warehouse -----------------------------------------------------------
# Each run writes a new warehouse under the session's shared folder and
# returns the table it wrote, read back.

def _warehouse(spark: SparkSession, name: str) -> W.Warehouse:
    _session.prepare(spark)
    return W.Warehouse(spark, _session.fresh_location(spark, name))


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return TS.topic_file_stream(spark, folder, file_glob="topic_messages.parquet")


def users_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "users-load")
    W.users_load(wh, read_tables(spark, folder).user_directory)
    return wh.users()


def test_users_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "test-users-load")
    W.test_users_load(wh, read_tables(spark, folder).test_accounts)
    return wh.test_users()


def promo_codes_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "promo-codes-load")
    W.promo_codes_load(wh, read_tables(spark, folder).promo_catalog)
    return wh.promo_codes()


def slot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "slot-ingest")
    feeds = read_tables(spark, folder)
    W.users_load(wh, feeds.user_directory)
    W.slot_ingest(wh, feeds.slot_transactions)
    return wh.raw_transactions()


def slot_range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the whole horizon as two overlapping ranges, the later one first."""
    wh = _warehouse(spark, "slot-backfill")
    feeds = read_tables(spark, folder)
    W.users_load(wh, feeds.user_directory)
    W.slot_range_backfill(wh, feeds.slot_transactions, "2026-05-10 00:00:00", HORIZON_END)
    W.slot_range_backfill(wh, feeds.slot_transactions, HORIZON_START, "2026-05-15 00:00:00")
    return wh.raw_transactions()


def delivered_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files delivered after the horizon into a new warehouse, and return what became of each line."""
    wh = _warehouse(spark, "delivered-files")
    lines = LN.lines_of_days(spark.read.parquet(f"{folder}/file_lines.parquet"), LN.days_between(DELIVERY_FIRST_DAY, DELIVERY_LAST_DAY))
    DL.load_lines(wh, lines.dropDuplicates(["path", "line_no"]))  # the extract may hold a line twice
    return DL.line_log(wh).select("path", "line_no", "table_name", "batch_key", "record_id", "event_time")


def _with_topic(spark: SparkSession, folder: str, name: str) -> tuple[W.Warehouse, Ledger]:
    """A warehouse with users loaded and the topic ingested as a stream."""
    wh = _warehouse(spark, name)
    feeds = read_tables(spark, folder)
    W.users_load(wh, feeds.user_directory)
    TS.start_ingest(wh, _topic_stream(spark, folder)).awaitTermination()
    return wh, Ledger(feeds)


def cancellations_ingest(spark: SparkSession, folder: str) -> DataFrame:
    wh, lg = _with_topic(spark, folder, "cancellations-ingest")
    W.cancellations_ingest(wh, lg.feeds.daily_cancellations)
    return wh.raw_cancellations().filter(F.col("_source") == SOURCE_FILES)


def rates_ingest(spark: SparkSession, folder: str) -> DataFrame:
    wh, lg = _with_topic(spark, folder, "rates-ingest")
    W.rates_ingest(wh, lg.feeds.daily_rates)
    return wh.raw_rates().filter(F.col("_source") == SOURCE_FILES)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _with_topic(spark, folder, "stream-ingest")
    return TS.routing_log(wh).select("partition_id", "offset_no", "kind", "routed_to")


def topic_backlog_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Take the whole waiting topic in rounds of an eighth of its messages."""
    wh = _warehouse(spark, "topic-catchup")
    feeds = read_tables(spark, folder)
    W.users_load(wh, feeds.user_directory)
    messages = feeds.topic_messages.select("partition_id", "offset_no").distinct().count()
    backlog = wh.path("stream/backlog")
    TS.stage_backlog(feeds.topic_messages, backlog, max(1, -(-messages // 8)))
    TS.start_ingest(wh, TS.topic_file_stream(spark, backlog, max_files_per_trigger=1)).awaitTermination()
    return TS.catchup_report(wh)


def clean_month_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean table by month under a name, and report from that name."""
    wh, lg = _with_topic(spark, folder, "clean-months")
    W.slot_ingest(wh, lg.feeds.slot_transactions)
    return CT.months_held(CT.store_clean(wh))


def valid_transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    wh, lg = _with_topic(spark, folder, "valid-versions")
    W.slot_ingest(wh, lg.feeds.slot_transactions)
    return wh.clean_versions()


def clean_compaction(spark: SparkSession, folder: str) -> DataFrame:
    wh, lg = _with_topic(spark, folder, "clean-compaction")
    W.slot_ingest(wh, lg.feeds.slot_transactions)
    W.compact_clean(wh)
    return wh.clean()


def marts_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wh = _warehouse(spark, "marts-refresh")
    return REF.refresh(wh, read_tables(spark, folder), _topic_stream(spark, folder), as_of)


def changed_days_refresh(spark: SparkSession, folder: str, arrived_until: str = "2026-05-26 00:00:00") -> DataFrame:
    """Store the daily reports as of ``arrived_until``, then take in all later transactions and rewrite the days they change."""
    wh = _warehouse(spark, "changed-days")
    lg = Ledger(read_tables(spark, folder)).store_messages()
    W.users_load(wh, lg.feeds.user_directory)
    W.append_cancellations(wh, lg.cancellations, W.new_load_id("files"))
    W.append_rates(wh, lg.rates, W.new_load_id("files"))
    early = F.col("_loaded_at") <= F.lit(arrived_until).cast("timestamp")
    for rows in (lg.raw_transactions.filter(early), lg.raw_transactions.filter(~early)):
        W.append_transactions(wh, rows, W.new_load_id("files"))
        W.validate_new_loads(wh)
        log = RD.refresh_days(wh)
    return log


# --- live reports from the topic stream ----------------------------------------------------

def stream_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current valid version of every transaction seen on the topic (no file rows)."""
    wh = _warehouse(spark, "stream-latest")
    W.users_load(wh, read_tables(spark, folder).user_directory)
    VS.start_merging(wh, _topic_stream(spark, folder)).awaitTermination()
    return VS.latest_versions(wh)


def stream_health_hourly(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _with_topic(spark, folder, "stream-health")
    return TS.routing_log(wh).groupBy(F.date_trunc("hour", "publish_time").alias("dt"), "routed_to").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("long").alias("bytes"))


def _live_root(spark: SparkSession, name: str) -> str:
    _session.prepare(spark)
    return _session.fresh_location(spark, name)


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = _live_root(spark, "stream-hourly")
    tx = LV.stream_transactions(_topic_stream(spark, folder))
    return LV.run_hourly_counts(tx, root, TOPIC_PARTITIONS, LV.checkpoint_of(root, "hourly"))


def recent_activity_counter(spark: SparkSession, folder: str) -> DataFrame:
    root = _live_root(spark, "recent-activity")
    tx = LV.stream_transactions(_topic_stream(spark, folder))
    out = LV.result_of(root, "recent")
    LV.run_updating(LV.recent_activity(tx), out, LV.checkpoint_of(root, "recent"))
    return LV.latest_rows(spark, out, ["window_start"], LV.RECENT)


def stream_user_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "running-totals")
    W.users_load(wh, read_tables(spark, folder).user_directory)
    tx = LV.stream_transactions(_topic_stream(spark, folder))
    out = LV.result_of(wh.root, "running_totals")
    LV.run_updating(LV.user_running_totals(tx, wh.users()), out, LV.checkpoint_of(wh.root, "running_totals"))
    return LV.latest_rows(spark, out, ["user_id", "currency"], LV.RUNNING_TOTALS)


def stream_publish_lag(spark: SparkSession, folder: str) -> DataFrame:
    root = _live_root(spark, "publish-lag")
    tx = LV.stream_transactions(_topic_stream(spark, folder))
    out = LV.result_of(root, "lag")
    LV.run_updating(LV.publish_lag(tx), out, LV.checkpoint_of(root, "lag"))
    return LV.latest_rows(spark, out, ["dt"], LV.PUBLISH_LAG)


def stream_replay_filter(spark: SparkSession, folder: str) -> DataFrame:
    root = _live_root(spark, "replay-filter")
    out = LV.result_of(root, "replays")
    LV.run_summaries(_topic_stream(spark, folder), LV.text_days, out, LV.checkpoint_of(root, "replays"))
    return LV.without_replays(LV.written_rows(spark, out, LV.REPLAY_DAYS))


# --- SQL access ---------------------------------------------------------------------------------

def register_views(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> list[str]:
    """Register the warehouse tables and the seven reports as temporary views for SQL users.

    Returns the view names.  Each view is a lazy plan over the feeds in
    ``folder``: ``spark.sql("SELECT ... FROM transactions_clean")`` runs
    through the same cleaning rule as the reports.
    """
    lg = ledger(spark, folder)
    tables = {
        "users": lg.users,
        "test_users": lg.test_users,
        "promo_codes": lg.promo_codes,
        "transactions_raw": lg.raw_transactions,
        "cancellations_raw": lg.cancellations,
        "exchange_rates_raw": lg.rates,
        "transactions_clean": lg.clean.select(*CLEAN_COLUMNS),
        "hourly_distribution": M.hourly_distribution(lg.clean),
        "purchases_hourly": M.purchases_hourly(lg.clean),
        "revenue_daily": M.revenue_daily(lg.clean, lg.rates),
        "promo_analysis": M.promo_analysis(lg.clean, lg.promo_codes, as_of),
        "cancellation_summary": M.cancellation_summary(lg.cancellations, lg.clean),
        "test_vs_real": M.test_vs_real(lg.raw_transactions, lg.users),
        "cohort_users": M.cohort_users(lg.clean),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
