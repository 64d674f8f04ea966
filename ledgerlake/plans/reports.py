"""Operational and business reports beyond the seven core ones.

Like the core reports these are functions of DataFrames.  They aggregate
first (per user-day, per transaction, per slot) and join the small results, so
a user or id holding a large share of rows is reduced by map-side partial
aggregation before any shuffle, and windows only run over day- or hour-level
rows whose count is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ids import test_flag, uint32_id
from ledgerlake.functions.money import base_factor, percent, round_half_even, signed_amount
from ledgerlake.functions.times import hours_crossed, iso_weekday, slot_arrival, slot_start, week_start
from ledgerlake.plans import marts as M
from ledgerlake.schemas import (
    HORIZON_FIRST_DAY,
    HORIZON_LAST_DAY,
    HORIZON_START,
    KNOWN_CURRENCIES,
    SLOT_MINUTES,
    SOURCE_FILES,
    SOURCE_TOPIC,
)

def _epoch_ts() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp")
HORIZON_SLOTS = 30 * 24 * 60 // SLOT_MINUTES
HORIZON_HOURS = 30 * 24


def _date(c: str = "created_at") -> Column:
    return F.to_date(F.col(c))


def _count() -> Column:
    return F.count(F.lit(1))


# --- rates and base currency -------------------------------------------------------------

def closing_rates_daily(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """For each date with clean rows, the rate update in force at the day's close."""
    dates = clean.select(_date().alias("date")).distinct()
    return M.closing_rates(dates, rates)


def base_rows(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Clean rows with date, signed amount and the day's conversion factor to TGRK.

    The closing rates hold one row per calendar day, so they are broadcast.
    """
    rows = clean.select(
        "transaction_id", _date().alias("date"), "currency", "status",
        signed_amount(F.col("transaction_type"), F.col("amount")).alias("signed_amount"),
    )
    closing = closing_rates_daily(clean, rates)
    joined = rows.join(F.broadcast(closing), "date", "left")
    factor = base_factor(F.col("currency"), F.col("rate_tgrk_punk"), F.col("rate_tgrk_rub"))
    return joined.select("transaction_id", "date", "currency", "status", "signed_amount", factor.alias("factor"))


def base_currency_amounts(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Every clean row with its signed amount and its value in TGRK at the day's closing rate."""
    return base_rows(clean, rates).select(
        "transaction_id", "date", "currency", "signed_amount",
        (F.col("signed_amount").cast("double") * F.col("factor")).alias("amount_tgrk"),
    )


def rate_coverage_daily(spark, rates: DataFrame,
                        first_day: str = HORIZON_FIRST_DAY, last_day: str = HORIZON_LAST_DAY) -> DataFrame:
    """Per calendar day: updates that arrived, the closing rate row, and gap and zero-quote flags."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("date"))
    updates = (
        rates.filter(F.col("update_id").isNotNull())
        .groupBy(_date("rate_timestamp").alias("date"))
        .agg(F.countDistinct("update_id").alias("updates"))
    )
    closing = M.closing_rates(days, rates)
    out = days.join(F.broadcast(updates), "date", "left").join(F.broadcast(closing), "date", "left")
    has_row = F.col("rate_timestamp").isNotNull()
    return out.select(
        "date",
        F.coalesce(F.col("updates"), F.lit(0)).cast("long").alias("updates"),
        F.col("update_id").alias("closing_update_id"),
        "rate_tgrk_punk",
        "rate_tgrk_rub",
        ((F.coalesce(F.col("updates"), F.lit(0)) == 0) & has_row).cast("int").alias("carried"),
        F.coalesce((F.col("rate_tgrk_punk") == 0.0) | (F.col("rate_tgrk_rub") == 0.0), F.lit(False))
        .cast("int").alias("zero_quote"),
    )


# --- users over time -------------------------------------------------------------------------

def user_first_seen(clean: DataFrame) -> DataFrame:
    """Per clean user: first transaction time and day, row count and rows on the first day."""
    daily = clean.groupBy("user_id", _date().alias("date")).agg(
        _count().alias("n"), F.min("created_at").alias("first_at"))
    return daily.groupBy("user_id").agg(
        F.min("first_at").alias("first_seen"),
        F.min("date").alias("first_date"),
        F.sum("n").cast("long").alias("tx_count"),
        F.min_by("n", "date").cast("long").alias("tx_on_first_date"),
    )


def first_day_flags(clean: DataFrame) -> DataFrame:
    """Every clean row flagged 1 when it falls on its user's first active day.

    The per-user first day is joined back by user_id; adaptive execution
    broadcasts it when small and splits a heavy user's rows otherwise.
    """
    firsts = clean.groupBy("user_id").agg(F.to_date(F.min("created_at")).alias("first_date"))
    return clean.select("transaction_id", "user_id", "created_at").join(firsts, "user_id").select(
        "transaction_id", "user_id", "created_at",
        (_date() == F.col("first_date")).cast("int").alias("is_new"),
    )


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Per day: distinct active users, users first seen that day, and clean rows."""
    days = M.user_days(clean)
    return days.groupBy("date").agg(
        _count().alias("active_users"),
        F.count(F.when(F.col("date") == F.col("first_date"), F.lit(1))).alias("new_users"),
        F.sum("n").cast("long").alias("tx_count"),
    )


def weekly_cohort_retention(clean: DataFrame) -> DataFrame:
    """Weekly cohorts by first clean transaction, and their active users per following week."""
    days = M.user_days(clean)
    weeks = days.select(
        "user_id", week_start(F.col("date")).alias("week"), week_start(F.col("first_date")).alias("cohort_week")
    ).distinct()
    sizes = weeks.select("user_id", "cohort_week").distinct().groupBy("cohort_week").agg(
        _count().alias("cohort_size"))
    active = weeks.groupBy("cohort_week", "week").agg(_count().alias("active_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int").alias("week_offset"),
        F.col("active_users").cast("long"),
        F.col("cohort_size").cast("long"),
    )


def user_activity_summary(clean: DataFrame) -> DataFrame:
    """Per user and currency: counts, purchase and refund totals, first and last transaction."""
    completed = F.col("status") == "completed"
    purchase = completed & (F.col("transaction_type") == "purchase") & (F.col("amount") > 0)
    refund = completed & (F.col("transaction_type") == "refund")
    amount = F.col("amount").cast("long")
    return clean.groupBy("user_id", "currency").agg(
        _count().alias("tx_count"),
        F.count(F.when(completed, F.lit(1))).alias("completed_count"),
        F.coalesce(F.sum(F.when(purchase, amount)), F.lit(0)).cast("long").alias("purchase_total"),
        F.coalesce(F.sum(F.when(refund, amount)), F.lit(0)).cast("long").alias("refund_total"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def top_users_daily(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each day's k most active users by clean rows, ties to the smaller user_id.

    ``row_number() <= k`` plans as a window group limit, which keeps k rows
    per day inside each partition before the shuffle.
    """
    per_user = clean.groupBy(_date().alias("date"), "user_id").agg(_count().alias("tx_count"))
    totals = clean.groupBy(_date().alias("date")).agg(_count().alias("_total"))
    w = Window.partitionBy("date").orderBy(F.col("tx_count").desc(), F.col("user_id").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.join(F.broadcast(totals), "date").select(
        "date", F.col("rank").cast("int"), "user_id", "tx_count",
        (F.col("tx_count") / F.col("_total")).cast("double").alias("share"),
    )


# --- hourly and daily business views ---------------------------------------------------------

def failure_rate_hourly(clean: DataFrame) -> DataFrame:
    """Per hour and type: clean rows, failed rows and the failure percentage."""
    return clean.groupBy(F.date_trunc("hour", F.col("created_at")).alias("dt"), "transaction_type").agg(
        _count().alias("tx_count"),
        F.count(F.when(F.col("status") == "failed", F.lit(1))).alias("failed_count"),
    ).withColumn("failed_pct", percent(F.col("failed_count"), F.col("tx_count"), 2))


def cancellation_rate_daily(clean: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per day: clean rows, those cancelled at least once, and the cancellation percentage."""
    cancelled = cancellations.select(
        F.col("original_transaction_id").alias("transaction_id")).distinct().withColumn("_c", F.lit(1))
    flagged = clean.select("transaction_id", "created_at").join(cancelled, "transaction_id", "left")
    return flagged.groupBy(_date().alias("date")).agg(
        _count().alias("tx_count"),
        F.count(F.col("_c")).alias("cancelled_count"),
    ).withColumn("cancel_pct", percent(F.col("cancelled_count"), F.col("tx_count"), 2))


def promo_usage_daily(clean: DataFrame) -> DataFrame:
    """Per day and promo code: completed uses, distinct users and amount."""
    uses = clean.filter((F.col("status") == "completed") & F.col("promo_code_id").isNotNull())
    return uses.groupBy(_date().alias("date"), "promo_code_id").agg(
        _count().alias("uses"),
        F.countDistinct("user_id").alias("users"),
        F.sum(F.col("amount").cast("long")).alias("amount"),
    )


def expired_promo_uses(clean: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Per promo code: completed uses made after its expiry date."""
    per_user_day = (
        clean.filter((F.col("status") == "completed") & F.col("promo_code_id").isNotNull())
        .groupBy("promo_code_id", _date().alias("date"), "user_id")
        .agg(_count().alias("n"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    )
    codes = promo_codes.filter(F.col("expiry_date").isNotNull()).select("promo_code_id", "expiry_date")
    late = per_user_day.join(codes, "promo_code_id").filter(F.col("expiry_date") < F.col("date"))
    return late.groupBy("promo_code_id", "expiry_date").agg(
        F.sum("n").cast("long").alias("late_uses"),
        F.countDistinct("user_id").alias("late_users"),
        F.min("first_at").alias("first_late_use"),
        F.max("last_at").alias("last_late_use"),
    )


def revenue_rolling_7d(revenue: DataFrame) -> DataFrame:
    """Trailing seven calendar days of daily revenue, one row per revenue day.

    The window runs over one row per day (bounded by the calendar).
    """
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return revenue.select(
        "date",
        round_half_even(F.sum("revenue_tgrk").over(w), 2).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
        F.sum("tx_count").over(w).cast("long").alias("tx_count_7d"),
    )


def currency_mix_daily(base: DataFrame) -> DataFrame:
    """Daily mix of currencies among completed clean rows: counts, shares, native and TGRK sums.

    ``base`` comes from :func:`base_rows`.  Within a day and currency the
    conversion factor is one value, so the TGRK total is the exact integer
    total times that factor, independent of summation order.
    """
    per = base.filter(F.col("status") == "completed").groupBy("date", "currency").agg(
        _count().alias("tx_count"),
        F.sum("signed_amount").cast("long").alias("native_total"),
        F.max("factor").alias("_factor"),
    )
    w = Window.partitionBy("date")
    return per.select(
        "date", "currency", "tx_count",
        (F.col("tx_count") / F.sum("tx_count").over(w)).cast("double").alias("share"),
        "native_total",
        round_half_even(F.col("native_total").cast("double") * F.col("_factor"), 2).alias("tgrk_total"),
    )


def hourly_volume_anomalies(spark, clean: DataFrame, start: str = HORIZON_START,
                            hours: int = HORIZON_HOURS, threshold: float = 3.0) -> DataFrame:
    """Hours whose clean count departs from the usual count for that hour of the week.

    Each hour of the range gets its count (0 allowed); mean and sample
    standard deviation are taken per (weekday, hour) over the range.
    """
    calendar = spark.range(hours).select(
        (F.lit(start).cast("timestamp") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("dt"))
    counts = clean.groupBy(F.date_trunc("hour", F.col("created_at")).alias("dt")).agg(_count().alias("n"))
    hourly = calendar.join(counts, "dt", "left").select(
        "dt", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("tx_count"))
    w = Window.partitionBy(iso_weekday(F.col("dt")), F.hour("dt"))
    stats = hourly.select(
        "dt", "tx_count",
        F.avg("tx_count").over(w).alias("mean"),
        F.stddev_samp("tx_count").over(w).alias("stdev"),
    )
    z = F.when(F.col("stdev") != 0, (F.col("tx_count") - F.col("mean")) / F.col("stdev"))
    return stats.select(
        "dt", "tx_count", "mean", "stdev", z.alias("z"),
        F.coalesce((F.abs(z) > threshold).cast("int"), F.lit(0)).alias("anomaly"),
    )


# --- cancellations ---------------------------------------------------------------------------

def cancellation_latency(cancellations: DataFrame, clean: DataFrame) -> DataFrame:
    """Each raw cancellation with its matched transaction time and hours to cancel."""
    m = M.match_cancellations(cancellations, clean)
    matched = F.col("matched") == 1
    ok = matched & (F.col("created_at") > _epoch_ts()) & (F.col("cancelled_at") >= F.col("created_at"))
    return m.select(
        "cancellation_id", "original_transaction_id", "reason", "cancelled_at", "created_at",
        F.col("matched").cast("int"),
        F.when(ok, hours_crossed(F.col("created_at"), F.col("cancelled_at"))).cast("long").alias("hours_to_cancel"),
        (matched & (F.col("cancelled_at") < F.col("created_at"))).cast("int").alias("early"),
    ).withColumn("early", F.coalesce(F.col("early"), F.lit(0)))


def unmatched_cancellations(cancellations: DataFrame, clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw cancellations whose transaction is not in the clean table, and whether it exists raw."""
    clean_ids = clean.select(F.col("transaction_id").alias("original_transaction_id"))
    raw_ids = raw.select(F.col("transaction_id").alias("original_transaction_id")).distinct().withColumn(
        "in_raw", F.lit(1))
    missing = cancellations.join(clean_ids, "original_transaction_id", "left_anti")
    return missing.join(raw_ids, "original_transaction_id", "left").select(
        "cancellation_id", "original_transaction_id", "reason", "cancelled_at", "refund_amount", "_source",
        F.coalesce(F.col("in_raw"), F.lit(0)).cast("int").alias("in_raw"),
    )


# --- loads and lineage -----------------------------------------------------------------------

def slot_inventory(spark, slot_rows: DataFrame, start: str = HORIZON_START,
                   slots: int = HORIZON_SLOTS) -> DataFrame:
    """Every 10-minute slot of the horizon with its file's row, id and late-row counts."""
    calendar = spark.range(slots).select(
        (F.lit(start).cast("timestamp") + F.make_dt_interval(mins=(F.col("id") * SLOT_MINUTES).cast("int")))
        .alias("slot_start"))
    start_col = slot_start(F.col("slot_day"), F.col("slot"))
    created = F.col("created_at")
    per_slot = slot_rows.groupBy(start_col.alias("slot_start")).agg(
        _count().alias("file_rows"),
        F.countDistinct("transaction_id").alias("distinct_ids"),
        F.count(F.when(created.isNotNull() & (created > 0)
                       & (F.timestamp_seconds(created) < start_col), F.lit(1))).alias("late_rows"),
    )
    out = calendar.join(per_slot, "slot_start", "left")
    return out.select(
        F.date_format("slot_start", "yyyy-MM-dd_HH-mm").alias("batch_id"),
        "slot_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("file_rows", "distinct_ids", "late_rows")],
    )


def batch_load_counts(raw: DataFrame, cancellations: DataFrame, rates: DataFrame) -> DataFrame:
    """Raw rows per loaded batch and source in each raw table."""
    tx = raw.select(F.lit("transactions_raw").alias("table_name"), F.col("_batch_id").alias("batch_key"),
                    F.col("_source").alias("source"))
    cx = cancellations.select(F.lit("cancellations_raw").alias("table_name"),
                              F.date_format("_batch_date", "yyyy-MM-dd").alias("batch_key"),
                              F.col("_source").alias("source"))
    rx = rates.select(F.lit("exchange_rates_raw").alias("table_name"),
                      F.date_format("_batch_date", "yyyy-MM-dd").alias("batch_key"),
                      F.col("_source").alias("source"))
    return tx.unionByName(cx).unionByName(rx).groupBy("table_name", "batch_key", "source").agg(
        _count().alias("row_count"))


def ingest_rejects(rejects: DataFrame) -> DataFrame:
    """Every rejected topic message and cancellation file row, with its text and reason."""
    return rejects


def cancel_time_parsing(file_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Each distinct cancellation time text from files and topic, with the instant it denotes."""
    from ledgerlake.functions.times import parse_cancel_time

    texts = file_rows.select(F.col("cancelled_at").alias("cancelled_at_text")).unionByName(
        messages.filter(F.col("kind") == "cancellation").select(F.col("cancel_text").alias("cancelled_at_text"))
    ).filter(F.col("cancelled_at_text").isNotNull()).distinct()
    return texts.select("cancelled_at_text", parse_cancel_time(F.col("cancelled_at_text")).alias("parsed"))


def id_text_typing(slot_rows: DataFrame, topic_id_texts: DataFrame) -> DataFrame:
    """Each distinct (field, text) of user and promo ids, typed as a 32-bit unsigned id or null.

    ``topic_id_texts`` has ``user_id`` and ``promo_code_id`` as text, one row
    per transaction message.
    """
    def fields(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(
            F.struct(F.lit("user_id").alias("field"), F.col("user_id").cast("string").alias("text")),
            F.struct(F.lit("promo_code_id").alias("field"), F.col("promo_code_id").cast("string").alias("text")),
        )).alias("p")).select("p.field", "p.text")

    pairs = fields(slot_rows).unionByName(fields(topic_id_texts)).distinct()
    return pairs.select("field", "text", uint32_id(F.col("text")).alias("id"))


def late_arrival_profile(slot_rows: DataFrame, topic_tx: DataFrame) -> DataFrame:
    """Per source and arrival day: rows, late rows (over 10 minutes), very late (over 3 days), max delay."""
    file_delay = slot_rows.filter(F.col("created_at").isNotNull() & (F.col("created_at") != 0)).select(
        F.lit("file").alias("source"),
        F.to_date(slot_start(F.col("slot_day"), F.col("slot"))).alias("arrival_date"),
        (F.unix_seconds(slot_arrival(F.col("slot_day"), F.col("slot"))) - F.col("created_at"))
        .cast("double").alias("delay"),
    )
    topic_delay = topic_tx.filter(F.col("created_at") != _epoch_ts()).select(
        F.lit("topic").alias("source"),
        F.to_date("_loaded_at").alias("arrival_date"),
        ((F.unix_micros("_loaded_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("delay"),
    )
    return file_delay.unionByName(topic_delay).groupBy("source", "arrival_date").agg(
        _count().alias("rows"),
        F.count(F.when(F.col("delay") > 600, F.lit(1))).alias("late_rows"),
        F.count(F.when(F.col("delay") > 3 * 86400, F.lit(1))).alias("very_late_rows"),
        F.floor(F.max("delay")).cast("long").alias("max_delay_s"),
    )


# --- data quality --------------------------------------------------------------------------

QUALITY_RULES = [
    "no_user", "empty_field", "zero_amount", "negative_amount", "unknown_user",
    "test_user", "unknown_currency", "repeated_id", "valid",
]


def data_quality_report(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Raw transaction rows breaking each cleaning rule, with shares and a split by source.

    Rows are first counted per (user, source, rule flags), so the join to
    users carries one row per combination rather than every transaction.
    ``repeated_id`` counts rows beyond the first arrival of each id; the
    first arrival is the earliest ``_loaded_at``, then source.
    """
    flags = raw.select(
        "user_id", "_source",
        F.col("user_id").isNull().alias("no_user"),
        ((F.col("user_uuid") == "") | (F.col("currency") == "") | (F.col("transaction_type") == "")
         | (F.col("status") == "")).alias("empty_field"),
        (F.col("amount") == 0).alias("zero_amount"),
        (F.col("amount") < 0).alias("negative_amount"),
        (~F.col("currency").isin(*KNOWN_CURRENCIES)).alias("unknown_currency"),
    )
    keys = ["user_id", "_source", "no_user", "empty_field", "zero_amount", "negative_amount", "unknown_currency"]
    grouped = flags.groupBy(*keys).agg(_count().alias("n"))
    u = users.select("user_id", F.col("is_test_user").alias("_flag"))
    with_users = grouped.join(u, "user_id", "left")
    known = F.col("_flag").isNotNull()
    rules = {
        "no_user": F.col("no_user"),
        "empty_field": F.col("empty_field"),
        "zero_amount": F.col("zero_amount"),
        "negative_amount": F.col("negative_amount"),
        "unknown_user": ~F.col("no_user") & ~known,
        "test_user": known & (F.col("_flag") == 1),
        "unknown_currency": F.col("unknown_currency"),
        "valid": ~F.col("no_user") & ~F.col("empty_field") & ~F.col("zero_amount") & known & (F.col("_flag") == 0),
    }
    batch = F.col("_source") == SOURCE_FILES
    stream = F.col("_source") == SOURCE_TOPIC
    aggs = [F.sum("n").alias("_total")]
    for name, cond in rules.items():
        aggs += [
            F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(f"{name}__all"),
            F.sum(F.when(cond & batch, F.col("n")).otherwise(0)).alias(f"{name}__batch"),
            F.sum(F.when(cond & stream, F.col("n")).otherwise(0)).alias(f"{name}__stream"),
        ]
    totals = with_users.agg(*aggs)

    per_id = raw.groupBy("transaction_id").agg(
        _count().alias("n"),
        F.count(F.when(batch, F.lit(1))).alias("nb"),
        F.count(F.when(stream, F.lit(1))).alias("ns"),
        F.min(F.struct("_loaded_at", "_source")).alias("first"),
    )
    repeats = per_id.agg(
        F.sum("n").alias("_total"),
        F.sum(F.col("n") - 1).alias("repeated_id__all"),
        F.sum(F.col("nb") - F.when(F.col("first._source") == SOURCE_FILES, 1).otherwise(0)).alias("repeated_id__batch"),
        F.sum(F.col("ns") - F.when(F.col("first._source") == SOURCE_TOPIC, 1).otherwise(0)).alias("repeated_id__stream"),
    )

    def rule_rows(totals_row: DataFrame, names: list[str]) -> DataFrame:
        rows = F.explode(F.array(*[
            F.struct(
                F.lit(name).alias("rule"),
                F.coalesce(F.col(f"{name}__all"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.col(f"{name}__batch"), F.lit(0)).cast("long").alias("per_source_batch"),
                F.coalesce(F.col(f"{name}__stream"), F.lit(0)).cast("long").alias("per_source_stream"),
            )
            for name in names
        ])).alias("r")
        return totals_row.select(F.col("_total"), rows).select(
            "r.rule", "r.row_count",
            (F.col("r.row_count") / F.col("_total")).cast("double").alias("share"),
            "r.per_source_batch", "r.per_source_stream",
        )

    return rule_rows(totals, list(rules)).unionByName(rule_rows(repeats, ["repeated_id"]))


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Transaction ids shared by different transactions (distinct user and time pairs)."""
    pairs = raw.groupBy("transaction_id", "user_id", "created_at").agg(_count().alias("n"))
    return pairs.groupBy("transaction_id").agg(
        _count().alias("pairs"),
        F.sum("n").cast("long").alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    ).filter(F.col("pairs") >= 2)


RECONCILE_FROM = "2026-04-30 00:00:00"
TUPLE_COLUMNS = ["user_id", "user_uuid", "amount", "currency", "transaction_type", "promo_code_id",
                 "status", "created_at"]


def batch_stream_reconciliation(raw: DataFrame, since: str = RECONCILE_FROM) -> DataFrame:
    """Per transaction id since the topic began: file and topic copies, presence and content match."""
    rows = raw.filter(F.col("created_at") >= F.lit(since).cast("timestamp"))
    is_file = (F.col("_source") == SOURCE_FILES).cast("long")
    per_tuple = rows.groupBy("transaction_id", *TUPLE_COLUMNS).agg(
        F.sum(is_file).alias("f"), F.sum(1 - is_file).alias("t"))
    per_id = per_tuple.groupBy("transaction_id").agg(
        F.sum("f").cast("long").alias("file_rows"),
        F.sum("t").cast("long").alias("topic_rows"),
        F.max(((F.col("f") == 0) | (F.col("t") == 0)).cast("int")).alias("_one_sided"),
    )
    presence = (F.when((F.col("file_rows") > 0) & (F.col("topic_rows") > 0), F.lit("both"))
                .when(F.col("file_rows") > 0, F.lit("file_only")).otherwise(F.lit("topic_only")))
    return per_id.select(
        "transaction_id", "file_rows", "topic_rows", presence.alias("presence"),
        F.when(presence == "both", F.col("_one_sided")).otherwise(F.lit(0)).cast("int").alias("differs"),
    )


def user_directory_conflicts(user_rows: DataFrame) -> DataFrame:
    """Users whose reference rows disagree, with counts of the versions found."""
    typed = user_rows.select("user_id", "user_uuid", test_flag(F.col("is_test_user")).alias("flag"))
    return typed.groupBy("user_id").agg(
        F.countDistinct(F.struct("user_uuid", "flag")).alias("versions"),
        F.countDistinct("user_uuid").alias("uuids"),
        F.countDistinct(F.lower("user_uuid")).alias("uuids_folded"),
        F.countDistinct("flag").alias("flags"),
        _count().alias("rows"),
    ).filter(F.col("versions") >= 2)


def test_account_mismatch(test_users: DataFrame, users: DataFrame) -> DataFrame:
    """UUIDs where the test-account list and the users' test flags disagree (compared folded)."""
    listed = test_users.select(F.lower(F.trim("test_user_uuid")).alias("uuid")).distinct().withColumn(
        "in_list", F.lit(1))
    owners = users.filter(F.col("user_uuid").isNotNull()).groupBy(
        F.lower(F.trim("user_uuid")).alias("uuid")).agg(
        F.min(F.struct("user_id", "is_test_user")).alias("_u"))
    both = listed.join(owners, "uuid", "full")
    in_list = F.coalesce(F.col("in_list"), F.lit(0))
    flag = F.col("_u.is_test_user")
    mismatch = ((in_list == 1) & (flag.isNull() | (flag == 0))) | ((flag == 1) & (in_list == 0))
    return both.filter(mismatch).select(
        "uuid", in_list.cast("int").alias("in_list"),
        F.col("_u.user_id").alias("user_id"), flag.cast("int").alias("user_flag"))


def guest_and_unknown_daily(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Daily raw traffic of guests (no readable user id) and of ids that are no known user.

    Guests are split off before the join, so the null key never reaches a shuffle.
    """
    guests = raw.filter(F.col("user_id").isNull()).withColumn("category", F.lit("guest"))
    unknown = raw.filter(F.col("user_id").isNotNull()).join(
        users.select("user_id"), "user_id", "left_anti").withColumn("category", F.lit("unknown"))
    both = guests.select("created_at", "category", "amount", "transaction_id").unionByName(
        unknown.select("created_at", "category", "amount", "transaction_id"))
    return both.groupBy(_date().alias("date"), "category").agg(
        _count().alias("rows"),
        F.sum(F.col("amount").cast("long")).alias("amount"),
        F.countDistinct("transaction_id").alias("distinct_ids"),
    )


def test_share_by_weekday(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Share of test-user rows among known users' raw rows per ISO weekday."""
    per_user = raw.filter(F.col("user_id").isNotNull()).groupBy(
        "user_id", iso_weekday(F.col("created_at")).alias("weekday")).agg(_count().alias("n"))
    joined = per_user.join(users.select("user_id", "is_test_user"), "user_id")
    return joined.groupBy("weekday").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("is_test_user") == 1, F.col("n")).otherwise(0)).cast("long").alias("test_rows"),
    ).withColumn("test_share", (F.col("test_rows") / F.col("rows")).cast("double"))
