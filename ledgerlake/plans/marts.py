"""The seven business reports over the clean, raw and rate tables.

Each report is a function of DataFrames and returns its rows in the order a
dashboard shows them (time first, ties broken by the remaining keys); the
sort runs on the small aggregated result.  Filters are applied after the
current version is chosen (a later negative purchase still replaces an earlier
positive one), and every report aggregates before it joins, so shuffles carry
per-group totals rather than transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import base_factor, percent, round_half_even, signed_amount
from ledgerlake.functions.times import hours_crossed
from ledgerlake.operators.asof import carry_forward_by_day

EPOCH = "1970-01-01 00:00:00"


def _hour(c: str = "created_at"):
    return F.date_trunc("hour", F.col(c)).alias("dt")


def _date(c: str = "created_at"):
    return F.to_date(F.col(c)).alias("date")


def _total(c: str = "amount"):
    return F.sum(F.col(c).cast("long"))


def hourly_distribution(clean: DataFrame) -> DataFrame:
    """Count and native sum per hour, type and currency; negative amounts only for transfers."""
    rows = clean.filter((F.col("amount") >= 0) | (F.col("transaction_type") == "transfer"))
    return rows.groupBy(_hour(), "transaction_type", "currency").agg(
        F.count(F.lit(1)).alias("tx_count"), _total().alias("total_amount")
    ).orderBy("dt", "transaction_type", "currency")


def completed_purchases(clean: DataFrame) -> DataFrame:
    """Completed purchases with a positive amount."""
    return clean.filter(
        (F.col("transaction_type") == "purchase")
        & (F.col("status") == "completed")
        & (F.col("amount") > 0)
    )


def purchases_hourly(clean: DataFrame) -> DataFrame:
    """Count and native sum of completed positive purchases per hour and currency."""
    return completed_purchases(clean).groupBy(_hour(), "currency").agg(
        F.count(F.lit(1)).alias("tx_count"), _total().alias("total_amount")).orderBy("dt", "currency")


def revenue_rows(clean: DataFrame) -> DataFrame:
    """Completed purchases and refunds, except negative purchases."""
    return clean.filter(
        (F.col("status") == "completed")
        & F.col("transaction_type").isin("purchase", "refund")
        & ~((F.col("transaction_type") == "purchase") & (F.col("amount") < 0))
    )


def closing_rates(dates: DataFrame, rates: DataFrame) -> DataFrame:
    """The rate row in force at the close of each date, carried over days without updates.

    ``dates`` has a ``date`` column.  The winner on a day is the greatest
    rate_timestamp dated on or before it; ties go to the greater update_id
    (null lowest), then the greater rates.  Both rates come from that one row.
    """
    in_force = carry_forward_by_day(
        dates,
        rates,
        day_of=F.to_date(F.col("rate_timestamp")),
        order=["rate_timestamp", "update_id", "rate_tgrk_punk", "rate_tgrk_rub"],
    )
    return in_force.select("date", "update_id", "rate_timestamp", "rate_tgrk_punk", "rate_tgrk_rub")


def _ordered_sum(terms):
    """Sum a per-group list of (currency, term) in currency order, skipping nulls.

    A day holds a handful of currency terms; adding them in a fixed order keeps
    the rounded result independent of partitioning.
    """
    ordered = F.array_sort(terms)
    return F.aggregate(
        ordered,
        F.lit(None).cast("double"),
        lambda acc, x: F.when(x["term"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x["term"]),
    )


def revenue_daily(clean: DataFrame, rates: DataFrame, *also_by: str) -> DataFrame:
    """Daily revenue in TGRK: purchases minus refunds at the day's closing rate, rounded once.

    ``also_by`` names further columns to report by.
    """
    per_currency = revenue_rows(clean).groupBy(_date(), *also_by, "currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(signed_amount(F.col("transaction_type"), F.col("amount"))).alias("s"),
    )
    closing = closing_rates(per_currency.select("date").distinct(), rates)
    converted = per_currency.join(F.broadcast(closing), "date", "left").withColumn(
        "term",
        F.col("s").cast("double") * base_factor(F.col("currency"), F.col("rate_tgrk_punk"), F.col("rate_tgrk_rub")),
    )
    return converted.groupBy("date", *also_by).agg(
        F.sum("n").cast("long").alias("tx_count"),
        round_half_even(_ordered_sum(F.collect_list(F.struct("currency", "term"))), 2).alias("revenue_tgrk"),
    ).orderBy("date", *also_by)


def promo_analysis(clean: DataFrame, promo_codes: DataFrame, as_of: str | dt.date,
                   unused_count: int = 0) -> DataFrame:
    """Per promo code: completed uses against its limit, usage percentage, expiry and over-limit flags.

    Uses are counted per code first; the left join then keeps unused codes
    and ignores ids that are not in the catalog.  An unused code counts
    ``unused_count`` uses: 0 by default, 1 to reproduce dashboards that
    counted the empty match of an unused code as one use.
    """
    uses = (
        clean.filter((F.col("status") == "completed") & F.col("promo_code_id").isNotNull())
        .groupBy("promo_code_id")
        .agg(F.count(F.lit(1)).alias("actual_uses"))
    )
    as_of_date = F.lit(str(as_of)).cast("date")
    out = promo_codes.join(uses, "promo_code_id", "left").withColumn(
        "actual_uses", F.coalesce(F.col("actual_uses"), F.lit(unused_count)).cast("long"))
    return out.select(
        "promo_code_id",
        "code",
        "max_uses",
        "expiry_date",
        "actual_uses",
        percent(F.col("actual_uses"), F.col("max_uses"), 1).alias("usage_pct"),
        F.coalesce((F.col("expiry_date") < as_of_date).cast("int"), F.lit(0)).alias("is_expired"),
        (F.col("actual_uses") > F.col("max_uses")).cast("int").alias("is_over_limit"),
    ).orderBy(F.col("actual_uses").desc(), "promo_code_id")


def match_cancellations(cancellations: DataFrame, clean: DataFrame) -> DataFrame:
    """Each cancellation with the created_at of its clean transaction (null when none)."""
    txs = clean.select(
        F.col("transaction_id").alias("original_transaction_id"),
        F.col("created_at"),
        F.lit(1).alias("matched"),
    )
    return cancellations.join(txs, "original_transaction_id", "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(0)))


def cancellation_hours(matched: DataFrame):
    """Hours from transaction to cancellation, for matched rows after the epoch and not early."""
    ok = (
        (F.col("matched") == 1)
        & (F.col("created_at") > F.lit(EPOCH).cast("timestamp"))
        & (F.col("created_at") <= F.col("cancelled_at"))
    )
    return F.when(ok, hours_crossed(F.col("created_at"), F.col("cancelled_at")))


def cancellation_summary(cancellations: DataFrame, clean: DataFrame) -> DataFrame:
    """Per cancellation day and reason: count, refunds and mean hours to cancel."""
    matched = match_cancellations(cancellations, clean)
    return matched.groupBy(_date("cancelled_at"), "reason").agg(
        F.count(F.lit(1)).alias("cancel_count"),
        _total("refund_amount").alias("total_refund"),
        round_half_even(F.avg(cancellation_hours(matched)), 1).alias("avg_hours_to_cancel"),
    ).orderBy("date", F.col("cancel_count").desc(), "reason")


def test_vs_real(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Raw traffic of known users per day, test flag, type and status.

    Rows are first totalled per (user, day, type, status), which collapses a
    heavy user's rows before the join to users; the join then carries totals.
    """
    per_user = raw.filter(F.col("user_id").isNotNull()).groupBy(
        "user_id", _date(), "transaction_type", "status"
    ).agg(F.count(F.lit(1)).alias("n"), _total().alias("s"))
    flagged = per_user.join(users.select("user_id", F.col("is_test_user").alias("is_test")), "user_id")
    return flagged.groupBy("date", "is_test", "transaction_type", "status").agg(
        F.sum("n").cast("long").alias("tx_count"), F.sum("s").cast("long").alias("total_amount")
    ).orderBy("date", "is_test", "transaction_type", "status")


def user_days(clean: DataFrame) -> DataFrame:
    """Clean rows per (user, day) with the user's first active day.

    The first day is the minimum over the user's day rows, a window over at
    most one row per user and day.
    """
    daily = clean.groupBy("user_id", _date()).agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_at_day"))
    w = Window.partitionBy("user_id")
    return daily.withColumn("first_date", F.min("date").over(w)).withColumn(
        "first_seen", F.min("first_at_day").over(w))


def cohort_users(clean: DataFrame, unit: str = "transactions") -> DataFrame:
    """Per day, clean activity on the user's first active day versus later days.

    With ``unit="transactions"`` (the default) both columns count clean
    transactions; with ``unit="users"`` they count distinct users instead.
    """
    if unit not in ("transactions", "users"):
        raise ValueError(f"unit must be 'transactions' or 'users', not {unit!r}")
    days = user_days(clean)
    is_new = F.col("date") == F.col("first_date")
    weight = F.col("n") if unit == "transactions" else F.lit(1)
    return days.groupBy("date").agg(
        F.sum(F.when(is_new, weight).otherwise(F.lit(0))).cast("long").alias("new_users"),
        F.sum(F.when(is_new, F.lit(0)).otherwise(weight)).cast("long").alias("returning_users"),
    ).orderBy("date")
