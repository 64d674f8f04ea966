"""What came of cancellations and promo codes: refunds against payments, and spending around a code's first use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import base_factor
from ledgerlake.plans import marts as M
from ledgerlake.plans import reports as P


def refund_reconciliation(cancellations: DataFrame, clean: DataFrame) -> DataFrame:
    """Refunds of each cancelled transaction against what was paid for it.

    Files and topic repeat cancellations, so equal ones count once.  They are summed
    per transaction before the join, which then has one row at most on either side.
    """
    once = cancellations.filter("original_transaction_id != 0").select("original_transaction_id", "reason", "cancelled_at", "refund_amount").distinct()
    refunds = once.groupBy(F.col("original_transaction_id").alias("transaction_id")).agg(
        F.count("*").alias("cancellations"), F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("long").alias("refunded"))
    paid = F.when(F.col("status") == "completed", F.abs(F.col("amount").cast("long"))).otherwise(F.lit(0)).cast("long")
    rows = clean.select("transaction_id", "user_id", "currency", "status", paid.alias("paid")).join(refunds, "transaction_id")
    balance = F.col("refunded") - F.col("paid")
    outcome = F.when(balance == 0, "full").when(balance > 0, "excess").when(F.col("refunded") == 0, "none").otherwise("partial")
    return rows.select("transaction_id", "user_id", "currency", "status", "paid", "cancellations", "refunded",
                       balance.alias("balance"), outcome.alias("outcome"))


def promo_effect(clean: DataFrame, promo_codes: DataFrame, rates: DataFrame, days: int = 7) -> DataFrame:
    """Per promo code: its users, those it brought in, and their purchases in the ``days`` before and after their first use.

    Purchases are summed per user and second, and meet the uses by user and day, so
    that a user with very many of them is spread over the calendar.
    """
    rows = clean.filter(F.col("created_at") != F.lit(M.EPOCH).cast("timestamp"))
    earliest = rows.groupBy("user_id").agg(F.to_date(F.min("created_at")).alias("first_date"))
    uses = rows.filter("status = 'completed' AND promo_code_id IS NOT NULL").join(promo_codes.select("promo_code_id"), "promo_code_id", "left_semi")
    first = uses.groupBy("promo_code_id", "user_id").agg(F.min("created_at").alias("t")).join(earliest, "user_id")

    closing = P.closing_rates_daily(clean, rates)  # one row per calendar day
    factor = base_factor(F.col("currency"), F.col("rate_tgrk_punk"), F.col("rate_tgrk_rub"))
    spent = M.completed_purchases(rows).withColumn("date", F.to_date("created_at")).groupBy("user_id", "date", "created_at", "currency").agg(
        F.sum(F.col("amount").cast("long")).alias("amount"))
    spent = spent.join(F.broadcast(closing), "date", "left").select(
        "user_id", "date", "created_at", (F.col("amount").cast("double") * factor).alias("value"))

    span = F.expr(f"INTERVAL {int(days)} DAYS")
    near = first.select("promo_code_id", "user_id", "t", F.explode(F.sequence(F.to_date(F.col("t") - span), F.to_date(F.col("t") + span))).alias("date"))
    near = near.join(spent, ["user_id", "date"]).filter((F.col("created_at") >= F.col("t") - span) & (F.col("created_at") <= F.col("t") + span))
    before, after = F.col("created_at") < F.col("t"), F.col("created_at") > F.col("t")
    spending = near.groupBy("promo_code_id", "user_id").agg(
        F.sum(F.when(before, F.col("value"))).alias("before"), F.sum(F.when(after, F.col("value"))).alias("after"), F.count_if(after).alias("later"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0))
    return first.join(spending, ["promo_code_id", "user_id"], "left").groupBy("promo_code_id").agg(
        F.count("*").alias("users"), F.count_if(F.to_date("t") == F.col("first_date")).alias("new_users"),
        F.count_if(F.col("later") > 0).alias("returned_users"),
        total("before").alias("spend_before_tgrk"), total("after").alias("spend_after_tgrk"))
