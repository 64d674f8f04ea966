"""Reports on how transactions and revenue change as rows arrive.

They start from all valid versions of a transaction, not only from the current one.
Versions are first reduced to the last of each arrival day, so later steps hold at
most one row per transaction and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import base_factor, round_half_even, signed_amount
from ledgerlake.operators.latest import latest_by_key
from ledgerlake.plans import marts as M
from ledgerlake.plans.clean import ARRIVAL_ORDER
from ledgerlake.session import written

CONTENTS = ["user_id", "user_uuid", "amount", "currency", "transaction_type", "promo_code_id", "status", "created_at"]
RESTATEMENT_AGES = (0, 1, 3, 7, 14)


def _contents() -> Column:
    return F.struct(*CONTENTS)


def transaction_change_history(versions: DataFrame) -> DataFrame:
    """Each distinct state of a transaction in order of arrival, with the span in which it was current.

    Versions are put in order within each hour of arrival, and what one hour needs from
    the others is carried over in one row per hour.  So an id with very many versions,
    such as the one that rows without an id share, is spread over many tasks.
    """
    key = ["transaction_id", "hour"]
    in_hour = Window.partitionBy(*key).orderBy(*ARRIVAL_ORDER)
    hours = Window.partitionBy("transaction_id").orderBy("hour")
    versions = written(versions.select("transaction_id", *ARRIVAL_ORDER, F.date_trunc("hour", "_loaded_at").alias("hour")), "versions")
    last = latest_by_key(versions, key, ARRIVAL_ORDER).select(*key, F.lag(_contents()).over(hours).alias("earlier"))
    before = F.coalesce("before", "earlier")
    states = versions.withColumn("before", F.lag(_contents()).over(in_hour)).join(last, key)
    states = written(states.filter(~before.eqNullSafe(_contents())).drop("before", "earlier"), "states")

    counts = states.groupBy(*key).agg(F.count("*").alias("n"), F.min("_loaded_at").alias("first"))
    carried = counts.select(*key, (F.sum("n").over(hours) - F.col("n")).alias("done"), F.lead("first").over(hours).alias("next"))
    placed = states.withColumn("nth", F.row_number().over(in_hour)).withColumn("until", F.lead("_loaded_at").over(in_hour))
    return placed.join(carried, key).select(
        "transaction_id", (F.col("done") + F.col("nth")).cast("int").alias("version_no"), F.col("_loaded_at").alias("valid_from"),
        F.coalesce("until", "next").alias("valid_to"), *CONTENTS)


def daily_states(versions: DataFrame) -> DataFrame:
    """The version that was current at the end of each ``arrival_date`` on which a transaction had arrivals.

    Midnight belongs to the day that it ends.  ``next_date`` is the transaction's next such day.
    """
    day = F.to_date(F.col("_loaded_at") - F.expr("INTERVAL 1 MICROSECOND"))
    last = latest_by_key(versions.withColumn("arrival_date", day), ["transaction_id", "arrival_date"], ARRIVAL_ORDER)
    following = F.lead("arrival_date").over(Window.partitionBy("transaction_id").orderBy("arrival_date"))
    return last.withColumn("next_date", following)


def report_days_changed(versions: DataFrame) -> DataFrame:
    """Per arrival day, the report days that gained, lost or changed transactions, and how many."""
    date, before = F.to_date("created_at"), F.col("before")
    by_id = Window.partitionBy("transaction_id").orderBy("arrival_date")
    states = daily_states(versions).withColumn("before", F.lag(_contents()).over(by_id))
    states = states.filter(~before.eqNullSafe(_contents()))
    old = F.to_date(before["created_at"])
    effect = lambda day, kind: F.struct(day.alias("date"), F.lit(kind).alias("kind"))
    effects = F.when(before.isNull(), F.array(effect(date, "added"))).when(
        old == date, F.array(effect(date, "changed"))).otherwise(
        F.array(effect(date, "added"), effect(old, "removed")))
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("added", "removed", "changed")]
    return states.select("arrival_date", F.inline(effects)).groupBy("arrival_date", "date").agg(*counts)


def revenue_restatements(versions: DataFrame, clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Each day's revenue as it was known some days later, beside the final figures."""
    date = F.to_date("created_at")
    ages = F.array(*[F.lit(age) for age in RESTATEMENT_AGES])
    seen = F.date_add(date, F.col("age_days"))
    known = M.revenue_rows(daily_states(versions)).withColumn("age_days", F.explode(ages)).filter(
        (F.col("arrival_date") <= seen) & (F.col("next_date").isNull() | (F.col("next_date") > seen)))
    final = M.revenue_daily(clean, rates).toDF("date", "final_tx_count", "final_revenue_tgrk")
    return final.withColumn("age_days", F.explode(ages)).join(
        M.revenue_daily(known, rates, "age_days"), ["date", "age_days"], "left").select(
        "date", "age_days", F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"), "revenue_tgrk",
        "final_tx_count", "final_revenue_tgrk")


def monthly_revenue_by_source(versions: DataFrame, clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue per month and arrival path, and the part of it that no other path delivered."""
    paths = versions.groupBy("transaction_id").agg((F.min("_source") == F.max("_source")).alias("only"))
    date = F.to_date("created_at").alias("date")
    totals = M.revenue_rows(clean).join(paths, "transaction_id").groupBy(date, "currency", "_source", "only").agg(
        F.count("*").alias("n"), F.sum(signed_amount(F.col("transaction_type"), F.col("amount"))).alias("total"))
    closing = M.closing_rates(totals.select("date").distinct(), rates)  # one row per calendar day
    factor = base_factor(F.col("currency"), F.col("rate_tgrk_punk"), F.col("rate_tgrk_rub"))
    valued = totals.join(F.broadcast(closing), "date", "left").withColumn("value", F.col("total") * factor)
    month = (F.year("date") * 100 + F.month("date")).alias("month")
    return valued.groupBy(month, F.col("_source").alias("source")).agg(
        F.sum("n").alias("tx_count"), round_half_even(F.sum("value"), 2).alias("revenue_tgrk"),
        F.sum(F.when(F.col("only"), F.col("n")).otherwise(0)).alias("only_tx_count"),
        round_half_even(F.sum(F.when(F.col("only"), F.col("value"))), 2).alias("only_revenue_tgrk"))


def stream_batch_lag_daily(file_rows: DataFrame, topic_rows: DataFrame) -> DataFrame:
    """Per slot day, how long after its file the topic copy of a transaction arrived, in seconds.

    The median is exact.  Lags are counted by the minute first, and only those in
    the median's minute are put in order.
    """
    keys = ["transaction_id", "user_id", "created_at"]
    arrivals = file_rows.select(*keys, F.col("_loaded_at").alias("file_at"), F.lit(None).cast("timestamp").alias("topic_at")).union(
        topic_rows.select(*keys, F.lit(None).cast("timestamp"), "_loaded_at"))
    both = arrivals.groupBy(*keys).agg(F.min("file_at").alias("file_at"), F.min("topic_at").alias("topic_at")).dropna(subset=["file_at", "topic_at"])
    lags = both.select(
        F.to_date(F.col("file_at") - F.expr("INTERVAL 10 MINUTES")).alias("date"),
        (F.unix_micros("topic_at") - F.unix_micros("file_at")).alias("lag"))
    lags = lags.withColumn("minute", F.floor(F.col("lag") / 60_000_000))
    minutes = lags.groupBy("date", "minute").agg(
        F.count("*").alias("n"), F.count_if(F.col("lag") < 0).alias("first"), F.sum("lag").alias("total"),
        F.min("lag").alias("least"), F.max("lag").alias("most"))
    day = Window.partitionBy("date")
    rank = F.ceil(F.sum("n").over(day) / 2) - F.sum("n").over(day.orderBy("minute")) + F.col("n")
    middle = minutes.withColumn("rank", rank).filter("rank BETWEEN 1 AND n").select("date", "minute", "rank")
    median = lags.join(F.broadcast(middle), ["date", "minute"]).withColumn(  # one row per calendar day
        "at", F.row_number().over(day.orderBy("lag"))).filter("at = rank").select("date", F.col("lag").alias("median"))
    seconds = lambda micros, name: (micros / 1e6).alias(name)
    return minutes.groupBy("date").agg(
        F.sum("n").alias("tx_count"), F.sum("first").alias("topic_first"), F.sum("total").alias("total"),
        F.min("least").alias("least"), F.max("most").alias("most")).join(median, "date").select(
        "date", "tx_count", "topic_first", seconds(F.col("total") / F.col("tx_count"), "mean_lag_s"),
        seconds(F.col("median"), "median_lag_s"), seconds(F.col("least"), "min_lag_s"), seconds(F.col("most"), "max_lag_s"))


def promo_limit_breaches(clean: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """When each overused promo code reached its limit, and its uses after that.

    Uses are counted by day first, so that they are numbered within a code's day, never over all its uses.
    """
    uses = clean.filter("status = 'completed' AND promo_code_id IS NOT NULL").select(
        "promo_code_id", F.to_date("created_at").alias("date"), "created_at", "transaction_id", "user_id")
    code = Window.partitionBy("promo_code_id")
    days = uses.groupBy("promo_code_id", "date").agg(F.count("*").alias("n")).select(
        "promo_code_id", "date", F.sum("n").over(code).alias("uses"), F.sum("n").over(code.orderBy("date")).alias("upto"),
        (F.sum("n").over(code.orderBy("date")) - F.col("n")).alias("before"))
    late = days.join(promo_codes.select("promo_code_id", "max_uses"), "promo_code_id").filter("uses > max_uses AND upto >= max_uses")
    in_day = Window.partitionBy("promo_code_id", "date").orderBy("created_at", "transaction_id")
    numbered = uses.join(late, ["promo_code_id", "date"]).withColumn("number", F.col("before") + F.row_number().over(in_day))
    over = F.col("number") > F.col("max_uses")
    return numbered.groupBy("promo_code_id", "max_uses").agg(
        F.max(F.when(F.col("number") == F.col("max_uses"), F.col("created_at"))).alias("limit_reached_at"),
        F.min(F.when(over, F.col("created_at"))).alias("first_over_at"), F.count_if(over).alias("over_uses"),
        F.countDistinct(F.when(over, F.col("user_id"))).alias("over_users"),
        F.max(F.when(over, F.col("created_at"))).alias("last_over_at"))
