"""Daily reports stored by day, of which a refresh rewrites only the days that new transactions change.

Before the clean table takes in new loads, their effect is worked out: which
transactions change, appear or move to another day, and which days of each report
read them.  These days are written down first, then the clean table is brought up to
date, then the days are computed anew.  A run that stops anywhere is completed by the
next one, from the days written down.

A transaction can touch more than its own day: its cancellations are summed on the day
they came in, and it can change the day from which its user counts as a returning one.
A new row that repeats the current contents of a transaction touches nothing.

Users, cancellations and rates must be loaded before; changes in them are not followed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans import catalog as CT
from ledgerlake.plans import clean as C
from ledgerlake.plans import marts as M
from ledgerlake.plans import warehouse as W
from ledgerlake.schemas import CLEAN_COLUMNS
from ledgerlake.session import written

TOUCHED, STORED = "reports/touched_days", "reports/by_day"
TOUCHED_DAYS = T.StructType([T.StructField("report", T.StringType()), T.StructField(CT.DAY, T.DateType()), T.StructField(W.LOAD_ID, T.StringType())])
# What the reports read of a transaction; its arrival isn't among it.
CONTENTS = ["transaction_id", "user_id", "amount", "currency", "transaction_type", "status", "created_at"]

Days = list[dt.date | None] | None  # None stands for all days


def _within(day: Column, days: Days) -> Column:
    """Whether ``day`` is one of ``days``; the literals reach the scan as filters."""
    if days is None:
        return F.lit(True)
    named = day.isin([d for d in days if d is not None])
    return F.coalesce(named, F.lit(False)) | day.isNull() if None in days else named


def _clean(wh: W.Warehouse, days: Days) -> DataFrame:
    """Clean transactions of the given days; other months aren't read."""
    clean = wh.spark.table(CT.clean_table(wh))
    if days is not None:
        clean = clean.filter(F.col(W.MONTH).isin(sorted({d.year * 100 + d.month for d in days if d is not None})))
    return clean.filter(_within(F.to_date("created_at"), days))


def _cancellation_summary(wh: W.Warehouse, days: Days) -> DataFrame:
    cancellations = wh.raw_cancellations().filter(_within(F.to_date("cancelled_at"), days))
    return M.cancellation_summary(cancellations, _clean(wh, None))


def _test_vs_real(wh: W.Warehouse, days: Days) -> DataFrame:
    return M.test_vs_real(wh.raw_transactions().filter(_within(F.to_date("created_at"), days)), wh.users())


def _cohort_users(wh: W.Warehouse, days: Days) -> DataFrame:
    """Users active on the given days, with all their days: the first one decides how they count."""
    active = _clean(wh, days).select("user_id")
    return M.cohort_users(_clean(wh, None).join(active, "user_id", "left_semi")).filter(_within(F.col("date"), days))


REPORTS: dict[str, Callable[[W.Warehouse, Days], DataFrame]] = {
    "hourly_distribution": lambda wh, days: M.hourly_distribution(_clean(wh, days)),
    "purchases_hourly": lambda wh, days: M.purchases_hourly(_clean(wh, days)),
    "revenue_daily": lambda wh, days: M.revenue_daily(_clean(wh, days), wh.raw_rates()),
    "cancellation_summary": _cancellation_summary,
    "test_vs_real": _test_vs_real,
    "cohort_users": _cohort_users,
}


def report_of(wh: W.Warehouse, name: str, days: Days = None) -> DataFrame:
    """A report computed from the stored tables for the given days, with its ``day`` as last column."""
    report = REPORTS[name](wh, days)
    return report.withColumn(CT.DAY, F.col("date") if "date" in report.columns else F.to_date("dt"))


def touched_days(wh: W.Warehouse, load_ids: list[str]) -> DataFrame:
    """``report, day`` for the report days that the given loads change, seen from a clean table without them."""
    new = wh.clean_versions_of(load_ids).select(*CLEAN_COLUMNS)
    held = _clean(wh, None).select(*CLEAN_COLUMNS)
    old = held.join(new.select("transaction_id"), "transaction_id", "left_semi").select(*CLEAN_COLUMNS)
    current = C.current_versions(old.unionByName(new))
    sides = old.select(*CONTENTS, F.lit(-1).alias("side")).union(current.select(*CONTENTS, F.lit(1)))
    changed = written(sides.groupBy(*CONTENTS).agg(F.sum("side").alias("side")).filter("side != 0"), "changed")

    days = changed.select(F.to_date("created_at").alias(CT.DAY)).distinct()
    cancelled = wh.raw_cancellations().join(changed.select(F.col("transaction_id").alias("original_transaction_id")), "original_transaction_id", "left_semi")
    raw = wh.read_files("raw/transactions", W.raw_transactions_schema()).filter(F.col(W.LOAD_ID).isin(load_ids))
    per_report = {name: days for name in ("hourly_distribution", "purchases_hourly", "revenue_daily")} | {
        "cancellation_summary": cancelled.select(F.to_date("cancelled_at")),
        "test_vs_real": raw.join(wh.users(), "user_id", "left_semi").select(F.to_date("created_at")),
        "cohort_users": days.union(_moved_first_days(held, changed)),
    }
    named = [df.toDF(CT.DAY).distinct().select(F.lit(name).alias("report"), CT.DAY) for name, df in per_report.items()]
    return reduce(DataFrame.union, named)


def _moved_first_days(held: DataFrame, changed: DataFrame) -> DataFrame:
    """First active days, old and new, of the users for whom the changes move it."""
    kept = held.join(changed.select("user_id"), "user_id", "left_semi").select("user_id", "transaction_id", "created_at")
    gone = changed.filter("side < 0").select("user_id", "transaction_id", "created_at")
    stays = kept.join(gone, ["user_id", "transaction_id", "created_at"], "left_anti")
    came = changed.filter("side > 0").select("user_id", "transaction_id", "created_at")
    rows = kept.withColumn("new", F.lit(False)).union(stays.union(came).withColumn("new", F.lit(True)))
    first = rows.groupBy("user_id").agg(
        F.min(F.when(~F.col("new"), F.to_date("created_at"))).alias("before"), F.min(F.when(F.col("new"), F.to_date("created_at"))).alias("after"))
    moved = first.filter(~F.col("before").eqNullSafe(F.col("after")))
    return moved.select(F.explode(F.array("before", "after")).alias(CT.DAY)).filter(F.col(CT.DAY).isNotNull())


def refresh_days(wh: W.Warehouse) -> DataFrame:
    """Bring the clean table and the stored reports up to date; the first run stores the reports whole.

    Returns ``report, day, rows_before, rows_after, changed`` for every day that a report
    held before or holds now; ``changed`` is 1 where its rows differ in any value.
    """
    first = wh.committed(STORED).isEmpty()
    pending = wh.pending("clean/versions", "clean/by_month")
    if pending and not first:
        load_id = W.new_load_id("days")
        wh.append(touched_days(wh, pending).withColumn(W.LOAD_ID, F.lit(load_id)), TOUCHED, [W.LOAD_ID], load_id)
    CT.store_clean(wh)

    todo = ["all"] if first else wh.pending(TOUCHED, STORED)
    noted = wh.read_files(TOUCHED, TOUCHED_DAYS).filter(F.col(W.LOAD_ID).isin(todo)).select("report", CT.DAY).distinct().collect()  # calendar days
    log = [_refresh_report(wh, name, None if first else [r[CT.DAY] for r in noted if r["report"] == name]) for name in REPORTS]
    if todo:
        wh.commit(STORED, todo)
    return reduce(DataFrame.union, log)


def stored_report(wh: W.Warehouse, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored report by name, with its ``day`` as last column."""
    return wh.spark.table(_table(wh, name, schema or report_of(wh, name).schema))


def _table(wh: W.Warehouse, name: str, schema: T.StructType) -> str:
    fields = T.StructType([f for f in schema.fields if f.name != CT.DAY])
    return CT.stored_table(wh, f"{name}_by_day", f"{STORED}/{name}", fields, [CT.DAY])


def _refresh_report(wh: W.Warehouse, name: str, days: Days) -> DataFrame:
    """Rewrite the given days of a stored report and compare them with what they held."""
    fresh = report_of(wh, name, days)
    table = _table(wh, name, fresh.schema)
    stored = wh.spark.table(table)
    untouched = stored.filter(~_within(F.col(CT.DAY), days)).groupBy(CT.DAY).agg(
        F.count("*").alias("rows_before"), F.count("*").alias("rows_after"), F.lit(0).alias("changed"))
    log = untouched
    if days is None or days:
        fresh = written(fresh, name)
        held = stored.filter(_within(F.col(CT.DAY), days))
        compared = written(_compared(held, fresh), f"{name}-changes")
        CT.replace_parts(table, CT.DAY, fresh, [r[0] for r in held.select(CT.DAY).distinct().collect()])
        log = untouched.union(compared)
    return log.select(F.lit(name).alias("report"), CT.DAY, "rows_before", "rows_after", "changed")


def _compared(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = before.select("*", F.lit(1).alias("_before"), F.lit(0).alias("_after")).union(after.select("*", F.lit(0), F.lit(1)))
    rows = sides.groupBy(*after.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    return rows.groupBy(CT.DAY).agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
                                    F.max((F.col("_before") != F.col("_after")).cast("int")).alias("changed"))
