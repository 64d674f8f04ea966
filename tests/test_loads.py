"""Loads that write the warehouse: results against SQL, reruns, overlaps and interrupted loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import session as ll_session
from ledgerlake import views as V
from ledgerlake.plans import reports_sql as RS
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.feeds import read_tables

from compare import assert_same, duck, rows_of_spark

CASES = [
    ("users_load", RS.USERS_LOAD_SQL),
    ("test_users_load", RS.TEST_USERS_LOAD_SQL),
    ("promo_codes_load", RS.PROMO_CODES_LOAD_SQL),
    ("slot_ingest", RS.SLOT_INGEST_SQL),
    ("slot_range_backfill", RS.SLOT_RANGE_BACKFILL_SQL),
    ("cancellations_ingest", RS.CANCELLATIONS_INGEST_SQL),
    ("rates_ingest", RS.RATES_INGEST_SQL),
    ("valid_transaction_versions", RS.VALID_TRANSACTION_VERSIONS_SQL),
    ("clean_compaction", RS.CLEAN_COMPACTION_SQL),
    ("clean_month_catalog", RS.CLEAN_MONTH_CATALOG_SQL),
    ("marts_refresh", RS.MARTS_REFRESH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(V, name)(spark, folder), duck(folder), sql)


def _warehouse(spark, name):
    return W.Warehouse(spark, ll_session.fresh_location(spark, name))


def _rows(df):
    return rows_of_spark(df)


def test_slot_rerun_and_overlap_add_nothing(spark, sf0001):
    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "rerun")
    W.users_load(wh, feeds.user_directory)
    W.slot_range_backfill(wh, feeds.slot_transactions, "2026-05-05 00:00:00", "2026-05-27 00:00:00")
    W.slot_range_backfill(wh, feeds.slot_transactions, "2026-04-27 00:00:00", "2026-05-10 00:00:00")
    first = _rows(wh.raw_transactions())
    clean_first = _rows(wh.clean())
    W.slot_ingest(wh, feeds.slot_transactions)
    W.slot_range_backfill(wh, feeds.slot_transactions, "2026-04-27 00:00:00", "2026-05-27 00:00:00")
    assert _rows(wh.raw_transactions()) == first
    assert _rows(wh.clean()) == clean_first
    assert len(first) == feeds.slot_transactions.count()


def test_late_slot_file_is_picked_up(spark, sf0001):
    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "late-slot")
    W.users_load(wh, feeds.user_directory)
    late_day = "2026-05-12"
    W.slot_ingest(wh, feeds.slot_transactions.filter(F.col("slot_day") != late_day))
    before = wh.raw_transactions().count()
    W.slot_ingest(wh, feeds.slot_transactions)
    after = wh.raw_transactions().count()
    assert after - before == feeds.slot_transactions.filter(F.col("slot_day") == late_day).count()


def test_uncommitted_load_is_invisible_and_redone(spark, sf0001):
    """A load whose data landed but whose commit did not is ignored, and the rerun loads it once."""
    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "crash")
    W.users_load(wh, feeds.user_directory)
    typed = W.R.file_transactions(feeds.slot_transactions)
    out = typed.withColumn(W.MONTH, W.month_of(F.col("created_at"))).withColumn(W.LOAD_ID, F.lit("files-crashed"))
    wh.append(out, "raw/transactions", [W.MONTH, W.LOAD_ID])  # data written, no commit
    assert wh.raw_transactions().count() == 0
    W.slot_ingest(wh, feeds.slot_transactions)
    assert wh.raw_transactions().count() == feeds.slot_transactions.count()


def test_clean_completed_after_interrupted_validation(spark, sf0001):
    """Raw committed but clean not: the next validation fills clean exactly once."""
    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "half")
    W.users_load(wh, feeds.user_directory)
    W.append_transactions(wh, W.R.file_transactions(feeds.slot_transactions), "files-a")
    assert wh.clean_versions().count() == 0
    W.validate_new_loads(wh)
    once = _rows(wh.clean_versions())
    W.validate_new_loads(wh)
    assert _rows(wh.clean_versions()) == once
    assert len(once) > 0


def test_cleaning_refuses_empty_users(spark, sf0001):
    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "nousers")
    with pytest.raises(Exception):
        W.slot_ingest(wh, feeds.slot_transactions)


def test_dimension_loads_only_once(spark, sf0001):
    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "dims")
    assert W.users_load(wh, feeds.user_directory)
    first = _rows(wh.users())
    changed = feeds.user_directory.withColumn("is_test_user", F.lit("1"))
    assert not W.users_load(wh, changed)
    assert _rows(wh.users()) == first


def test_half_written_dimension_is_loaded_again(spark, sf0001):
    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "half-dimension")
    W.D.users(feeds.user_directory).limit(5).write.parquet(wh.path("dim/users"))  # files, but no commit
    assert wh.users().isEmpty()
    assert W.users_load(wh, feeds.user_directory)
    assert wh.users().count() == W.D.users(feeds.user_directory).count()


def test_streamed_day_suppresses_file(spark, sf001):
    feeds = read_tables(spark, sf001)
    wh = _warehouse(spark, "suppress")
    W.cancellations_ingest(wh, feeds.daily_cancellations)
    n, rejects = wh.raw_cancellations().count(), wh.rejects().count()
    W.cancellations_ingest(wh, feeds.daily_cancellations)
    assert wh.raw_cancellations().count() == n
    assert wh.rejects().count() == rejects > 0
    W.rates_ingest(wh, feeds.daily_rates)
    m = wh.raw_rates().count()
    W.rates_ingest(wh, feeds.daily_rates)
    assert wh.raw_rates().count() == m


def test_compaction_keeps_reports_and_is_stable(spark, sf0001):
    from ledgerlake.plans import marts as M

    feeds = read_tables(spark, sf0001)
    wh = _warehouse(spark, "compact")
    W.users_load(wh, feeds.user_directory)
    W.slot_ingest(wh, feeds.slot_transactions)
    before = _rows(M.cohort_users(wh.clean())), _rows(M.hourly_distribution(wh.clean()))
    W.compact_clean(wh)
    after = _rows(M.cohort_users(wh.clean())), _rows(M.hourly_distribution(wh.clean()))
    W.compact_clean(wh)
    again = _rows(M.cohort_users(wh.clean())), _rows(M.hourly_distribution(wh.clean()))
    assert before == after == again


def test_loads_after_compaction_stay_visible(spark, sf0001):
    feeds = read_tables(spark, sf0001)
    plain = _warehouse(spark, "plain")
    W.users_load(plain, feeds.user_directory)
    W.slot_ingest(plain, feeds.slot_transactions)
    want = _rows(plain.clean())

    wh = _warehouse(spark, "compact-twice")
    W.users_load(wh, feeds.user_directory)
    W.slot_ingest(wh, feeds.slot_transactions.filter(F.col("slot_day") < "2026-05-12"))
    W.compact_clean(wh)
    W.slot_ingest(wh, feeds.slot_transactions)
    assert _rows(wh.clean()) == want
    W.compact_clean(wh)
    assert _rows(wh.clean()) == want
