"""The topic in rounds of limited size, and streams whose checkpoint was reset."""

from __future__ import annotations

import shutil

import pytest

from ledgerlake import session as ll_session
from ledgerlake import views as V
from ledgerlake.plans import reports_sql as RS
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.feeds import read_tables

from compare import duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_backlog_is_taken_in_bounded_rounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = V.topic_backlog_catchup(spark, folder)
    assert rows_of_spark(got.drop("largest_round")) == rows_of_sql(duck(folder), RS.TOPIC_BACKLOG_SQL)
    messages = read_tables(spark, folder).topic_messages.select("partition_id", "offset_no").distinct().count()
    assert {r["largest_round"] for r in got.collect()} <= set(range(1, -(-messages // 8) + 1))


def _warehouse(spark, feeds, name):
    wh = W.Warehouse(spark, ll_session.fresh_location(spark, name))
    W.users_load(wh, feeds.user_directory)
    return wh
