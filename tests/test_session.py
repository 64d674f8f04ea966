"""Session settings that bound what one task holds."""

from __future__ import annotations

import pytest

from ledgerlake import session


@pytest.mark.parametrize("key", session.MOST_MB)
@pytest.mark.parametrize("given", ["268435456b", "268435456", "1g", "256MB", "16m", "8192k"])
def test_tasks_take_bounded_parts(spark, key, given):
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, given)
        session.prepare(spark)
        assert spark.conf.get(key) == (given if given in ("16m", "8192k") else f"{session.MOST_MB[key]}m")
    finally:
        spark.conf.set(key, before)
