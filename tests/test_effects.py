"""Refund and promo code reports against independent SQL."""

from __future__ import annotations

import pytest

from ledgerlake import views as V
from ledgerlake.plans import effects_sql as ES

from compare import assert_same, duck


@pytest.mark.parametrize("name", ["refund_reconciliation", "promo_effect"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(V, name)(spark, folder), duck(folder), getattr(ES, f"{name.upper()}_SQL"))
