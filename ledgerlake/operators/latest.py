"""Keep one version per key: the greatest by an ordering, chosen with map-side combine.

The winner per key is ``max(struct(ordering..., payload...))``: a hash/sort
aggregate whose partial step runs before the shuffle, so a key holding a large
share of the rows is reduced inside each input partition instead of landing
whole in one task.  Struct comparison is field by field, with null lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest on ``order``, then on the other columns.

    Columns outside ``keys`` and ``order`` break remaining ties, so the choice
    does not depend on input order or partitioning.  Output keeps ``df``'s
    column order.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_w")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)
