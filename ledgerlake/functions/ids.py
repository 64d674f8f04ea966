"""Typing of id text into 32-bit unsigned ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import MAX_UINT32

# An id is 1 to 10 ASCII digits; anything else (signs, spaces, decimals,
# exponents, other digit scripts) is not an id.
ID_TEXT_PATTERN = r"^[0-9]{1,10}\z"


def uint32_id(text: Column) -> Column:
    """Text to a bigint id when it is 1-10 ASCII digits worth at most 2^32-1, else null."""
    value = F.when(text.rlike(ID_TEXT_PATTERN), text.cast("long"))
    return F.when(value <= F.lit(MAX_UINT32), value).cast("long")


def test_flag(text: Column) -> Column:
    """The users' test flag text (``0``/``1``/``false``/``true``) as an int 0/1; null gives 0."""
    folded = F.lower(F.trim(text))
    return F.when(folded.isin("1", "true"), F.lit(1)).otherwise(F.lit(0)).cast("int")
