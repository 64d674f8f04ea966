"""Time helpers: epoch seconds, slot keys and the mixed cancellation time formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import SLOT_MINUTES

# Accepted cancellation time texts, all read as UTC: a shape that the whole text
# must match, and the Spark datetime pattern that reads it.  Parsing is strict,
# so an impossible date such as 31.02.2026 or month 13 gives null.
CANCEL_TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
    (r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}\z", "dd.MM.yyyy HH:mm"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}\z", "yyyy/MM/dd HH:mm"),
    (r"^\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}\z", "yyyy MMM dd HH:mm"),
]
# Epoch seconds written as 1 to 10 digits.
EPOCH_DIGITS_PATTERN = r"^\d{1,10}\z"


# Epoch seconds of the years 1 to 9999, which a timestamp can hold.
EPOCH_RANGE = (-62135596800, 253402300799)


def epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds to a UTC timestamp; null, or a time outside ``EPOCH_RANGE``, reads as the epoch itself."""
    known = F.when(seconds.between(*EPOCH_RANGE), seconds.cast("long"))
    return F.timestamp_seconds(F.coalesce(known, F.lit(0).cast("long")))


def parse_cancel_time(text: Column) -> Column:
    """Cancellation time text to a timestamp, or null when no accepted format reads it."""
    branches = [
        F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))
        for shape, pattern in CANCEL_TIME_FORMATS
    ]
    branches.append(
        F.when(text.rlike(EPOCH_DIGITS_PATTERN), F.timestamp_seconds(text.cast("long")))
    )
    return F.coalesce(*branches)


def slot_start(slot_day: Column, slot: Column) -> Column:
    """Start of a 10-minute slot from its folder day (YYYY-MM-DD) and slot (HH-MM)."""
    return F.try_to_timestamp(F.concat_ws(" ", slot_day, slot), F.lit("yyyy-MM-dd HH-mm"))


def slot_arrival(slot_day: Column, slot: Column) -> Column:
    """When a slot's file lands: the end of its 10-minute slot."""
    return slot_start(slot_day, slot) + F.expr(f"INTERVAL {SLOT_MINUTES} MINUTES")


def hours_crossed(start: Column, end: Column) -> Column:
    """Whole hours between two times after truncating both to the hour (10:59 to 11:01 is 1)."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))


def iso_weekday(ts: Column) -> Column:
    """ISO weekday of a timestamp or date: 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def week_start(ts: Column) -> Column:
    """Monday of the week holding a timestamp or date."""
    return F.date_trunc("week", ts).cast("date")
