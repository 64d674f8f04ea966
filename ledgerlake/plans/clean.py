"""The cleaning rule and the clean transaction table.

Validation runs on every arriving version, before one version per id is
chosen, so an invalid later row never displaces a valid earlier one.  The
current version of a transaction is the valid row that arrived last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.latest import latest_by_key
from ledgerlake.plans.dimensions import real_users
from ledgerlake.schemas import CLEAN_COLUMNS

# Order deciding the current version: arrival time, then the payload, so equal
# arrivals resolve the same way whatever the input order.
ARRIVAL_ORDER = [
    "_loaded_at",
    "created_at",
    "amount",
    "user_id",
    "currency",
    "transaction_type",
    "status",
    "promo_code_id",
    "user_uuid",
    "_source",
]


class EmptyUsersError(RuntimeError):
    """Raised when cleaning is asked to run before any user is loaded."""


def complete_rows(raw: DataFrame) -> DataFrame:
    """Rows with a user id, non-empty uuid, currency, type and status, and a non-zero amount."""
    return raw.filter(
        F.col("user_id").isNotNull()
        & (F.col("user_uuid") != "")
        & (F.col("currency") != "")
        & (F.col("transaction_type") != "")
        & (F.col("status") != "")
        & (F.col("amount") != 0)
    )


def valid_versions(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Every valid raw row, repeats kept: complete, non-zero, of a known real user.

    The user check is a semi join to non-test users; it keeps the fact side's
    partitioning and lets adaptive execution broadcast the users when their
    measured size allows, or split a hot user's partition when it does not.
    """
    return complete_rows(raw).join(real_users(users), "user_id", "left_semi").select(*CLEAN_COLUMNS)


def current_versions(valid: DataFrame) -> DataFrame:
    """One row per transaction_id: the last-arrived valid version."""
    return latest_by_key(valid.select(*CLEAN_COLUMNS), ["transaction_id"], ARRIVAL_ORDER)


def clean_transactions(raw: DataFrame, users: DataFrame) -> DataFrame:
    """The clean table from raw rows and the users dimension."""
    return current_versions(valid_versions(raw, users))


def require_users(users: DataFrame) -> None:
    """Refuse to clean against an empty users dimension, which would drop every row."""
    if users.isEmpty():
        raise EmptyUsersError("the users dimension is empty; load users before cleaning")
