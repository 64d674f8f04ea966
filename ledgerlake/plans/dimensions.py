"""The reference dimensions: users, test users and promo codes.

Each is typed, reduced to one row per key with a deterministic choice among
conflicting rows, and loaded once (a dimension that holds rows is left alone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ids import test_flag
from ledgerlake.operators.latest import latest_by_key

# Promo expiry dates are exactly YYYY-MM-DD.
EXPIRY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def users(user_rows: DataFrame) -> DataFrame:
    """One row per user_id; the greatest user_uuid (byte order), then the greatest flag, wins."""
    typed = user_rows.select(
        F.col("user_id").cast("long"),
        F.col("user_uuid"),
        test_flag(F.col("is_test_user")).alias("is_test_user"),
    )
    return latest_by_key(typed, ["user_id"], ["user_uuid", "is_test_user"])


def test_users(rows: DataFrame) -> DataFrame:
    """One row per distinct test-user UUID text, exactly as stored."""
    return rows.select("test_user_uuid").distinct()


def promo_codes(rows: DataFrame) -> DataFrame:
    """One row per promo_code_id with a typed expiry date and a non-null limit.

    Among rows sharing an id the greatest (code, max_uses, expiry_date) wins.
    """
    expiry = F.when(
        F.col("expiry_date").rlike(EXPIRY_PATTERN),
        F.to_date(F.try_to_timestamp(F.col("expiry_date"), F.lit("yyyy-MM-dd"))),
    )
    typed = rows.select(
        F.col("promo_code_id").cast("long"),
        F.col("code"),
        F.coalesce(F.col("max_uses"), F.lit(0)).cast("long").alias("max_uses"),
        expiry.alias("expiry_date"),
    )
    return latest_by_key(typed, ["promo_code_id"], ["code", "max_uses", "expiry_date"])


def real_users(users_dim: DataFrame) -> DataFrame:
    """Ids of users that are not test users."""
    return users_dim.filter(F.col("is_test_user") == 0).select("user_id")
