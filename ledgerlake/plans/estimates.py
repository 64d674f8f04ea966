"""Approximate and sampled reports: cheap answers for dashboards that tolerate small error.

All of them use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), which
aggregate partially on each executor and merge small states, so their cost
does not depend on how many rows one key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Share of all identified raw rows above which a user is a heavy hitter.
HEAVY_SHARE = 0.01


def daily_active_users_approx(clean: DataFrame) -> DataFrame:
    """Estimated distinct users per day, plus one row (date null) for all days together."""
    dated = clean.select(F.to_date("created_at").alias("date"), "user_id")
    return dated.rollup("date").agg(
        F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).cast("long").alias("est_users"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def amount_quantiles_approx(clean: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount of completed purchases per day and currency."""
    rows = clean.filter(
        (F.col("status") == "completed") & (F.col("transaction_type") == "purchase") & (F.col("amount") > 0))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy(F.to_date("created_at").alias("date"), "currency").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "date", "currency", "n",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def heavy_hitter_users(raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Users making at least ``share`` of all raw rows with a user id, with their row counts.

    Counting per user is itself a partial aggregate (one small state per user
    per partition), so the counts are exact; the threshold compares with the
    global total, evaluated once as a scalar subquery.
    """
    identified = raw.filter(F.col("user_id").isNotNull())
    per_user = identified.groupBy("user_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = identified.agg(F.count(F.lit(1))).scalar()
    return per_user.filter(F.col("est_rows") >= total * F.lit(share)).select("user_id", "est_rows")


def promo_reach_approx(clean: DataFrame) -> DataFrame:
    """Per promo code: exact completed uses and the estimated number of distinct users."""
    rows = clean.filter((F.col("status") == "completed") & F.col("promo_code_id").isNotNull())
    return rows.groupBy("promo_code_id").agg(
        F.count(F.lit(1)).alias("uses"),
        F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).cast("long").alias("est_users"),
    )


def audit_sample_daily(clean: DataFrame, k: int = 50, seed: int | None = None) -> DataFrame:
    """A uniform random sample of k clean rows per day (all rows of a smaller day).

    Each row draws a random key and the k smallest keys per day are kept;
    ``row_number() <= k`` plans as a window group limit, so each partition
    keeps at most k rows per day before the shuffle.
    """
    keyed = clean.select(
        F.to_date("created_at").alias("date"), "transaction_id", "user_id", "amount", "currency",
        "transaction_type", "status", "created_at",
        (F.rand(seed) if seed is not None else F.rand()).alias("_key"),
    )
    w = Window.partitionBy("date").orderBy("_key", "transaction_id")
    return keyed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank", "_key")


def identity_links(users_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Group user ids and UUIDs seen together into linked identities.

    Nodes are user ids and lower-cased, trimmed UUIDs; edges come from every
    reference row and every raw row with a user id and a non-empty UUID.  One
    row per user id: its component (smallest user id in it) and how many user
    ids and UUIDs the component holds.
    """
    from ledgerlake.operators.components import bipartite_components, right_labels

    def edges_of(df: DataFrame) -> DataFrame:
        uuid = F.lower(F.trim(F.col("user_uuid")))
        return df.filter(F.col("user_id").isNotNull() & F.col("user_uuid").isNotNull() & (uuid != "")).select(
            F.col("user_id").cast("long").alias("user_id"), uuid.alias("uuid"))

    edges = edges_of(users_rows).unionByName(edges_of(raw)).distinct()
    user_nodes = users_rows.select(F.col("user_id").cast("long")).unionByName(
        raw.filter(F.col("user_id").isNotNull()).select("user_id")).distinct()
    labels = bipartite_components(edges, "user_id", "uuid")
    # A user id without any UUID edge is a component of its own.
    all_users = user_nodes.join(labels, "user_id", "left").select(
        "user_id", F.coalesce(F.col("component_id"), F.col("user_id")).alias("component_id"))
    uuid_counts = right_labels(edges, labels, "user_id", "uuid").groupBy("component_id").agg(
        F.count(F.lit(1)).alias("uuids"))
    user_counts = all_users.groupBy("component_id").agg(F.count(F.lit(1)).alias("users"))
    return all_users.join(user_counts, "component_id").join(uuid_counts, "component_id", "left").select(
        "user_id", "component_id", F.col("users").cast("long"),
        F.coalesce(F.col("uuids"), F.lit(0)).cast("long").alias("uuids"))
