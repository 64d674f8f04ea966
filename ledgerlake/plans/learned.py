"""Learned scores and segments over the warehouse, built with Spark ML.

Features are computed with DataFrame aggregates (per transaction, per user,
per day), assembled into vectors and fitted with distributed Spark ML
estimators, so training and scoring scale with the tables.  Every model is
fitted on the given data and applied to it in the same job; none is stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import iso_weekday
from ledgerlake.session import written

SEED = 7


def _probability_of_one(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


# --- fraud risk ------------------------------------------------------------------------------

HISTORY_SHARE, TRAINING_SHARE = 0.35, 0.7


def fraud_risk_scores(clean: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Score every clean transaction with a learned chance of being cancelled as fraud.

    ``fraud_cases`` holds the transactions that the fraud desk cancelled.  Time is cut
    in three: the first part gives each user's record, boosted trees are fitted on the
    second, and the last (``held_out``) is scored only, which shows how the model does
    on days that it has not seen.
    """
    labels = fraud_cases.select(F.col("original_transaction_id").alias("transaction_id")).dropna().distinct()
    rows = clean.join(labels.withColumn("label", F.lit(1.0)), "transaction_id", "left").fillna(0.0, ["label"])
    rows = written(rows.withColumn("at", F.unix_seconds("created_at")), "fraud-rows")
    known, seen = rows.agg(F.percentile_approx("at", [HISTORY_SHARE, TRAINING_SHARE])).first()[0] or (0, 0)
    records = rows.filter(F.col("at") <= known).groupBy("user_id").agg(
        F.count("*").alias("user_tx"), F.sum("label").alias("user_fraud"))
    rows = rows.join(records, "user_id", "left").fillna(0, ["user_tx", "user_fraud"]).select(
        "transaction_id", "user_id", "currency", "transaction_type", "status", "label",
        (F.col("at") > seen).alias("held_out"), (F.col("at") > known).alias("after_record"),
        F.log1p(F.abs(F.col("amount").cast("double"))).alias("log_amount"),
        (F.col("amount") < 0).cast("double").alias("negative"),
        F.col("promo_code_id").isNotNull().cast("double").alias("has_promo"),
        F.hour("created_at").cast("double").alias("hour"),
        iso_weekday(F.col("created_at")).cast("double").alias("weekday"),
        F.log1p("user_tx").alias("log_user_tx"),
        (F.col("user_fraud") / (F.col("user_tx") + 10)).alias("user_fraud_share"),
    )
    kinds = ["currency", "transaction_type", "status"]
    numbered = [f"{c}_number" for c in kinds]
    measures = ["log_amount", "negative", "has_promo", "hour", "weekday", "log_user_tx", "user_fraud_share"]
    model = Pipeline(stages=[
        StringIndexer(inputCols=kinds, outputCols=numbered, handleInvalid="keep"),
        VectorAssembler(inputCols=measures + numbered, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=20, stepSize=0.2, maxBins=64, seed=SEED),
    ]).fit(rows.filter("after_record AND NOT held_out"))
    return model.transform(rows).select(
        "transaction_id", "user_id", F.col("label").cast("int").alias("was_fraud"), "held_out",
        _probability_of_one().alias("fraud_score"))


# --- test accounts ---------------------------------------------------------------------------

def user_profiles(raw: DataFrame) -> DataFrame:
    """Per user id seen in raw traffic: volume, weekday pattern, mix and failure features."""
    wd = iso_weekday(F.col("created_at"))
    n = F.count(F.lit(1))
    return raw.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        n.alias("rows"),
        (F.count(F.when(wd >= 6, F.lit(1))) / n).alias("weekend_share"),
        (F.count(F.when(F.col("status") == "failed", F.lit(1))) / n).alias("failed_share"),
        (F.count(F.when(F.col("transaction_type") == "refund", F.lit(1))) / n).alias("refund_share"),
        (F.count(F.when(F.col("transaction_type") == "transfer", F.lit(1))) / n).alias("transfer_share"),
        (F.count(F.when(F.col("currency") == "TGRK", F.lit(1))) / n).alias("tgrk_share"),
        F.avg(F.log1p(F.abs(F.col("amount").cast("double")))).alias("mean_log_amount"),
        F.countDistinct(F.to_date("created_at")).alias("active_days"),
        (F.count(F.when(F.hour("created_at").between(9, 18), F.lit(1))) / n).alias("office_hours_share"),
    )


PROFILE_FEATURES = ["weekend_share", "failed_share", "refund_share", "transfer_share", "tgrk_share",
                    "mean_log_amount", "office_hours_share", "log_rows", "log_active_days"]


def test_user_detector(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Score every user with a learned chance of being a test account.

    Users of the directory carry their test flag as label; the fitted model
    also scores ids missing from the directory (``labelled_test`` null).  Users
    without traffic have a profile of zeros, and the model is not fitted on them.
    """
    profiles = user_profiles(raw).withColumn("log_rows", F.log1p("rows")).withColumn(
        "log_active_days", F.log1p("active_days"))
    labelled = profiles.join(users.select("user_id", F.col("is_test_user").cast("double").alias("label")),
                             "user_id", "full").fillna(0, ["rows", "active_days", *PROFILE_FEATURES])
    labelled = written(labelled, "labelled-profiles")  # fitting and scoring read it several times
    assemble = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    model = Pipeline(stages=[assemble, lr]).fit(labelled.filter("label IS NOT NULL AND rows > 0"))
    return model.transform(labelled).select(
        "user_id",
        F.col("label").isNotNull().cast("int").alias("in_directory"),
        F.col("label").cast("int").alias("labelled_test"),
        "rows", "weekend_share",
        _probability_of_one().alias("test_score"),
        (_probability_of_one() >= 0.5).cast("int").alias("predicted_test"),
    )


# --- segments --------------------------------------------------------------------------------

def user_segments(clean: DataFrame, k: int = 5) -> DataFrame:
    """Cluster clean users by activity profile into ``k`` segments with k-means.

    The profile holds volume, currency mix, refund share and weekday pattern,
    standardised so that no feature dominates by its scale.
    """
    profiles = user_profiles(clean).withColumn("log_rows", F.log1p("rows")).withColumn(
        "log_active_days", F.log1p("active_days"))
    profiles = written(profiles, "profiles")  # fitting and scoring read them several times
    stages = [
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    return model.transform(profiles).select(
        "user_id", F.col("segment").cast("int"), "rows", "weekend_share", "refund_share", "tgrk_share",
        "mean_log_amount")


# --- forecast --------------------------------------------------------------------------------

def daily_volume_forecast(revenue: DataFrame, horizon_days: int = 7,
                          history_from: str | None = None) -> DataFrame:
    """Forecast the next days' clean transaction counts and TGRK revenue from daily history.

    ``revenue`` has one row per day (date, tx_count, revenue_tgrk).  For each
    metric a linear model with a trend and weekday effects is fitted on the
    observed days with a Huber loss and applied to the ``horizon_days`` days
    after the last one.
    Days before ``history_from`` (such as rows stamped with the epoch for a
    missing time) are left out of the fit.  The history is stored first, so that
    the reports behind it are computed once however often a fit reads it.
    """
    spark = revenue.sparkSession
    hist = revenue
    if history_from is not None:
        hist = hist.filter(F.col("date") >= F.lit(history_from).cast("date"))
    hist = written(hist.select(
        "date", F.col("tx_count").cast("double").alias("tx_count"),
        F.col("revenue_tgrk").cast("double").alias("revenue_tgrk")), "revenue-days")
    origin = F.lit("1970-01-01").cast("date")
    last = hist.agg(F.max("date")).scalar()
    future = spark.range(1, horizon_days + 1).select(F.date_add(last, F.col("id").cast("int")).alias("date"))

    def features(df: DataFrame) -> DataFrame:
        out = df.withColumn("t", F.datediff(F.col("date"), origin).cast("double"))
        wd = iso_weekday(F.col("date"))
        for d in range(1, 7):
            out = out.withColumn(f"wd{d}", (wd == d).cast("double"))
        return out

    cols = ["t"] + [f"wd{d}" for d in range(1, 7)]
    assemble = VectorAssembler(inputCols=cols, outputCol="features")
    train = assemble.transform(features(hist))
    test = assemble.transform(features(future))
    result = test.select("date", "features")
    for metric in ("tx_count", "revenue_tgrk"):
        # Huber loss keeps a single extreme day (a huge refund) from bending the trend.
        model = LinearRegression(featuresCol="features", labelCol=metric, loss="huber", regParam=0.0).fit(
            train.filter(F.col(metric).isNotNull()))
        result = model.transform(result).withColumnRenamed("prediction", f"forecast_{metric}")
    return result.select(
        "date",
        F.greatest(F.round("forecast_tx_count"), F.lit(0.0)).cast("long").alias("forecast_tx_count"),
        F.round("forecast_revenue_tgrk", 2).alias("forecast_revenue_tgrk"),
    )
