"""Typing of delivered rows into the raw tables, and decoding of topic messages.

Files and topic share the raw tables: the same columns, with lineage columns
saying which batch, which path and when each row arrived.  These are pure
``DataFrame -> DataFrame`` steps used by both the batch loads and the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import json_kinds as J
from ledgerlake.functions.ids import uint32_id
from ledgerlake.functions.times import EPOCH_RANGE, epoch_seconds, parse_cancel_time, slot_arrival
from ledgerlake.schemas import (
    CANCELLATION_COLUMNS,
    RATE_COLUMNS,
    SOURCE_FILES,
    SOURCE_TOPIC,
    TRANSACTION_COLUMNS,
)

# Declared JSON kinds of each message kind's fields.  ``user_id`` and
# ``promo_code_id`` arrive as numbers or as text.
TRANSACTION_FIELDS = {
    "transaction_id": J.INTEGER,
    "user_id": J.NUMBER_OR_TEXT,
    "user_uuid": J.TEXT,
    "amount": J.INTEGER,
    "currency": J.TEXT,
    "transaction_type": J.TEXT,
    "promo_code_id": J.NUMBER_OR_TEXT,
    "status": J.TEXT,
    "created_at": J.INTEGER,
}
CANCELLATION_FIELDS = {
    "original_transaction_id": J.INTEGER,
    "reason": J.TEXT,
    "cancelled_at": J.TEXT,
    "refund_amount": J.INTEGER,
}
RATE_FIELDS = {
    "update_id": J.INTEGER,
    "timestamp": J.INTEGER,
    "rate_tgrk_punk": J.NUMBER,
    "rate_tgrk_rub": J.NUMBER,
}
# Fields stored as 32-bit ints or as times: an integer outside their range is the wrong kind.
INT32_RANGE = (-2147483648, 2147483647)
FIELD_RANGES = {"amount": INT32_RANGE, "refund_amount": INT32_RANGE, "created_at": EPOCH_RANGE, "timestamp": EPOCH_RANGE}
# Every declared field of the three kinds, plus the kind tag itself.
MESSAGE_FIELDS = ["_source", *TRANSACTION_FIELDS, *CANCELLATION_FIELDS, *RATE_FIELDS]

CLASSIFIED_FIELDS = ("publish_time", "value", "kind", "reject_reason", "routed_to", "cancel_text")

ROUTE_TRANSACTIONS = "transactions"
ROUTE_CANCELLATIONS = "cancellations"
ROUTE_RATES = "rates"
ROUTE_REJECTS = "rejects"
ROUTE_DROPPED = "dropped"
CANCELLATION_FILE = "cancellation_file"  # origin of rows rejected from files


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def file_transactions(slot_rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Rows of the 10-minute transaction files typed into raw transaction rows.

    ``slot_rows`` has the file fields plus ``slot_day`` and ``slot``.  Ids are
    typed as 32-bit unsigned ids, missing numbers become 0 and missing text ''.
    ``loaded_at`` is the load's clock; by default a file is stamped with the
    time it lands, the end of its slot, so reruns stamp identical rows.
    """
    clock = loaded_at if loaded_at is not None else slot_arrival(F.col("slot_day"), F.col("slot"))
    return slot_rows.select(
        F.coalesce(F.col("transaction_id"), F.lit(0)).cast("long").alias("transaction_id"),
        uint32_id(F.col("user_id")).alias("user_id"),
        _text(F.col("user_uuid")).alias("user_uuid"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("int").alias("amount"),
        _text(F.col("currency")).alias("currency"),
        _text(F.col("transaction_type")).alias("transaction_type"),
        uint32_id(F.col("promo_code_id")).alias("promo_code_id"),
        _text(F.col("status")).alias("status"),
        epoch_seconds(F.col("created_at")).alias("created_at"),
        F.concat_ws("_", F.col("slot_day"), F.col("slot")).alias("_batch_id"),
        F.lit(SOURCE_FILES).alias("_source"),
        clock.cast("timestamp").alias("_loaded_at"),
    )


_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _type_ok(t: Column, kind: str) -> Column:
    """Whether a variant type name (null when absent, VOID for JSON null) fits a declared kind."""
    is_num = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    ok = {
        J.INTEGER: t == F.lit("BIGINT"),
        J.NUMBER: is_num,
        J.TEXT: t == F.lit("STRING"),
        J.NUMBER_OR_TEXT: is_num | (t == F.lit("STRING")),
    }[kind]
    return t.isNull() | (t == F.lit("VOID")) | ok


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != F.lit("VOID"))


def kinds_ok(fields: dict[str, str]) -> Column:
    """Whether all fields have their declared JSON kind; reads the parsed object ``_v`` and the types ``_t_<field>``."""
    ok = F.lit(True)
    for name, kind in fields.items():
        kind_ok = _type_ok(F.col(f"_t_{name}"), kind)
        if name in FIELD_RANGES:
            wide = F.when(F.col(f"_t_{name}") == F.lit("BIGINT"), J.get(F.col("_v"), name, "long"))
            kind_ok = kind_ok & (wide.isNull() | wide.between(*FIELD_RANGES[name]))
        ok = ok & kind_ok
    return ok


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each topic message once, decide where it goes, and keep one row per message.

    Returns ``partition_id, offset_no, publish_time, value, kind, reject_reason,
    routed_to`` with one row per (partition_id, offset_no): copies of a captured
    message collapse.  A message is rejected when it is empty, not a JSON
    object, has a declared field of the wrong kind, or is a cancellation whose
    time is present but unreadable; it is dropped when it is readable but
    carries no row (unknown kind, missing id or time).

    The decision is built in small named steps (field kinds, then kind, then
    reason, then route) so each expression stays compact for code generation,
    and it is computed before the per-message aggregate, so filters on
    ``routed_to`` stay above it and each text is parsed once.
    """
    # Spread messages by their key first: the per-message aggregate below
    # reuses this partitioning, and parsing runs with full parallelism even
    # when the source delivers few, large splits.
    spread = messages.repartition(shuffle_partitions(messages), "partition_id", "offset_no")
    # The per-message result is packed into one struct: every reader then uses
    # the same aggregate whatever columns it needs, so one query that reads
    # several routes shares a single parse and shuffle (exchange reuse).
    packed = route_rows(spread).groupBy("partition_id", "offset_no").agg(
        F.first(F.struct(*CLASSIFIED_FIELDS)).alias("_m"))
    return packed.select("partition_id", "offset_no", *[F.col(f"_m.{c}").alias(c) for c in CLASSIFIED_FIELDS])


def route_rows(messages: DataFrame) -> DataFrame:
    """The routing decision for every message row, without collapsing copies.

    Streams use this directly and remove copies with their own stateful
    de-duplication; batch loads use :func:`classify_messages`.
    """
    base = ["partition_id", "offset_no", "publish_time", "value"]
    v = F.col("_v")
    parsed = messages.select(*base, J.parse_fields(F.col("value"), MESSAGE_FIELDS).alias("_v"))
    typed = parsed.select(
        *base, "_v", (J.is_object(v) & J.is_whole(F.col("value"))).alias("_obj"),
        *[J.field_type(v, name).alias(f"_t_{name}") for name in MESSAGE_FIELDS],
    )
    source_ok = _type_ok(F.col("_t__source"), J.TEXT)
    kinded = typed.select(
        "*",
        F.when(F.col("_obj") & source_ok & _present(F.col("_t__source")),
               J.get(v, "_source", "string")).alias("kind"),
        source_ok.alias("_source_ok"),
    )
    kind = F.col("kind")
    cancel_text = F.when(
        (kind == "cancellation") & (F.col("_t_cancelled_at") == F.lit("STRING")),
        J.get(v, "cancelled_at", "string"),
    )
    checked = kinded.select(
        "*",
        (
            ((kind == "transaction") & ~kinds_ok(TRANSACTION_FIELDS))
            | ((kind == "cancellation") & ~kinds_ok(CANCELLATION_FIELDS))
            | ((kind == "exchange_rate") & ~kinds_ok(RATE_FIELDS))
        ).alias("_bad_fields"),
        cancel_text.alias("_cancel_text"),
    )
    empty = F.col("value").isNull() | (F.col("value") == F.lit(""))
    reasoned = checked.select(
        "*",
        F.when(empty, F.lit("empty"))
        .when(~F.col("_obj"), F.lit("not_json"))
        .when(~F.col("_source_ok") | F.coalesce(F.col("_bad_fields"), F.lit(False)), F.lit("bad_field"))
        .when(F.col("_cancel_text").isNotNull() & parse_cancel_time(F.col("_cancel_text")).isNull(),
              F.lit("bad_time"))
        .alias("reject_reason"),
    )
    routed = reasoned.select(
        *base, "kind", "reject_reason", F.col("_cancel_text").alias("cancel_text"),
        F.when(F.col("reject_reason").isNotNull(), F.lit(ROUTE_REJECTS))
        .when((kind == "transaction") & _present(F.col("_t_transaction_id")), F.lit(ROUTE_TRANSACTIONS))
        .when((kind == "cancellation") & _present(F.col("_t_original_transaction_id"))
              & _present(F.col("_t_cancelled_at")), F.lit(ROUTE_CANCELLATIONS))
        .when(kind == "exchange_rate", F.lit(ROUTE_RATES))
        .otherwise(F.lit(ROUTE_DROPPED))
        .alias("routed_to"),
    )
    return routed


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle parallelism, the partition count for explicit repartitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _routed(classified: DataFrame, route: str) -> DataFrame:
    """Messages of one route with their text parsed again (once) for field extraction."""
    return classified.filter(F.col("routed_to") == route).withColumn(
        "_v", J.parse_fields(F.col("value"), MESSAGE_FIELDS))


def topic_transactions(classified: DataFrame, loaded_at: Column | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Transaction messages as raw transaction rows, stamped with stream lineage.

    The load clock defaults to the message's publish time, so a replayed
    micro-batch stamps the same rows again.  ``keep`` names message columns
    to carry along (a stream keeps ``publish_time`` for its watermark).
    """
    v = F.col("_v")
    created = epoch_seconds(J.get(v, "created_at", "long"))
    clock = loaded_at if loaded_at is not None else F.col("publish_time")
    return _routed(classified, ROUTE_TRANSACTIONS).select(
        J.get(v, "transaction_id", "long").alias("transaction_id"),
        uint32_id(J.as_text(v, "user_id", F.col("value"))).alias("user_id"),
        _text(J.get(v, "user_uuid", "string")).alias("user_uuid"),
        F.coalesce(J.get(v, "amount", "int"), F.lit(0)).alias("amount"),
        _text(J.get(v, "currency", "string")).alias("currency"),
        _text(J.get(v, "transaction_type", "string")).alias("transaction_type"),
        uint32_id(J.as_text(v, "promo_code_id", F.col("value"))).alias("promo_code_id"),
        _text(J.get(v, "status", "string")).alias("status"),
        created.alias("created_at"),
        F.concat(F.lit("stream_"), F.date_format(created, "yyyy-MM-dd")).alias("_batch_id"),
        F.lit(SOURCE_TOPIC).alias("_source"),
        clock.cast("timestamp").alias("_loaded_at"),
        *keep,
    ).select(*TRANSACTION_COLUMNS, *keep)


def topic_id_texts(classified: DataFrame) -> DataFrame:
    """User and promo id values of transaction messages written as text (numbers by their digits)."""
    v = F.col("_v")
    return _routed(classified, ROUTE_TRANSACTIONS).select(
        *[J.as_text(v, name, F.col("value")).alias(name) for name in ("user_id", "promo_code_id")])


def topic_cancellations(classified: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Cancellation messages as raw cancellation rows; their id is always null."""
    v = F.col("_v")
    cancelled = parse_cancel_time(J.get(v, "cancelled_at", "string"))
    clock = loaded_at if loaded_at is not None else F.col("publish_time")
    return _routed(classified, ROUTE_CANCELLATIONS).select(
        F.lit(None).cast("long").alias("cancellation_id"),
        J.get(v, "original_transaction_id", "long").alias("original_transaction_id"),
        _text(J.get(v, "reason", "string")).alias("reason"),
        cancelled.alias("cancelled_at"),
        F.coalesce(J.get(v, "refund_amount", "int"), F.lit(0)).alias("refund_amount"),
        F.to_date(cancelled).alias("_batch_date"),
        F.lit(SOURCE_TOPIC).alias("_source"),
        clock.cast("timestamp").alias("_loaded_at"),
    ).select(*CANCELLATION_COLUMNS)


def topic_rates(classified: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Rate messages as raw rate rows; missing rates read 0 and a missing time the epoch."""
    v = F.col("_v")
    ts = epoch_seconds(J.get(v, "timestamp", "long"))
    clock = loaded_at if loaded_at is not None else F.col("publish_time")
    return _routed(classified, ROUTE_RATES).select(
        J.get(v, "update_id", "long").alias("update_id"),
        ts.alias("rate_timestamp"),
        F.coalesce(J.get(v, "rate_tgrk_punk", "double"), F.lit(0.0)).alias("rate_tgrk_punk"),
        F.coalesce(J.get(v, "rate_tgrk_rub", "double"), F.lit(0.0)).alias("rate_tgrk_rub"),
        F.to_date(ts).alias("_batch_date"),
        F.lit(SOURCE_TOPIC).alias("_source"),
        clock.cast("timestamp").alias("_loaded_at"),
    ).select(*RATE_COLUMNS)


def topic_rejects(classified: DataFrame) -> DataFrame:
    """Rejected messages with their position, text and reason."""
    return classified.filter(F.col("routed_to") == ROUTE_REJECTS).select(
        F.lit("topic").alias("origin"),
        F.col("partition_id").cast("int"),
        F.col("offset_no").cast("long"),
        F.lit(None).cast("string").alias("file_day"),
        F.col("value").alias("raw_text"),
        F.col("reject_reason").alias("reason"),
    )


def file_cancellations_parsed(rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Daily cancellation file rows typed, keeping ``_parsed_ok`` and the raw text.

    The file's folder day is its batch date.  The default clock is the end of
    that day, when the daily file is complete.
    """
    cancelled = parse_cancel_time(F.col("cancelled_at"))
    batch_date = F.to_date(F.col("file_day"))
    clock = (
        loaded_at
        if loaded_at is not None
        else F.to_timestamp(F.date_add(batch_date, 1))
    )
    return rows.select(
        F.col("cancellation_id").cast("long"),
        F.coalesce(F.col("original_transaction_id"), F.lit(0)).cast("long").alias("original_transaction_id"),
        _text(F.col("reason")).alias("reason"),
        cancelled.alias("cancelled_at"),
        F.coalesce(F.col("refund_amount"), F.lit(0)).cast("int").alias("refund_amount"),
        batch_date.alias("_batch_date"),
        F.lit(SOURCE_FILES).alias("_source"),
        clock.cast("timestamp").alias("_loaded_at"),
        F.col("cancelled_at").alias("_text"),
        F.col("file_day"),
    )


def file_cancellation_rejects(parsed: DataFrame) -> DataFrame:
    """File rows whose cancellation time is missing, empty or unreadable."""
    return parsed.filter(F.col("cancelled_at").isNull()).select(
        F.lit(CANCELLATION_FILE).alias("origin"),
        F.lit(None).cast("int").alias("partition_id"),
        F.lit(None).cast("long").alias("offset_no"),
        F.col("file_day"),
        F.col("_text").alias("raw_text"),
        F.lit("bad_time").alias("reason"),
    )


def file_rates(rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Daily rate file rows typed into raw rate rows."""
    batch_date = F.to_date(F.col("file_day"))
    clock = loaded_at if loaded_at is not None else F.to_timestamp(F.date_add(batch_date, 1))
    return rows.select(
        F.col("update_id").cast("long"),
        epoch_seconds(F.col("timestamp")).alias("rate_timestamp"),
        F.coalesce(F.col("rate_tgrk_punk"), F.lit(0.0)).cast("double").alias("rate_tgrk_punk"),
        F.coalesce(F.col("rate_tgrk_rub"), F.lit(0.0)).cast("double").alias("rate_tgrk_rub"),
        batch_date.alias("_batch_date"),
        F.lit(SOURCE_FILES).alias("_source"),
        clock.cast("timestamp").alias("_loaded_at"),
    )


def without_streamed_days(file_rows: DataFrame, present_dates: DataFrame) -> DataFrame:
    """Drop file rows of a day already present as a batch date (a streamed day wins).

    ``present_dates`` has one column ``_batch_date``; it holds at most one row
    per calendar day, so it is broadcast with a bound that does not grow with
    the number of rows.
    """
    days = present_dates.select("_batch_date").distinct()
    return file_rows.join(F.broadcast(days), "_batch_date", "left_anti")
