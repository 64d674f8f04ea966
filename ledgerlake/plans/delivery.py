"""Loading of delivered JSON-lines files: every line is either a typed row of its feed or a reject.

Lines are checked and typed once and written to a staging table; the feeds then load
their rows from it with the warehouse's idempotent loads.  The log of lines is written
last and says which files are done, so a load that stopped is repeated whole and adds
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import json_kinds as J
from ledgerlake.functions.times import epoch_seconds, parse_cancel_time
from ledgerlake.plans import catalog as CT
from ledgerlake.plans import raw as R
from ledgerlake.plans import warehouse as W
from ledgerlake.session import written
from ledgerlake.sources.feeds import delivered_schema

# The feeds by the name of their files, each with its fields and their JSON kinds.
FILE_FIELDS = {
    "transactions": R.TRANSACTION_FIELDS,
    "cancellations": {"cancellation_id": J.INTEGER, **R.CANCELLATION_FIELDS},
    "rates": R.RATE_FIELDS,
    "users": {"user_id": J.INTEGER, "user_uuid": J.TEXT, "is_test_user": J.INTEGER},
    "test_users": {"test_user_uuid": J.TEXT},
    "promo_codes": {"promo_code_id": J.INTEGER, "code": J.TEXT, "max_uses": J.INTEGER, "expiry_date": J.TEXT},
}
ALL_FIELDS = {name: kind for fields in FILE_FIELDS.values() for name, kind in fields.items()} | {
    "user_id": J.NUMBER_OR_TEXT, "promo_code_id": J.NUMBER_OR_TEXT}
REJECTS = "rejects"

LINE_LOG = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField(W.LOAD_ID, T.StringType()),
])


def type_lines(lines: DataFrame) -> DataFrame:
    """Each line that isn't null or blank, checked against the fields of its file's feed.

    ``table_name`` is the feed, or ``rejects`` with a ``reject_reason`` and the ``raw_text`` when
    the line is not exactly one JSON object, has a field of the wrong kind, or is a
    cancellation without a readable time.  The fields of all feeds follow, null where
    the line has none.  Files of other names are no feed and are left out.
    """
    feed = F.regexp_extract("path", r"([^/]+)\.jsonl$", 1)
    parsed = lines.filter(F.col("line").rlike(r"\S") & feed.isin(*FILE_FIELDS)).select(
        "path", "line_no", "line", feed.alias("feed"), J.parse_fields(F.col("line"), list(ALL_FIELDS)).alias("_v"))
    v = F.col("_v")
    typed = parsed.select("*", (J.is_object(v) & J.is_whole(F.col("line"))).alias("_obj"),
                          *[J.field_type(v, name).alias(f"_t_{name}") for name in ALL_FIELDS])
    fits = F.lit(False)
    for name, fields in FILE_FIELDS.items():
        fits = F.when(F.col("feed") == name, R.kinds_ok(fields)).otherwise(fits)
    checked = typed.select("*", (F.col("_obj") & fits).alias("_fits"))
    value = lambda name: F.when(F.col("_fits"), _value(v, name))
    fields = checked.select("path", "line_no", "line", "feed", "_obj", "_fits", *[value(name).alias(name) for name in ALL_FIELDS])
    reason = (
        F.when(~F.coalesce(F.col("_obj"), F.lit(False)), F.lit("not_json"))
        .when(~F.col("_fits"), F.lit("bad_field"))
        .when((F.col("feed") == "cancellations") & parse_cancel_time(F.col("cancelled_at")).isNull(), F.lit("bad_time")))
    judged = fields.withColumn("reject_reason", reason)
    day, slot = (F.nullif(F.regexp_extract("path", f"{key}=([^/]+)/", 1), F.lit("")) for key in ("day", "slot"))
    return judged.select(
        "path", "line_no", F.when(F.col("reject_reason").isNull(), F.col("feed")).otherwise(REJECTS).alias("table_name"),
        day.alias("day"), slot.alias("slot"), "reject_reason", F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("raw_text"), *ALL_FIELDS)


def _value(parsed: Column, name: str) -> Column:
    kind = ALL_FIELDS[name]
    if kind == J.NUMBER_OR_TEXT:
        return J.as_text(parsed, name, F.col("line"))
    return J.get(parsed, name, {J.INTEGER: "long", J.NUMBER: "double", J.TEXT: "string"}[kind])


def feed_rows(typed: DataFrame, table_name: str, feed: str) -> DataFrame:
    """The accepted lines of one feed with the columns in which ``feed`` is delivered."""
    keys = typed.withColumn("slot_day", F.col("day")).withColumn("file_day", F.col("day"))
    return keys.filter(F.col("table_name") == table_name).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in delivered_schema(feed).fields])


def line_log(wh: W.Warehouse) -> DataFrame:
    """What became of each delivered line; rejected ones with their text and the reason."""
    return wh.read("delivery/lines", LINE_LOG)


def load_lines(wh: W.Warehouse, lines: DataFrame) -> None:
    """Load delivered lines into the dimensions and raw tables, and quarantine the broken ones.

    ``lines`` holds ``path, line_no, line``, as :func:`~ledgerlake.sources.lines.read_lines`
    returns them.  Files in the log of an earlier load are skipped, so a second run or an
    overlapping range adds no row and no reject.  New transactions are validated into
    the clean table once users are known.  All tables can then be read by name.
    """
    done = line_log(wh).select("path").distinct()
    typed = written(type_lines(lines.join(done, "path", "left_anti")), "typed-lines")
    W.users_load(wh, feed_rows(typed, "users", "user_directory"))
    W.test_users_load(wh, feed_rows(typed, "test_users", "test_accounts"))
    W.promo_codes_load(wh, feed_rows(typed, "promo_codes", "promo_catalog"))
    W.append_slots(wh, feed_rows(typed, "transactions", "slot_transactions"))
    W.cancellations_ingest(wh, feed_rows(typed, "cancellations", "daily_cancellations"))
    W.rates_ingest(wh, feed_rows(typed, "rates", "daily_rates"))
    load_id = W.new_load_id("files")
    wh.append(_logged(typed).withColumn(W.LOAD_ID, F.lit(load_id)), "delivery/lines", [W.LOAD_ID], load_id)
    if not wh.users().isEmpty():
        W.validate_new_loads(wh)
    CT.name_tables(wh)


def _logged(typed: DataFrame) -> DataFrame:
    table = F.col("table_name")
    record = (
        F.when(table == "transactions", F.coalesce("transaction_id", F.lit(0)))
        .when(table == "cancellations", F.col("cancellation_id"))
        .when(table == "rates", F.col("update_id"))
        .when(table == "users", F.col("user_id").cast("long"))
        .when(table == "promo_codes", F.col("promo_code_id").cast("long")))
    time = (
        F.when(table == "transactions", epoch_seconds(F.col("created_at")))
        .when(table == "cancellations", parse_cancel_time(F.col("cancelled_at")))
        .when(table == "rates", epoch_seconds(F.col("timestamp"))))
    key = F.when(F.col("day").isNotNull(), F.concat_ws("_", "day", "slot"))
    return typed.select("path", "line_no", "table_name", key.alias("batch_key"), record.alias("record_id"),
                        time.alias("event_time"), "reject_reason", "raw_text")
