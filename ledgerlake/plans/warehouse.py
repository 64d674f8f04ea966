"""The stored warehouse: raw, dimension, clean and report tables in one root folder.

Writes are atomic and idempotent through a commit log.  Every load writes its
rows under its own ``_load_id`` partition and then appends that id to the
table's commit log; readers only see committed load ids, so a load that
crashed halfway is invisible and its rerun starts afresh.  A load with a
deterministic id (a stream micro-batch) overwrites its own partitions when it
is replayed, so it never doubles rows.  One load id covers a whole run (a
backfill of many slots writes one partition per month, not one per slot),
which keeps files few and large.  Raw and clean are separate writes; clean is
validated per committed raw load, so a load that stopped between the two
writes is completed by the next run.

Layout under ``root``::

    raw/transactions      partitioned by month of created_at, then _load_id
    raw/cancellations     partitioned by month of cancelled_at, then _load_id
    raw/exchange_rates    partitioned by _load_id
    raw/rejects           partitioned by _load_id
    raw/slots             the slot files of each load of transactions
    dim/users, dim/test_users, dim/promo_codes
    clean/versions        valid versions, partitioned by month, then _load_id
    clean/compacted/<id>  compacted current versions (see ``compact_clean``)
    clean/pointer         which compacted folder readers use
    clean/by_month        the clean table that SQL reads by name (see ``catalog``)
    delivery/lines        what became of each delivered line
    stream/routing        one row per routed topic message
    commits/<table>       committed load ids of each table
    reports/<name>        written reports
    reports/by_day/<name> reports of which a refresh rewrites single days (see ``report_days``)
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlake import schemas as S
from ledgerlake.plans import clean as C
from ledgerlake.plans import dimensions as D
from ledgerlake.plans import raw as R

MONTH = "month"
LOAD_ID = "_load_id"

COMMITS = T.StructType([T.StructField(LOAD_ID, T.StringType()),
                        T.StructField("committed_at", T.TimestampType())])

SLOTS = T.StructType([T.StructField("_batch_id", T.StringType()), T.StructField(LOAD_ID, T.StringType())])


def new_load_id(kind: str) -> str:
    """A unique id for one load run."""
    return f"{kind}-{uuid.uuid4().hex[:16]}"


def month_of(ts: Column) -> Column:
    """Month partition key of a timestamp: year * 100 + month."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


class Warehouse:
    """Tables of one warehouse root, with idempotent appends and load-once dimensions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # --- paths and reads -------------------------------------------------------------------
    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        """Whether anything was written to a stored table yet."""
        try:
            self.spark.read.schema(COMMITS).parquet(self.path(table))
            return True
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return False
            raise

    def read_files(self, table: str, schema: T.StructType) -> DataFrame:
        """Every file of a stored table, or an empty typed DataFrame when nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def committed(self, table: str) -> DataFrame:
        """Load ids committed to a table (one row per load run, so broadcast-sized)."""
        return self.read_files(f"commits/{table}", COMMITS).select(LOAD_ID).distinct()

    def pending(self, source: str, target: str) -> list[str]:
        """Ids of loads committed to ``source`` that ``target`` doesn't cover yet: few, and known before a plan is made."""
        return sorted(r[0] for r in self.committed(source).join(self.committed(target), LOAD_ID, "left_anti").collect())

    def clean_versions_of(self, load_ids: list[str]) -> DataFrame:
        """Valid versions of the given loads; the ids are partition filters, so nothing else is read."""
        return self.read_files("clean/versions", _with_storage(_clean_schema())).filter(F.col(LOAD_ID).isin(load_ids))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The committed rows of a table that has a commit log, else all its rows."""
        df = self.read_files(table, schema)
        if LOAD_ID in schema.fieldNames():
            df = df.join(F.broadcast(self.committed(table)), LOAD_ID, "left_semi")
        return df

    def commit(self, table: str, load_ids: list[str] | DataFrame) -> None:
        """Make loads visible to readers by appending their ids to the table's commit log."""
        if isinstance(load_ids, DataFrame):
            ids = load_ids.select(LOAD_ID)
        else:
            ids = self.spark.createDataFrame([(i,) for i in load_ids], f"{LOAD_ID} string")
        ids.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(
            self.path(f"commits/{table}"))

    def raw_transactions(self) -> DataFrame:
        return self._without_storage(self.read("raw/transactions", _with_storage(S.TRANSACTIONS_RAW)),
                                     S.TRANSACTION_COLUMNS)

    def raw_cancellations(self) -> DataFrame:
        return self._without_storage(self.read("raw/cancellations", _with_storage(S.CANCELLATIONS_RAW)),
                                     S.CANCELLATION_COLUMNS)

    def raw_rates(self) -> DataFrame:
        return self._without_storage(self.read("raw/exchange_rates", _with_load(S.RATES_RAW)), S.RATE_COLUMNS)

    def rejects(self) -> DataFrame:
        return self._without_storage(self.read("raw/rejects", _with_load(S.REJECTS)), S.REJECT_COLUMNS)

    def dimension(self, table: str, schema: T.StructType) -> DataFrame:
        """A dimension's rows once its load is committed; none before, even if a broken load left files."""
        if self.committed(table).isEmpty():
            return self.spark.createDataFrame([], schema)
        return self.read_files(table, schema)

    def users(self) -> DataFrame:
        return self.dimension("dim/users", S.USERS)

    def test_users(self) -> DataFrame:
        return self.dimension("dim/test_users", S.TEST_USERS)

    def promo_codes(self) -> DataFrame:
        return self.dimension("dim/promo_codes", S.PROMO_CODES)

    def clean_versions(self) -> DataFrame:
        return self._without_storage(self.read("clean/versions", _with_storage(_clean_schema())), S.CLEAN_COLUMNS)

    def clean_versions_with_loads(self) -> DataFrame:
        return self.read("clean/versions", _with_storage(_clean_schema()))

    def compacted(self) -> tuple[DataFrame, DataFrame] | None:
        """The latest compacted clean table and the load ids it covers, if any."""
        pointers = self.read("clean/pointer", T.StructType([
            T.StructField("name", T.StringType()), T.StructField("path", T.StringType()),
            T.StructField("created", T.TimestampType())]))
        latest = pointers.orderBy(F.col("created").desc(), F.col("name").desc()).limit(1).collect()
        if not latest:
            return None
        name = latest[0]["name"]
        data = self.spark.read.parquet(self.path(f"clean/compacted/{name}")).select(*S.CLEAN_COLUMNS)
        covered = self.spark.read.parquet(self.path(f"clean/compacted/{name}-covered"))
        return data, covered

    def clean(self) -> DataFrame:
        """The current version of every transaction: the compacted table plus later versions."""
        versions = self.clean_versions_with_loads()
        compacted = self.compacted()
        if compacted is None:
            return C.current_versions(versions.select(*S.CLEAN_COLUMNS))
        data, covered = compacted
        later = versions.join(F.broadcast(covered), LOAD_ID, "left_anti").select(*S.CLEAN_COLUMNS)
        return C.current_versions(data.unionByName(later))

    @staticmethod
    def _without_storage(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.select(*columns)

    # --- writes ----------------------------------------------------------------------------
    def append(self, df: DataFrame, table: str, partition_by: list[str], load_id: str | None = None) -> None:
        """Write rows under their load partitions, replacing only those partitions, then commit.

        With ``load_id`` the load is committed right after its data; without,
        the caller commits (for writes whose ids come from the data).
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(table))
        )
        if load_id is not None:
            self.commit(table, [load_id])

    def load_once(self, df: DataFrame, table: str) -> bool:
        """Write a dimension only while it holds no rows; returns whether it was written.

        A load that broke off has no commit, so the next one replaces what it left.
        """
        if not self.committed(table).isEmpty():
            return False
        df.write.mode("overwrite").parquet(self.path(table))
        if not self.read_files(table, df.schema).isEmpty():
            self.commit(table, [new_load_id("files")])
        return True


def _with_storage(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(MONTH, T.IntegerType()),
                                               T.StructField(LOAD_ID, T.StringType())])


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(LOAD_ID, T.StringType())])


def raw_transactions_schema() -> T.StructType:
    """Columns of the stored raw transactions, month and load included."""
    return _with_storage(S.TRANSACTIONS_RAW)


def _clean_schema() -> T.StructType:
    return T.StructType([f for f in S.TRANSACTIONS_RAW.fields if f.name != "_batch_id"])


# --- dimensions ---------------------------------------------------------------------------------

def users_load(wh: Warehouse, user_rows: DataFrame) -> bool:
    """Load the users dimension once."""
    return wh.load_once(D.users(user_rows), "dim/users")


def test_users_load(wh: Warehouse, rows: DataFrame) -> bool:
    """Load the test-user dimension once."""
    return wh.load_once(D.test_users(rows), "dim/test_users")


def promo_codes_load(wh: Warehouse, rows: DataFrame) -> bool:
    """Load the promo-code dimension once."""
    return wh.load_once(D.promo_codes(rows), "dim/promo_codes")


# --- transactions -------------------------------------------------------------------------------

def append_transactions(wh: Warehouse, rows: DataFrame, load_id: str) -> None:
    """Append raw transaction rows laid out by month of created_at under one load id, then commit."""
    out = rows.select(*S.TRANSACTION_COLUMNS).withColumn(MONTH, month_of(F.col("created_at"))).withColumn(
        LOAD_ID, F.lit(load_id))
    wh.append(out.sortWithinPartitions(MONTH, "transaction_id"), "raw/transactions", [MONTH, LOAD_ID], load_id)


def loaded_batch_ids(wh: Warehouse) -> DataFrame:
    """Batch ids of the slot files that the raw transaction table holds."""
    return wh.read_files("raw/slots", SLOTS).join(wh.committed("raw/transactions"), LOAD_ID, "left_semi").select("_batch_id").distinct()


def slot_ingest(wh: Warehouse, slot_rows: DataFrame, loaded_at: Column | None = None) -> None:
    """Load 10-minute slot files into raw, skipping slots already loaded, then validate into clean.

    All slots of one run share one load id, committed after the data, so a
    slot is loaded whole or not at all.  Slots whose batch id the raw table
    already holds are skipped; the set of batch ids has one row per slot
    (bounded by the calendar), so it is broadcast.
    """
    append_slots(wh, slot_rows, loaded_at)
    validate_new_loads(wh)


def append_slots(wh: Warehouse, slot_rows: DataFrame, loaded_at: Column | None = None) -> None:
    """The raw half of :func:`slot_ingest`."""
    typed = R.file_transactions(slot_rows, loaded_at)
    new = typed.join(F.broadcast(loaded_batch_ids(wh)), "_batch_id", "left_anti")
    load_id = new_load_id("files")
    # The list of slots counts once the load itself is committed.
    slots = new.select("_batch_id").distinct().withColumn(LOAD_ID, F.lit(load_id))
    slots.coalesce(1).write.mode("append").parquet(wh.path("raw/slots"))
    append_transactions(wh, new, load_id)


def slot_range_backfill(wh: Warehouse, slot_rows: DataFrame, start: str, end: str,
                        loaded_at: Column | None = None) -> None:
    """Load every slot whose start lies in [start, end) in one scan, skipping loaded slots.

    ``slot_rows`` should be the feed read for the days of the range (so only
    those folders are listed); the day and slot filters below prune the rest
    and push down to the scan.
    """
    from ledgerlake.functions.times import slot_start

    begin, stop = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_days = slot_rows.filter((F.col("slot_day") >= F.date_format(begin, "yyyy-MM-dd"))
                               & (F.col("slot_day") <= F.date_format(stop, "yyyy-MM-dd")))
    start_col = slot_start(F.col("slot_day"), F.col("slot"))
    slot_ingest(wh, in_days.filter((start_col >= begin) & (start_col < stop)), loaded_at)


def validate_new_loads(wh: Warehouse) -> None:
    """Validate committed raw loads not yet in clean against the current users.

    Refuses to run while the users dimension is empty.  Clean rows keep their
    raw load id, so a validation that crashed before its commit is redone into
    the same partitions, which replaces rather than doubles them.
    """
    users = wh.users()
    C.require_users(users)
    load_ids = wh.pending("raw/transactions", "clean/versions")
    if not load_ids:
        return
    new = wh.read_files("raw/transactions", _with_storage(S.TRANSACTIONS_RAW)).filter(F.col(LOAD_ID).isin(load_ids))
    valid = (
        C.complete_rows(new)
        .join(D.real_users(users), "user_id", "left_semi")
        .select(*S.CLEAN_COLUMNS, LOAD_ID)
    )
    out = valid.withColumn(MONTH, month_of(F.col("created_at")))
    wh.append(out.sortWithinPartitions(MONTH, "transaction_id"), "clean/versions", [MONTH, LOAD_ID])
    wh.commit("clean/versions", load_ids)


def compact_clean(wh: Warehouse) -> str:
    """Rewrite the clean history as one current version per id into a new folder, then switch to it.

    The set of clean loads it covers is written first and read back, so a load
    committed while compaction runs is left for the next one rather than lost.
    The new table starts from the previous compaction plus the versions of
    loads committed since, so its cost follows the new data, not the whole
    history.  Rows keep their arrival time: every report on the compacted
    table equals the report on the full history, and compacting again changes
    nothing.  The new folder is written beside the old one, never over a
    location being read; readers switch when its pointer row is appended, the
    last step.
    """
    name = uuid.uuid4().hex[:12]
    covered_path = wh.path(f"clean/compacted/{name}-covered")
    wh.committed("clean/versions").write.parquet(covered_path)
    covered = wh.spark.read.parquet(covered_path)
    versions = wh.clean_versions_with_loads().join(F.broadcast(covered), LOAD_ID, "left_semi")
    previous = wh.compacted()
    if previous is None:
        history = versions.select(*S.CLEAN_COLUMNS)
    else:
        data, prev_covered = previous
        newer = versions.join(F.broadcast(prev_covered), LOAD_ID, "left_anti").select(*S.CLEAN_COLUMNS)
        history = data.unionByName(newer)
    target = wh.path(f"clean/compacted/{name}")
    current = C.current_versions(history)
    current.withColumn(MONTH, month_of(F.col("created_at"))).write.partitionBy(MONTH).parquet(target)
    pointer = wh.spark.createDataFrame([(name, target)], "name string, path string").withColumn(
        "created", F.current_timestamp())
    pointer.write.mode("append").parquet(wh.path("clean/pointer"))
    return target


# --- daily files --------------------------------------------------------------------------------

def _present_dates(wh: Warehouse, table: str, schema: T.StructType) -> DataFrame:
    return wh.read(table, schema).select("_batch_date").distinct()


def append_cancellations(wh: Warehouse, rows: DataFrame, load_id: str) -> None:
    """Append raw cancellation rows laid out by month of cancelled_at under one load id, then commit."""
    out = rows.select(*S.CANCELLATION_COLUMNS).withColumn(MONTH, month_of(F.col("cancelled_at")))
    wh.append(out.withColumn(LOAD_ID, F.lit(load_id)), "raw/cancellations", [MONTH, LOAD_ID], load_id)


def append_rates(wh: Warehouse, rows: DataFrame, load_id: str) -> None:
    """Append raw exchange rates under one load id, then commit."""
    wh.append(rows.select(*S.RATE_COLUMNS).withColumn(LOAD_ID, F.lit(load_id)), "raw/exchange_rates", [LOAD_ID], load_id)


def cancellations_ingest(wh: Warehouse, rows: DataFrame, loaded_at: Column | None = None) -> None:
    """Load daily cancellation files, skipping days present in raw (any source), quarantining bad times.

    A day's rejected rows are written once, whether or not the day is skipped.
    """
    load_id = new_load_id("files")
    parsed = R.file_cancellations_parsed(rows, loaded_at)
    present = _present_dates(wh, "raw/cancellations", _with_storage(S.CANCELLATIONS_RAW))
    accepted = R.without_streamed_days(parsed.filter(F.col("cancelled_at").isNotNull()), present)
    known = wh.rejects().filter(F.col("origin") == R.CANCELLATION_FILE).select(F.col("file_day").alias("known_day")).distinct()
    rejects = R.file_cancellation_rejects(parsed)
    rejects = rejects.join(F.broadcast(known), F.col("file_day").eqNullSafe(F.col("known_day")), "left_anti").withColumn(
        LOAD_ID, F.lit(load_id))
    wh.append(rejects, "raw/rejects", [LOAD_ID], load_id)
    append_cancellations(wh, accepted, load_id)


def rates_ingest(wh: Warehouse, rows: DataFrame, loaded_at: Column | None = None) -> None:
    """Load daily rate files, skipping days already present in raw (any source)."""
    load_id = new_load_id("files")
    present = _present_dates(wh, "raw/exchange_rates", _with_load(S.RATES_RAW))
    typed = R.without_streamed_days(R.file_rates(rows, loaded_at), present)
    append_rates(wh, typed, load_id)


# --- topic (batch form; the stream uses the same writers per micro-batch) ---------------------

def write_topic_batch(wh: Warehouse, classified: DataFrame, load_id: str) -> None:
    """Write one block of classified topic messages to the raw tables, rejects and routing log.

    The routing log is written last: a block is complete once its routing rows
    are committed.
    """
    append_transactions(wh, R.topic_transactions(classified), load_id)
    lid = F.lit(load_id)
    append_cancellations(wh, R.topic_cancellations(classified), load_id)
    append_rates(wh, R.topic_rates(classified), load_id)
    wh.append(R.topic_rejects(classified).withColumn(LOAD_ID, lid), "raw/rejects", [LOAD_ID], load_id)
    routing = classified.select(
        "partition_id", "offset_no", "publish_time", "kind", "routed_to",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"),
    ).withColumn(LOAD_ID, lid)
    wh.append(routing.sortWithinPartitions("partition_id", "offset_no"), "stream/routing", [LOAD_ID], load_id)
