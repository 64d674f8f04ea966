"""Delivered JSON-lines files as lines with their place: ``path, line_no, line``.

Below a delivery root lie ``day=YYYY-MM-DD/slot=HH-MM/transactions.jsonl``,
``cancellations/day=YYYY-MM-DD/cancellations.jsonl``,
``exchange_rates/day=YYYY-MM-DD/rates.jsonl`` and the files of ``reference/``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LINES = "path string, line_no long, line string"
DAY_FOLDERS = ("day=", "cancellations/day=", "exchange_rates/day=")
REFERENCE_FOLDER = "reference/"


def days_between(first_day: str, last_day: str) -> list[str]:
    """All days from ``first_day`` to ``last_day``, both included."""
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return [str(first + dt.timedelta(n)) for n in range((last - first).days + 1)]


def lines_of_days(lines: DataFrame, days: list[str]) -> DataFrame:
    """Lines in the folders of ``days`` and of the reference files; each folder is a filter that Parquet can apply."""
    wanted = F.col("path").startswith(REFERENCE_FOLDER)
    for day in days:
        for folder in DAY_FOLDERS:
            wanted = wanted | F.col("path").startswith(f"{folder}{day}/")
    return lines.filter(wanted)


def read_lines(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """The lines of all files below ``root`` for ``days``, and of the reference files.

    Only the folders of these days are listed, and a missing one has no lines.  Large
    files are read in splits; a line's number is its place in the split after all
    lines of the splits before.
    """
    root = root.rstrip("/")
    range_ = f"{{{','.join(days)}}}"
    patterns = [f"{root}/day={range_}/slot=*/*.jsonl", f"{root}/cancellations/day={range_}/*.jsonl",
                f"{root}/exchange_rates/day={range_}/*.jsonl", f"{root}/{REFERENCE_FOLDER}*.jsonl"]
    found = [text for p in patterns if (text := _text(spark, p)) is not None]
    if not found:
        return spark.createDataFrame([], LINES)
    numbered = []
    for text in found:
        sizes = text.groupBy("file", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("file", "split", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
        numbered.append(text.join(starts, ["file", "split"]).withColumn("line_no", F.col("start") + F.col("id") - F.col("first") + 1))
    folders = "|".join([*DAY_FOLDERS, REFERENCE_FOLDER])
    path = F.regexp_extract("file", rf"/((?:{folders})[^/]+(?:/[^/]+)*)$", 1)
    rows = numbered[0]
    for more in numbered[1:]:
        rows = rows.union(more)
    return rows.select(path.alias("path"), "line_no", "line")


def _text(spark: SparkSession, pattern: str) -> DataFrame | None:
    """Lines of the matching files with their file, split and ascending id; None when no file matches."""
    try:
        lines = spark.read.text(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
