"""Removal of lines that many documents repeat, with DataFrame functions only.

Lines are exploded by their normalised key, keys are counted over documents,
and lines over the limit are dropped everywhere but in the last document that
holds them.  Keys travel as two 64-bit hashes, each document sends a key once
and counts combine before the shuffle, so a line found in every document costs
one row per task.  A document's text moves once, to meet the positions of the
lines that it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import column, line_key, packed, unpacked, without_lines


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped`` added.

    A line's key is the line without blanks at its ends and with A-Z in lower
    case.  Keys of at least ``min_chars`` characters in at least ``min_docs``
    documents lose all their lines except those of the document with the largest
    id among the holders.  The lines left are joined by line feeds in their order.

    A null or empty text is one empty line and comes back as an empty text.  A
    null id counts as smaller than all others.  A repeated row counts as a
    document of its own, and both copies get the same result.  Columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    rows = docs.select(
        packed(docs).alias("row"),
        column(docs, doc_id).alias("id"),
        F.coalesce(column(docs, text), F.lit("")).alias("body"),
    )
    lines = _keys(rows).select("id", "body_hash", F.posexplode("keys").alias("at", "key"))
    lines = lines.filter(F.char_length("key") >= min_chars).select("id", "body_hash", "at", *_hashes(F.col("key")))
    held = _keys(rows).select("id", F.explode(F.array_distinct("keys")).alias("key"))
    held = held.filter(F.char_length("key") >= min_chars).select("id", *_hashes(F.col("key")))
    frequent = (
        held.groupBy("h1", "h2")
        .agg(F.count("*").alias("docs"), F.max("id").alias("last_id"))
        .filter(F.col("docs") >= min_docs)
        .select("h1", "h2", "last_id")
    )
    lost = (
        lines.join(frequent, ["h1", "h2"])
        .filter(F.coalesce(F.col("id") < F.col("last_id"), F.col("last_id").isNotNull()))
        .groupBy("id", "body_hash")
        .agg(F.collect_set("at").alias("lost"))
        .select(F.col("id").alias("lost_id"), F.col("body_hash").alias("lost_hash"), "lost")
    )
    found = rows.withColumn("body_hash", F.xxhash64("body")).join(
        lost, F.col("id").eqNullSafe(F.col("lost_id")) & (F.col("body_hash") == F.col("lost_hash")), "left"
    )
    return unpacked(
        found, "row",
        **{text: F.when(F.col("lost").isNull(), F.col("body")).otherwise(without_lines(F.col("body"), F.col("lost")))},
        n_lines=(F.char_length("body") - F.char_length(F.replace("body", F.lit("\n"))) + 1).cast("long"),
        n_dropped=F.coalesce(F.size("lost"), F.lit(0)).cast("long"),
    )


def _keys(rows: DataFrame) -> DataFrame:
    keys = F.transform(F.split("body", "\n"), line_key)
    return rows.select("id", F.xxhash64("body").alias("body_hash"), keys.alias("keys"))


def _hashes(key: Column) -> list[Column]:
    """128 bits of hash: at 10^12 lines, 64 bits alone would merge different ones."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]
