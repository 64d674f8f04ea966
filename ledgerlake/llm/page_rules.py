"""Quality rules for documents, with DataFrame functions only.

Two kinds of rule meet here.  Rules on one text (too few words, too many
repeated passages) are array expressions inside the row.  The rule across
documents removes lines that many of a host's documents share, such as menus and
notices, and rejects the documents of which too little is left.  A text moves
once, to meet the positions of the lines that it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import BLANK_CLASS, BLANKS, column, let, line_key, without_lines

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words in a passage that counts as repeated


def judge_pages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                min_words: int = 10, max_repeat_percent: int = 20,
                common_docs: int = 10, min_left: float = 0.2) -> DataFrame:
    """One row per document with its counts, the verdict ``kept`` and the text without common lines.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeat_percent`` of the words lie in passages of five words that occur
    twice or more.  A line is common when more than ``common_docs`` documents of
    its host hold it, however many the host has.  Documents with equal texts
    count each; rows that repeat both id and text are one document.  A document is ``depleted`` when less than ``min_left`` of its characters is
    left without common lines.  ``kept``: neither failed nor depleted.  The counts
    are those of the text as it came.

    Null texts count as empty, which fails; null hosts form one host.  Ids may be
    null or repeated: every input row gets its row.
    """
    body = F.coalesce(column(docs, text), F.lit(""))
    rows = docs.select(column(docs, doc_id).alias("id"), body.alias("body"), F.coalesce(column(docs, host), F.lit("")).alias("host"))
    rows = rows.withColumn("doc", F.xxhash64("id", "body"))
    found = rows.join(_common_lines(rows, common_docs), ["host", "doc"], "left")
    left = F.when(F.col("lost").isNull(), F.col("body")).otherwise(without_lines(F.col("body"), F.col("lost")))
    counted = found.withColumn("words", F.array_remove(F.split("body", BLANK_CLASS + "+"), "")).withColumn("left", left).select(
        "id", "left",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _repeated_lines(F.col("body")).cast("long").alias("n_dup_lines"),
        _words_in_repeated_windows(F.col("words")).cast("long").alias("n_repeat_words"),
        F.when(F.col("lost").isNull(), 1.0).otherwise(_line_chars(F.col("left")) / _line_chars(F.col("body"))).alias("share_left"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counted.select(
        F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("share_left") >= min_left)).alias("kept"),
        "share_left", F.col("left").alias(text),
    )


def _common_lines(rows: DataFrame, common_docs: int) -> DataFrame:
    """``host, doc, lost``: the positions of common lines in the documents that hold some."""
    # The shuffles below carry hashes and positions only.
    keys = F.transform(F.split("body", "\n"), line_key)
    lines = rows.select("host", "doc", F.posexplode(keys).alias("at", "key")).filter("key != ''").select(
        "host", "doc", "at", F.xxhash64("key").alias("line"))
    common = (
        lines.select("host", "line", "doc").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("docs"))
        .filter(F.col("docs") > common_docs)
        .select("host", "line")
    )
    return lines.join(common, ["host", "line"]).groupBy("host", "doc").agg(F.collect_set("at").alias("lost"))


def _line_chars(body: Column) -> Column:
    """Characters in the lines of a text, without blanks at their ends."""
    return F.aggregate(F.split(body, "\n"), F.lit(0), lambda total, line: total + F.char_length(F.btrim(line, F.lit(BLANKS))))


def _repeated_lines(body: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    filled = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _words_in_repeated_windows(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text.

    Most texts repeat no window, which the set of window hashes shows.  In the
    others the hashes are sorted with their positions, equal neighbours are the
    repeated ones, and each of those covers the words up to the next one's start.
    """
    def windows(word: Column) -> Column:
        each = F.transform(word, lambda h, i: F.xxhash64(h, *[F.get(word, i + k) for k in range(1, WINDOW)]))
        return F.slice(each, 1, F.size(word) - (WINDOW - 1))

    def repeated(placed: Column) -> Column:
        same = lambda window, i: F.coalesce(F.get(placed, i)["h"] == window["h"], F.lit(False))
        found = F.filter(placed, lambda window, i: same(window, i - 1) | same(window, i + 1))
        return F.sort_array(F.transform(found, lambda window: window["at"]))

    def covered(at: Column) -> Column:
        each = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(each, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(placed, repeated), covered))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(let(hashed, windows), count))
