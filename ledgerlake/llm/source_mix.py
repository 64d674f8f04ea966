"""Interleaving of sources in proportion to target weights, with DataFrame functions only.

Each source is cut into blocks, and every slot of the mix takes one block.  In an
ideal mix all sources flow at once, each at its share; one that runs out leaves, and
the others keep their ratios.  A block is released when that flow reaches its start
and due when the flow reaches its end.  Every slot goes to the released block that is
due first.  This order meets all deadlines, so at every slot each source is less than
one block away from its exact share (Baruah et al., "Proportionate progress", 1996).

The slots are filled in cycles side by side.  What waits at the start of a cycle
depends on the slots before it, but not on all of them: blocks that were released one
longest span from release to deadline ago are all done by then, in whatever order.
So each cycle first goes through the one before it, starting from the right number of
waiting blocks, and from there on agrees with the one long sequence.  All rows are
kept, each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import column, let, packed, unpacked

# Rows of a source are numbered in this many parts side by side, so that a source
# with a third of all rows isn't numbered in one task.
PARTS = 4096
# Times this close to a slot's edge count as on it.  Any value below half a slot keeps all deadlines feasible.
EDGE = 1e-4
CHUNK_SLOTS = 1000


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.7) -> DataFrame:
    """``source, weight``: each source's rows to the ``power``, which lifts small sources above their share."""
    name = F.coalesce(column(docs, source), F.lit("")).alias("source")
    return docs.select(name).groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source",
                block_rows: int = 16, least_share: float = 1e-5) -> DataFrame:
    """``docs`` with ``slot`` (place of the row's block in the mix) and ``item`` (place in the block) added.

    ``weights`` holds ``source, weight``, one row per source and at most a few
    hundred sources; it is small by nature.  Weights count relative to their sum.
    Sources without a weight, or with one that isn't positive or is below
    ``least_share`` of the sum, get that share; a cycle is as long as the smallest share
    needs.  Within a source, rows follow a hash of their id, ties in any order.  A null
    source counts as the source with an empty name.  Sort by ``slot, item`` to read
    the mix in order.  Columns named ``slot`` or ``item`` are replaced.
    """
    rows = docs.select(packed(docs).alias("row"), F.coalesce(column(docs, source), F.lit("")).alias("source"),
                       F.xxhash64(column(docs, doc_id)).alias("spread"))
    rows = rows.withColumn("part", F.pmod("spread", F.lit(PARTS)))
    counts = docs.select(F.coalesce(column(docs, source), F.lit("")).alias("source"),
                         F.pmod(F.xxhash64(column(docs, doc_id)), F.lit(PARTS)).alias("part"))
    counts = counts.groupBy("source", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("source", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    block = lambda nth: F.floor(nth / block_rows)
    pieces = starts.select("source", "part", "start", F.explode(
        F.sequence(block(F.col("start")), block(F.col("start") + F.col("n") - 1))).alias("block"))
    blocks = pieces.filter(F.col("block") * block_rows >= F.col("start")).select("source", "block")
    order = _slots(_spans(blocks, _shares(counts, weights, block_rows, least_share)))
    places = pieces.join(order, ["source", "block"]).groupBy("source", "part", "start").agg(
        F.sort_array(F.collect_list("slot")).alias("slots"))  # later blocks of a source have later slots

    nth = F.col("start") + F.row_number().over(Window.partitionBy("source", "part").orderBy("spread")) - 1
    numbered = rows.join(places, ["source", "part"]).withColumn("nth", nth)
    slot = F.get("slots", (block(F.col("nth")) - block(F.col("start"))).cast("int"))
    return unpacked(numbered, "row", slot=slot, item=(F.col("nth") % block_rows).cast("int"))


def _shares(counts: DataFrame, weights: DataFrame, block_rows: int, least_share: float) -> DataFrame:
    """Per source its ``share`` and number of ``blocks``; beside them the same of all sources, as ``mix``.

    ``total`` is the number of all blocks, and ``length`` that of the slots in a cycle.
    """
    blocks = counts.groupBy("source").agg(F.ceil(F.sum("n") / block_rows).alias("blocks"))
    given = weights.select(F.coalesce("source", F.lit("")).alias("source"), "weight")
    given = given.groupBy("source").agg(F.max(F.when(F.col("weight") > 0, F.col("weight"))).alias("weight"))
    every = Window.partitionBy()  # one row per source
    share = F.greatest(F.coalesce(F.try_divide("weight", F.sum("weight").over(every)), F.lit(0.0)), F.lit(least_share))
    shares = blocks.join(given, "source", "left").select("source", "blocks", share.alias("share"))
    shares = shares.withColumn("share", F.col("share") / F.sum("share").over(every))
    longest = 1 / F.min("share").over(every) + 3  # slots from a release to its deadline, with both rounded
    return shares.select(
        "source", "share", "blocks", F.sum("blocks").over(every).alias("total"),
        (F.ceil(longest / CHUNK_SLOTS) * CHUNK_SLOTS).alias("length"),
        F.collect_list(F.struct("share", "blocks")).over(every).alias("mix"))


def _spans(blocks: DataFrame, shares: DataFrame) -> DataFrame:
    """Each block with the slot of its ``release`` and the one before which it is ``due``."""
    def reached(block: Column) -> Column:
        """The slots that all sources together have filled when the flow reaches the start of ``block``."""
        return let(block / F.col("share"), lambda time: F.aggregate(
            "mix", F.lit(0.0), lambda filled, s: filled + F.least(s["share"] * time, s["blocks"].cast("double"))))

    return blocks.join(F.broadcast(shares), "source").select(
        "source", "block", "blocks", "total", "length", F.floor(reached(F.col("block")) + EDGE).alias("release"),
        F.ceil(reached(F.col("block") + 1) - EDGE).alias("due"))


def _slots(spans: DataFrame) -> DataFrame:
    """``source, block, slot`` by earliest deadline first."""
    spans = spans.withColumn("cycle", F.floor(F.col("release") / F.col("length")))
    # A cycle holds the next block of every source that isn't through, so it tells how many were released before it.
    later = spans.groupBy("cycle", "source", "total", "length").agg((F.first("blocks") - F.min("block")).alias("n"))
    waiting = later.groupBy("cycle", "total", "length").agg(F.sum("n").alias("n")).select(
        (F.col("cycle") + 1).alias("cycle"), (F.col("total") - F.col("n") - F.col("cycle") * F.col("length")).alias("waiting"))

    both = spans.withColumn("cycle", F.explode(F.array("cycle", F.col("cycle") + 1))).filter("cycle * length < total")
    chunks = both.groupBy("cycle", "total", "length", F.floor(F.col("release") / CHUNK_SLOTS).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("release", "due", "source", "block"))).alias("spans"))
    cycles = chunks.groupBy("cycle", "total", "length").agg(F.sort_array(F.collect_list(F.struct("chunk", "spans"))).alias("chunks"))
    cycles = cycles.join(waiting, "cycle", "left").withColumn("first", F.greatest(F.col("cycle") - 1, F.lit(0)) * F.col("length"))
    end = F.least((F.col("cycle") + 1) * F.col("length"), "total")
    filled = cycles.select("cycle", "length", "first", F.posexplode(_earliest_deadline_first(end)).alias("at", "b"))
    return filled.select("b.source", "b.block", (F.col("first") + F.col("at")).alias("slot")).filter(
        F.col("slot") >= F.col("cycle") * F.col("length"))


def _earliest_deadline_first(end: Column) -> Column:
    """The blocks that take the slots from ``first`` up to ``end``, in order."""
    block = "struct<due:bigint,source:string,block:bigint>"
    none = F.array().cast(f"array<{block}>")

    def serve(queue: Column, slots: Column) -> tuple[Column, Column]:
        slots = slots.cast("int")
        return F.slice(queue, F.lit(1), slots), F.slice(queue, slots + 1, F.size(queue))

    def release(state: Column, span: Column) -> Column:
        """Fill the slots up to the release of ``span``, then let it wait with the others."""
        def move(queue: Column) -> Column:
            served, left = serve(queue, span["release"] - state["clock"])
            new = F.struct(span["due"].alias("due"), span["source"].alias("source"), span["block"].alias("block"))
            return F.struct(span["release"].alias("clock"), F.concat(left, F.array(new)).alias("queue"),
                            F.concat(state["order"], served).alias("order"))
        return let(F.sort_array(state["queue"]), move)

    def chunk(state: Column, part: Column) -> Column:
        start = F.struct(state["clock"].alias("clock"), state["queue"].alias("queue"), none.alias("order"))
        return let(F.aggregate(part["spans"], start, release), lambda s: F.struct(
            s["clock"].alias("clock"), s["queue"].alias("queue"), F.concat(state["orders"], F.array(s["order"])).alias("orders")))

    # Blocks that wait at the start are due before all others, and gone before the cycle's own slots begin.
    earlier = F.struct(F.lit(-1).alias("due"), F.lit("").alias("source"), F.lit(-1).alias("block")).cast(block)
    start = F.struct(F.col("first").alias("clock"), F.array_repeat(earlier, F.coalesce("waiting", F.lit(0)).cast("int")).alias("queue"),
                     F.array().cast(f"array<array<{block}>>").alias("orders"))
    return F.aggregate("chunks", start, chunk, lambda s: F.concat(
        F.flatten(s["orders"]), serve(F.sort_array(s["queue"]), end - s["clock"])[0]))
