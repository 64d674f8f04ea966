"""A Merkle tree over a data set, with a proof for every row.

Rows are the leaves, in order within their group.  Aligned blocks of leaves are
hashed inside one task each.  The blocks then exchange digests as in a butterfly
network: in every round, up to ``fanout`` blocks that stand at the same place of
neighbouring subtrees swap the roots of these subtrees, and each of them hashes the
common parent itself.  So every block gathers its own proof on the way up, no digest
has to travel down again, and a round deals the blocks evenly, however few nodes are
left at its level.  The roots of the groups are the leaves of a second tree of the
same kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import column, let, packed, unpacked
from ledgerlake.session import written

BLOCK_LEVELS = 7  # levels of the tree that are hashed inside a block of leaves
PROOF = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of values as text, each after its length in bytes, so that no two records read the same; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def prove_rows(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", fanout: int = 3) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof`` added.

    ``leaf`` holds each row's digest.  Within a group, leaves follow ``order``; every
    ``fanout`` consecutive nodes, or the fewer at the end, become the SHA-256 of their
    joined digests until one is left, the group's ``subroot``.  Subroots in the order of
    their groups become ``root`` likewise.  ``proof`` lists, level by level, the digests
    on the left and right of the row's own node; :func:`fold` leads from leaf to root.

    A null group is a group of its own and comes first, as does a null in ``order``.
    Equal places are ordered by digest, and equal rows have proofs of their own.  A null
    digest counts as an empty text.  Columns named like an added one are replaced.  All
    columns are shuffled, so pass digests rather than texts.
    """
    keyed = rows.select(packed(rows).alias("row"), F.coalesce(column(rows, leaf), F.lit("")).alias("leaf"),
                        column(rows, group).alias("grp"), column(rows, order).alias("ord"))
    leaves = _numbered(keyed, "leaves", "grp", "ord", "leaf")
    groups = leaves.groupBy("grp").agg(F.min("at").alias("tree"), F.count("*").alias("leaves"))
    groups = _numbered(groups, "groups", "tree").withColumnRenamed("at", "place").withColumnRenamed("grp", "own")
    size = fanout**BLOCK_LEVELS
    n_groups, longest = groups.agg(F.count("*"), F.coalesce(F.max("leaves"), F.lit(0))).first()

    blocks = F.ceil(F.col("leaves") / size).cast("long")
    placed = leaves.join(groups, F.col("grp").eqNullSafe(F.col("own"))).withColumn("at", F.col("at") - F.col("tree"))
    placed = placed.withColumn("blocks", blocks).withColumn("block", F.expr(f"at div {size}"))
    by_place = lambda a, b: (a["at"] - b["at"]).cast("int")
    gathered = lambda *kept: placed.groupBy("tree", "block").agg(
        F.max("blocks").alias("blocks"), F.array_sort(F.collect_list(F.struct("at", *kept)), by_place).alias("leaves"))
    levels = _levels(F.col("leaves.leaf"), F.col("blocks") > 1, fanout)
    tops = gathered("leaf").select("tree", F.col("blocks").alias("nodes"), F.col("block").alias("at"),
                                   F.element_at(levels, -1)[0].alias("node"))
    climbed = written(_butterfly(tops, -(-longest // size), fanout), "blocks")

    subroots = climbed.filter("at = 0").join(groups, "tree").select(
        F.lit(0).alias("tree"), F.lit(n_groups).cast("long").alias("nodes"), F.col("place").alias("at"), "node", F.col("tree").alias("own"))
    roots = written(_butterfly(subroots, n_groups, fanout), "groups").select(
        F.col("own").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("last"))
    above = climbed.join(roots, "tree").select(
        "tree", F.col("at").alias("block"), F.col("node").alias("subroot"), "root", F.concat("proof", "last").alias("above"))

    full = gathered("leaf", "row").join(above, ["tree", "block"])
    found = full.select("subroot", "root", F.explode(_proofs(levels, F.col("leaves.row"), F.col("above"), fanout)).alias("found"))
    return unpacked(found.select("subroot", "root", "found.row", "found.proof"), "row",
                    subroot=F.col("subroot"), root=F.col("root"), proof=F.col("proof"))


def _numbered(df: DataFrame, name: str, *order: str) -> DataFrame:
    """``df``, written in its order, with ``at``: each row's place in the whole, from 0.

    Ranges of rows are sorted side by side; only the number of rows in each range is
    added up in one place.
    """
    table = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()), name)
    part = F.shiftrightunsigned("_id", 33)  # the id holds the range above 33 bits of the row's place in it
    sizes = table.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = table.withColumn("part", part).join(F.broadcast(starts), "part")
    return placed.withColumn("at", F.col("start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).select(*df.columns, "at")


def _levels(leaves: Column, more: Column, fanout: int) -> Column:
    """The nodes of a block, level by level from the leaves up; with ``more`` blocks in the tree up to the full height."""
    def up(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / fanout).cast("int") - 1)
        return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * fanout + 1, F.lit(fanout)), ""), 256))

    def step(levels: Column, _: Column) -> Column:
        return let(F.element_at(levels, -1), lambda top: F.when(
            more | (F.size(top) > 1), F.concat(levels, F.array(up(top)))).otherwise(levels))

    return F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(leaves), step)


def _beside(run: Column, own: Column) -> Column:
    """What a proof holds of a run of nodes: those left and right of the node at ``own``."""
    return F.struct(F.array_join(F.slice(run, F.lit(1), own), "").alias("left"),
                    F.array_join(F.slice(run, own + 2, F.size(run)), "").alias("right"))


def _proofs(levels: Column, rows: Column, above: Column, fanout: int) -> Column:
    """Each of a block's rows with its proof."""
    def beside(nth: Column):
        def run(nodes: Column, level: Column) -> Column:
            node = F.floor(nth / F.pow(F.lit(fanout), level)).cast("int")
            return _beside(F.slice(nodes, node - node % fanout + 1, F.lit(fanout)), node % fanout)
        return run

    def prove(below: Column) -> Column:
        return F.transform(rows, lambda row, nth: F.struct(
            row.alias("row"), F.concat(F.transform(below, beside(nth)), above).alias("proof")))

    return let(let(levels, lambda all_: F.slice(all_, F.lit(1), F.size(all_) - 1)), prove)


def _butterfly(nodes: DataFrame, most: int, fanout: int) -> DataFrame:
    """``nodes`` with the root of their tree as ``node``, and the way there as ``proof``.

    ``nodes`` has ``tree``, the number of its ``nodes``, the place ``at`` among them and the
    digest ``node``; ``most`` is the largest such number.  In a round, the members of a
    subtree of ``span`` nodes all know its root.  Each meets those at the same place of the
    neighbouring subtrees.  Where the last subtree is short, its members stand in for
    the places it lacks.
    """
    kept = [c for c in nodes.columns if c != "node"]
    nodes, span = nodes.withColumn("proof", F.array().cast(PROOF)), 1
    while span < most:
        own, place = F.expr(f"at div {span}"), F.col("at") % span
        held = F.least(F.lit(span), F.col("nodes") - own * span)  # members of the own subtree
        last = F.when(own % fanout == 0, held).otherwise(F.lit(span)) - 1
        sent = nodes.select("*", own.alias("sub"), place.alias("place"), F.explode(F.sequence(place, last, held)).alias("seat"))
        member = F.when(F.col("seat") == F.col("place"), F.struct(*kept, "sub", "node", "proof"))
        met = sent.groupBy("tree", F.expr(f"sub div {fanout}").alias("parent"), "seat").agg(
            F.sort_array(F.collect_list(F.struct("sub", "node"))).alias("run"), F.collect_list(member).alias("members"))
        met = met.select("run", F.explode("members").alias("m"))
        open_ = F.col("m.nodes") > span
        nodes = met.select(
            *[F.col(f"m.{c}").alias(c) for c in kept],
            F.when(open_, F.sha2(F.array_join("run.node", ""), 256)).otherwise(F.col("m.node")).alias("node"),
            F.when(open_, F.concat("m.proof", F.array(_beside(F.col("run.node"), (F.col("m.sub") % fanout).cast("int")))))
            .otherwise(F.col("m.proof")).alias("proof"))
        span *= fanout
    return nodes
