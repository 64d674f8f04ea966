"""Near-duplicate documents by a Hamming join of short MinHash signatures.

A document's set is its distinct runs of a few words.  Its signature holds 50
symbols of 8 bits; two documents differ in a symbol about as often as their sets
differ.  The signature is split into 10 chunks of 5 symbols.  If two signatures
differ in at most 19 symbols, then by the pigeonhole principle some chunk differs
in one symbol at most, so both produce the same key once that symbol is left out.
Every chunk is therefore entered under 5 keys, one for each symbol that may be
wrong, and no pair within distance 19 is missed.

Pairs within a large group of copies are never listed in full.  Documents with
equal sets are one node.  Under each key, members first meet the key's smallest
member.  Those that this leaves outside the key's main component then meet the
component's centre, the document that shares most keys with others.  A document
that is not linked to the centre can only be linked to another one if both differ
from the centre in some of the same runs.  So documents meet where they share a rare
difference, and near misses that differ from the centre each in their own way never
meet.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import column
from ledgerlake.operators.components import connected_components
from ledgerlake.session import written

CHUNKS, CHUNK_SYMBOLS = 10, 5
MAX_DISTANCE = 2 * CHUNKS - 1
PARTNERS = 500  # texts compared with one text in one task
BROADCAST_ROWS = 1_000_000  # pairs of ids, 16 bytes each

_RANDOM = np.random.default_rng(20)
_SYMBOLS = CHUNKS * CHUNK_SYMBOLS
_FLIPS = _RANDOM.integers(0, 2**63, _SYMBOLS, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, _SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than space, tab and line ends, with A-Z in
    lower case.  A text of fewer than ``shingle_words`` words has one shingle, its
    whole sequence.  Documents are linked when their sets' intersection is at least
    ``min_percent`` of their union; ``component_id`` is the smallest id reachable by
    links and ``kept`` marks that document.

    Texts that are null or without words link with nothing and are kept.  So are
    rows with a null id, whose component is null.  Rows that share an id are one
    document to the links.
    """
    source = docs.select(column(docs, doc_id).cast("long").alias("id"), column(docs, text).alias("text"))
    # Ids travel as text: beside a null, pandas would round large numbers.
    sketches = source.select(F.col("id").cast("string"), "text").mapInPandas(
        _sketcher(shingle_words), "id string, n_shingles long, set_1 long, set_2 long, chunks array<long>")
    sketches = written(sketches.withColumn("id", F.col("id").cast("long")), "sketches")
    filled = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    nodes = filled.groupBy("n_shingles", "set_1", "set_2").agg(F.min("id").alias("node"), F.first("chunks").alias("chunks"))
    nodes = written(nodes, "nodes")

    members = _shared_keys(nodes)
    lowest = members.groupBy("key").agg(F.min("node").alias("other"))
    first = members.join(lowest, "key").filter("node != other").select("node", "other").distinct()
    sizes = nodes.select("node", "n_shingles", *_chunk_columns())
    first = _close(first.join(sizes, "node").join(_renamed(sizes), "other"), min_percent)
    links = _confirmed(source, first, shingle_words, min_percent)

    components = connected_components(links, "node", "other")
    links = links.union(_across_components(source, members, components, shingle_words, min_percent))
    found = connected_components(links, "node", "other")

    placed = nodes.join(found, "node", "left").select(
        "n_shingles", "set_1", "set_2", F.coalesce("component_id", "node").alias("component_id"))
    result = sketches.drop("chunks").join(placed, ["n_shingles", "set_1", "set_2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return result.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``size`` words in ``text``, sorted."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII blanks only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _STEP + hashes[k : len(words) - size + 1 + k]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * _MIX)


def _sketcher(size: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, size) for text in batch["text"]]
            counts = np.array([len(s) for s in sets], np.int64)
            out = pd.DataFrame({"id": batch["id"], "n_shingles": counts, "set_1": 0, "set_2": 0, "chunks": None})
            full = np.flatnonzero(counts)
            if len(full):
                together = np.concatenate([sets[i] for i in full])
                starts = np.cumsum(counts[full]) - counts[full]
                out.loc[out.index[full], "set_1"] = np.add.reduceat(together, starts).view(np.int64)
                out.loc[out.index[full], "set_2"] = np.bitwise_xor.reduceat(together * _STEP, starts).view(np.int64)
                symbols = np.empty((len(full), _SYMBOLS), np.uint8)
                for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
                    lowest = np.minimum.reduceat((together ^ flip) * factor, starts)
                    symbols[:, i] = ((lowest * _MIX) >> np.uint64(56)).astype(np.uint8)
                chunks = symbols.reshape(len(full), CHUNKS, CHUNK_SYMBOLS).astype(np.int64) << (8 * np.arange(CHUNK_SYMBOLS))
                filled = np.empty(len(batch), object)
                filled[full] = list(chunks.sum(axis=2))
                out["chunks"] = filled
            yield out

    return sketch


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """``key, node`` for the keys that at least two nodes have."""
    def keys(chunk: Column, at: Column) -> Column:
        return F.array(*[
            chunk.bitwiseAND(F.lit(~(255 << 8 * wrong))) + F.shiftleft((at * CHUNK_SYMBOLS + wrong).cast("long"), 8 * CHUNK_SYMBOLS)
            for wrong in range(CHUNK_SYMBOLS)])

    entries = nodes.select(F.explode(F.flatten(F.transform("chunks", keys))).alias("key"), "node")
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    return written(entries.join(shared, "key"), "members")


def _chunk_columns() -> list[Column]:
    return [F.get("chunks", F.lit(i)).alias(f"c{i}") for i in range(CHUNKS)]


def _renamed(sizes: DataFrame) -> DataFrame:
    return sizes.toDF("other", "other_shingles", *[f"d{i}" for i in range(CHUNKS)])


def _differing(a: Column, b: Column) -> Column:
    """A long whose lowest bit of each byte is set where that byte differs between two longs."""
    bits = a.bitwiseXOR(b)
    for shift in (4, 2, 1):
        bits = bits.bitwiseOR(F.shiftright(bits, shift))
    return bits.bitwiseAND(F.lit(0x0101010101010101))


def _is_close(min_percent: int) -> Column:
    """Whether two signatures are within the distance, and the sizes of the sets allow a link."""
    distance = F.lit(0)
    for i in range(CHUNKS):
        distance = distance + F.bit_count(_differing(F.col(f"c{i}"), F.col(f"d{i}")))
    sizes = F.col("n_shingles"), F.col("other_shingles")
    return (100 * F.least(*sizes) >= min_percent * F.greatest(*sizes)) & (distance <= MAX_DISTANCE)


def _close(pairs: DataFrame, min_percent: int) -> DataFrame:
    return written(pairs.filter(_is_close(min_percent)).select("node", "other"), "pairs")


def _around_centres(members: DataFrame, components: DataFrame) -> DataFrame:
    """``node, other``: the nodes under keys that several components share, and the centre of the key's main component."""
    placed = members.join(components, "node", "left").select("key", "node", F.coalesce("component_id", "node").alias("component"))
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    keys = counts.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"))
    placed = placed.join(keys, "key")
    shared = placed.groupBy("component", "node").agg(F.sum("n").alias("n"))
    centres = shared.groupBy("component").agg(F.max_by("node", F.struct("n", "node")).alias("other")).withColumnRenamed("component", "main")
    around = placed.filter("parts > 1").select("node", "main").distinct().join(centres, "main")
    return written(around.filter("node != other").select("node", "other"), "around")


def _across_components(source: DataFrame, members: DataFrame, components: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Links between nodes under common keys that no link has joined yet.

    Seen from a centre, a set is its differences: runs added and runs lost.  Two sets
    are similar enough if ``(100 + min_percent) * common >= gap + weight``, where
    ``common`` counts the differences they share, ``gap`` is positive if the first set is
    not linked to the centre, and ``weight`` belongs to the second.  With differences in
    one fixed order, those from the first common one on must be enough for that.  Added
    runs come before lost ones and rare before frequent, so that few pairs meet.
    """
    differing = _differences(source, _around_centres(members, components), size).dropDuplicates(["other", "node", "version"])
    n, lost, centre = F.size("runs"), F.size("runs") - F.col("added"), F.col("centre_shingles")
    differing = written(differing.join(components, "node", "left").select(
        "other", F.struct("node", "version").alias("set"), F.coalesce("component_id", "node").alias("component"), "runs", "added",
        n.alias("n"), (centre + F.col("added") - lost).alias("n_shingles"),
        (min_percent * (centre + F.col("added")) - 100 * (centre - lost)).alias("gap"),
        (min_percent * F.col("added") + 100 * lost).alias("weight")), "differing")
    near = differing.filter("gap <= 0").select("set.node", "other")

    groups = differing.groupBy("other").agg(F.count("*").alias("sets"), F.count_if(F.col("gap") > 0).alias("far"))
    listed = differing.join(groups.filter("sets > 1 AND far > 0"), "other").select(
        "other", "set", "component", "n", "n_shingles", "gap", "weight", "added", "sets", F.posexplode("runs").alias("at", "run"))
    times = listed.groupBy("other", "run").agg(F.count("*").alias("times"))
    # What most sets add is what the centre itself lacks; it tells no two of them apart.
    usual = (F.col("at") >= F.col("added")) | (2 * F.col("times") > F.col("sets"))
    order = Window.partitionBy("other", "set").orderBy(usual, "times", "run")
    listed = listed.join(times, ["other", "run"]).withColumn("left", F.col("n") - F.row_number().over(order) + 1).filter("times > 1")
    listed = written(listed.select("other", "run", "set", "component", "n", "n_shingles", "gap", "weight", "left"), "differences")

    # A link to a set of n runs allows for n * (100 - min_percent) / min_percent differences at most.
    first = listed.filter(f"gap > 0 AND (n - left) * {min_percent} <= n_shingles * {100 - min_percent}").select(
        "other", "run", *[F.col(c).alias(f"far_{c}") for c in ("set", "component", "gap", "left")])
    second = listed.filter(f"{100 + min_percent} * left > weight").drop("n", "n_shingles")
    once = (F.col("gap") <= 0) | (F.col("set") < F.col("far_set"))
    enough = (100 + min_percent) * F.least("left", "far_left") >= F.col("far_gap") + F.col("weight")
    pairs = first.join(second, ["other", "run"]).filter((F.col("component") != F.col("far_component")) & once & enough)
    pairs = pairs.select("other", "far_set", "set").distinct()

    sets = differing.select("other", "set", "runs", "gap", "weight")
    far = sets.select("other", *[F.col(c).alias(f"far_{c}") for c in ("set", "runs", "gap")])
    common = F.size(F.array_intersect("runs", "far_runs"))
    linked = pairs.join(far, ["other", "far_set"]).join(sets, ["other", "set"]).filter(
        (100 + min_percent) * common >= F.col("far_gap") + F.col("weight"))
    return near.union(written(linked.select("far_set.node", F.col("set.node").alias("other")), "links"))


def _beside(source: DataFrame, pairs: DataFrame) -> DataFrame:
    """``other, id, text``: the texts of all pairs, that of ``other`` before those of its partners.

    Each text goes to the tasks of its partner ``other``, which is sent along once
    for every ``PARTNERS`` of them.
    """
    parts = pairs.groupBy("other").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts"))
    sent = pairs.join(parts, "other").select("other", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), F.col("node").alias("id"))
    hubs = parts.select("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("other").alias("id"))
    wanted = written(sent.union(hubs), "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = source.join(wanted, "id").repartition("other", "part").sortWithinPartitions("other", "part", F.col("id") != F.col("other"))
    return texts.select("other", "id", "text")


def _set_pairs(batches: Iterator[pd.DataFrame], size: int) -> Iterator[list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """For each batch of :func:`_beside`, its pairs as ``node, other`` and their sets.  Of several texts with the id ``other``, one counts."""
    hub, hub_set = None, None
    for batch in batches:
        found = []
        for other, node, text in zip(batch["other"], batch["id"], batch["text"]):
            own = shingles(text, size)
            if node != other:
                found.append((node, other, own, hub_set))
            elif hub != other or own.tobytes() > hub_set.tobytes():
                hub, hub_set = other, own
        yield found


def _confirmed(source: DataFrame, pairs: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in _set_pairs(batches, size):
            found = []
            for node, other, own, hub_set in pairs:
                common = len(np.intersect1d(own, hub_set, assume_unique=True))
                if 100 * common >= min_percent * (len(own) + len(hub_set) - common):
                    found.append((node, other))
            yield pd.DataFrame(found, columns=["node", "other"], dtype="int64")

    return written(_beside(source, pairs).mapInPandas(compare, "node long, other long"), "links")


def _differences(source: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """What the set of ``node`` adds to that of ``other``, and then what it lacks.

    ``version`` tells apart different texts with one id.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in _set_pairs(batches, size):
            found = []
            for node, other, own, hub_set in pairs:
                added, lost = (np.setdiff1d(a, b, assume_unique=True).view(np.int64) for a, b in ((own, hub_set), (hub_set, own)))
                found.append((node, other, int(own.sum().view(np.int64)), len(hub_set), len(added), np.r_[added, lost]))
            yield pd.DataFrame(found, columns=["node", "other", "version", "centre_shingles", "added", "runs"])

    return _beside(source, pairs).mapInPandas(
        compare, "node long, other long, version long, centre_shingles long, added long, runs array<long>")
