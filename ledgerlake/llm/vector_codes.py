"""Near-duplicate vectors found with binary codes of rotated vectors.

A random rotation turns a unit vector into coordinates whose signs are its binary
code; the stored correction factor is the inner product of the rotated vector and
its code.  Code and factor of one vector give an unbiased estimate of its inner
product with another, with a known spread (Gao and Long, "RaBitQ", 2024).  Only
pairs whose upper confidence bound reaches the threshold are computed exactly.

Candidates come from hash tables keyed by the signs of further random
projections.  Key length and number of tables follow from the number of vectors,
so that a key holds few unrelated vectors and a pair just at the threshold still
shares a key with a chance of 99.9 %.  Full keys are cut into parts of bounded
size, and tasks compare parts with each other.  Tasks return counts and one link
for each vector, never the list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import column
from ledgerlake.operators.components import connected_components
from ledgerlake.session import written

SEED = 11
MISSED = 0.001  # chance that a pair at the threshold shares no key
SPREADS = 4.0  # half width of the confidence interval, in standard deviations
PART = 2048  # vectors of a key compared in one go
GROUP_ROWS = 20_000  # rows handed to one call of the comparison


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                 min_cosine: float = 0.95) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their cosine, in double precision, is ``min_cosine`` or
    more.  ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks that
    vector.  Only vectors of equal length are compared.

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing and are kept, and so do rows with a null id.  A repeated row
    counts as one more vector: it links with its copy.
    """
    rows = vectors.select(column(vectors, vec_id).cast("long").alias("id"),
                          column(vectors, embedding).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0))))  # -0.0 becomes 0.0
    # Equal vectors are one node that counts as many times.
    nodes = rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = written(nodes, "vectors")
    bits, tables = table_shape(nodes.count(), min_cosine)

    coded = nodes.mapInPandas(_coder(bits, tables), "node long, copies long, vector array<double>, code binary, factor double, keys array<int>")
    entries = coded.select("*", F.posexplode("keys").alias("tbl", "key")).withColumn("size", F.size("vector"))
    entries = entries.drop("keys").join(_crowded(entries), ["size", "tbl", "key"])
    # A vector in part p of a crowded key meets every part q; each pair of parts is one comparison.
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    entries = entries.withColumn("own", own).withColumn("q", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    entries = entries.withColumn("low", F.least("own", "q")).withColumn("high", F.greatest("own", "q"))
    entries = entries.withColumn("bucket", F.xxhash64("size", "tbl", "key", "low", "high"))
    groups = max(1, entries.select("bucket").count() // GROUP_ROWS)
    entries = entries.withColumn("slice", F.pmod("bucket", F.lit(groups)))
    found = written(
        entries.select("slice", "bucket", "tbl", "own", "low", "high", "node", "copies", "vector", "code", "factor")
        .groupBy("slice").applyInPandas(_comparer(bits, tables, min_cosine), "node long, links long, other long"), "links")

    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found, "node", "other").withColumnRenamed("node", "member")
    placed = nodes.join(linked, "node", "left").join(components, F.col("node") == F.col("member"), "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    alone = rows.filter("vector IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = rows.join(placed, "vector").select("id", "n_links", "component_id").union(alone)
    return result.select(F.col("id").alias(vec_id), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def table_shape(count: int, min_cosine: float) -> tuple[int, int]:
    """Bits per key and number of tables for ``count`` vectors."""
    bits = min(30, max(4, round(math.log2(max(count, 1) / 4 + 1))))
    same = (1 - math.acos(min(1.0, min_cosine)) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same)) if same < 1 else 1


def _crowded(entries: DataFrame) -> DataFrame:
    """Keys that two vectors or more share, with the number of parts each is cut into."""
    counts = entries.groupBy("size", "tbl", "key").agg(F.count("*").alias("n")).filter("n > 1")
    return counts.select("size", "tbl", "key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))


def rotation(size: int) -> np.ndarray:
    """The random orthogonal matrix for vectors of ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng([SEED, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _keys(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Each vector's key in each table, from the signs of random projections."""
    planes = np.random.default_rng([SEED + 1, units.shape[1]]).standard_normal((units.shape[1], bits * tables))
    signs = (units @ planes > 0).reshape(len(units), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very large components would overflow when squared
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of the rotated unit vectors, and their correction factors."""
    turned = units @ rotation(units.shape[1])
    return turned > 0, np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def estimate(signs: np.ndarray, factors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of coded vectors with rotated ``others``, row by row, and their standard deviations."""
    size = others.shape[1]
    product = np.einsum("ij,ij->i", np.where(signs, 1.0, -1.0), others) / math.sqrt(size)
    spread = np.sqrt(np.maximum(0, 1 - factors**2)) / factors / math.sqrt(max(1, size - 1))
    return product / factors, spread


def _coder(bits: int, tables: int):
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].str.len()):
                units = _units(np.stack(same["vector"].to_numpy()))
                signs, factors = encode(units)
                yield same.assign(code=[s.tobytes() for s in np.packbits(signs, axis=1)], factor=factors,
                                  keys=list(_keys(units, bits, tables).astype(np.int32)))

    return code


def _comparer(bits: int, tables: int, min_cosine: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        results = [_links(same.sort_values("bucket", kind="stable"), bits, tables, min_cosine)
                   for _, same in group.groupby(group["vector"].str.len())]
        return pd.concat(results)

    return compare


def _links(rows: pd.DataFrame, bits: int, tables: int, min_cosine: float) -> pd.DataFrame:
    """Links between rows of the same bucket; the rows are sorted by it."""
    node, bucket, table = (rows[c].to_numpy() for c in ("node", "bucket", "tbl"))
    own, across = rows["own"].to_numpy(), (rows["low"] != rows["high"]).to_numpy()
    units = _units(np.stack(rows["vector"].to_numpy()))
    turned, factors = units @ rotation(units.shape[1]), rows["factor"].to_numpy()
    signs = np.unpackbits(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1), axis=1, count=units.shape[1]).astype(bool)
    keys = _keys(units, bits, tables)
    links, lowest = np.zeros(len(rows), np.int64), np.arange(len(rows))
    copies, first = rows["copies"].to_numpy(), np.flatnonzero(bucket[1:] == bucket[:-1])
    pairs, step = [], 1
    while len(first):  # rows with their neighbour, then with the next but one, while the bucket lasts
        a, b = first, first + step
        wanted = ~across[a] | (own[a] != own[b])  # two rows of one part meet where that part meets itself
        a, b = a[wanted], b[wanted]
        about, spread = estimate(signs[a], factors[a], turned[b])
        near = about + SPREADS * spread >= min_cosine
        a, b = a[near], b[near]
        near = np.einsum("ij,ij->i", units[a], units[b]) >= min_cosine
        a, b = a[near], b[near]
        if len(a):
            pairs.append((a, b))
            # A pair counts in the first table where its keys agree, so once in all.
            new = (keys[a] == keys[b]).argmax(axis=1) == table[a]
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
        step += 1
        first = first[first + step < len(rows)]
        first = first[bucket[first] == bucket[first + step]]
    changed = bool(pairs)
    while changed:  # hang each row on the first row that it reaches
        before = lowest.copy()
        for a, b in pairs:
            low = np.minimum(lowest[a], lowest[b])
            np.minimum.at(lowest, a, low)
            np.minimum.at(lowest, b, low)
        lowest = lowest[lowest]
        changed = not np.array_equal(before, lowest)
    met = (links > 0) | (lowest != np.arange(len(rows)))
    return pd.DataFrame({"node": node[met], "links": links[met], "other": node[lowest[met]]})
