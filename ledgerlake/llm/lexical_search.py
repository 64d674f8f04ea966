"""Ranked search for words, term at a time with a limited set of accumulators.

Tasks index their documents block by block.  For each item, a block's terms are
added rarest first, and a document gets an accumulator with the first term that it
holds.  Once the terms left cannot lift a new document to the score of the k-th best
one, no more accumulators are made, and the remaining terms only update those that
exist (Moffat and Zobel, "Self-indexing inverted files for fast text retrieval",
1996).  The bound is compared strictly, so results are those of a full evaluation.

Texts are read twice, for the counts and for the scores, and never shuffled: a task
returns the best documents of its blocks.  Items are held in memory, in sets of
bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.text import column

ITEM_BYTES = 16 << 20  # text of the items that are searched in one go
SLICE = 4 << 20  # bytes of a text that are split into terms at once
BLOCK_POSTINGS = 1 << 20  # pairs of term and document in a block of the index

# A-Z become a-z; all other ASCII characters but digits and letters separate terms.
# Bytes of other characters stay as they are.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    A score sums, over the item's terms with their repeats, a weight that falls with
    the number of documents holding the term, times a share that grows with the term's
    occurrences and falls with the document's length.  Documents without any of the
    terms are left out.  Equal scores are ranked by ascending id, a null id first.

    Null and empty texts have no terms: such documents count nowhere and such items
    find nothing.  A repeated document is ranked once for each of its rows; repeated
    rows of an item count once.
    """
    docs = docs.select(column(docs, doc_id).alias("doc"), column(docs, text).cast("binary").alias("body"))
    items = items.select(column(items, item_id).alias("item"), column(items, item_text).cast("binary").alias("words"))
    items = items.filter("words IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    sets = size // ITEM_BYTES + 1
    share = F.pmod(F.xxhash64("item", "words"), F.lit(sets))
    found = reduce(DataFrame.union, [_best(docs, items.filter(share == s), k) for s in range(sets)])
    return found.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")


def _best(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents for a set of items that fits in memory."""
    asked = items.toArrow()
    wanted = [Counter(t for part in _terms(words.as_py()) for t in part) for words in asked["words"]]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    queries = [{vocabulary[t]: n for t, n in terms.items()} for terms in wanted]
    counts = docs.mapInArrow(_counter(vocabulary), "what int, n long").groupBy("what").agg(F.sum("n")).collect()
    counts = {row[0]: row[1] for row in counts}  # one row per term of the items, and two totals

    schema = T.StructType([T.StructField("nth", T.IntegerType()), docs.schema["doc"], T.StructField("score", T.LongType())])
    found = docs.mapInArrow(_scorer(vocabulary, queries, counts, k), schema)
    order = Window.partitionBy("nth").orderBy(F.desc("score"), F.asc_nulls_first("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(
        pa.table({"nth": pa.array(range(len(asked)), pa.int32()), "item": asked["item"]}))
    return ranked.join(F.broadcast(names), "nth").select("item", "rank", "doc", "score")


def _terms(body: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in their order, a bounded slice of it at a time."""
    body, at = (body or b"").translate(FOLD), 0
    while at < len(body):
        end = body.find(b" ", at + SLICE)
        end = len(body) if end < 0 else end
        yield body[at:end].split()
        at = end


DOCS, LENGTH = -1, -2  # totals beside the counts of terms: documents with a term, and their terms


def _counter(vocabulary: dict[bytes, int]):
    """Counts the documents that hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for body in batch["body"]:
                held, length = set(), 0
                for part in _terms(body.as_py()):
                    held |= vocabulary.keys() & set(part)
                    length += len(part)
                seen.update(map(vocabulary.__getitem__, held))
                seen.update({DOCS: int(length > 0), LENGTH: length})
        yield pa.record_batch([pa.array(seen.keys(), pa.int32()), pa.array(seen.values(), pa.int64())], ["what", "n"])
    return count


def _scorer(vocabulary: dict[bytes, int], queries: list[dict[int, int]], counts: dict[int, int], k: int):
    """Returns the best documents of each block for each item."""
    docs, length = counts.get(DOCS, 0), counts.get(LENGTH, 0)
    weight = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in counts.items() if t >= 0}
    rarest_first = [sorted(((t, n * weight[t]) for t, n in terms.items() if t in weight), key=lambda x: (-weight[x[0]], x[0]))
                    for terms in queries]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries), k), np.int64)  # scores of the best documents so far, for each item
        for ids, held, sizes in _blocks(batches, vocabulary):
            postings = _index(held, sizes, docs, length)
            place = np.empty(len(ids), np.int64)
            place[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
            nth, rows, scores = [], [], []
            for q, terms in enumerate(rarest_first):
                total = _accumulate(terms, postings, len(ids), k, best[q].min())
                top = np.flatnonzero(total >= max(1, best[q].min()))
                top = top[np.lexsort((place[top], -total[top]))[:k]]
                best[q] = np.sort(np.concatenate([best[q], total[top]]))[-k:]
                nth.append(np.full(len(top), q, np.int32))
                rows.append(top)
                scores.append(total[top])
            rows = np.concatenate(rows) if rows else np.empty(0, np.int64)
            yield pa.record_batch([np.concatenate(nth or [np.empty(0, np.int32)]), ids.take(pa.array(rows)),
                                   np.concatenate(scores or [np.empty(0, np.int64)])], ["nth", "doc", "score"])
    return score


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[tuple[pa.Array, list, list]]:
    """Blocks of documents: ids, the occurrences of each document's terms, and all its terms counted."""
    ids, held, sizes, n = [], [], [], 0
    for batch in batches:
        first = 0
        for at, body in enumerate(batch["body"]):
            found = Counter()
            size = 0
            for part in _terms(body.as_py()):
                size += len(part)
                counted = Counter(part)
                found.update({vocabulary[t]: counted[t] for t in vocabulary.keys() & counted.keys()})
            held.append(found)
            sizes.append(size)
            n += len(found) + 1
            if n >= BLOCK_POSTINGS:
                yield pa.concat_arrays([*ids, batch["doc"].slice(first, at + 1 - first)]), held, sizes
                ids, held, sizes, n, first = [], [], [], 0, at + 1
        ids.append(batch["doc"].slice(first))
    if held:
        yield pa.concat_arrays(ids), held, sizes


def _index(held: list[Counter], sizes: list[int], docs: int, length: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term, the documents that hold it and its share of their scores before weighting."""
    per_doc = np.fromiter(map(len, held), np.int64, len(held))
    n = int(per_doc.sum())
    terms = np.fromiter((t for found in held for t in found), np.int64, n)
    times = np.fromiter((c for found in held for c in found.values()), np.int64, n)
    rows = np.repeat(np.arange(len(held)), per_doc)
    longer = np.array([25 + 75 * size * docs // max(length, 1) for size in sizes], np.int64)
    share = 1_000_000_000 * times // (1000 * times + 8 * longer[rows])
    order = np.argsort(terms, kind="stable")
    ends = np.flatnonzero(np.diff(terms[order], append=-1)) + 1
    starts = np.concatenate([[0], ends[:-1]])
    return {int(terms[order[a]]): (rows[order[a:b]], share[order[a:b]]) for a, b in zip(starts, ends) if b > a}


def _accumulate(terms: list[tuple[int, int]], postings: dict, docs: int, k: int, least: int) -> np.ndarray:
    """Scores of a block's documents for one item.

    All documents that can be among the ``k`` best, or reach ``least``, get their exact
    score.  Others may be left at 0.
    """
    total = np.zeros(docs, np.int64)
    terms = [(weight, *postings[t]) for t, weight in terms if t in postings]
    left = np.cumsum([0] + [weight * int(share.max()) for weight, _, share in reversed(terms)])[::-1]
    growing = True
    for (weight, rows, share), bound in zip(terms, left):
        if growing:
            kth = np.partition(total, -k)[-k] if docs >= k else 0
            growing = bound >= max(kth, least)
        if not growing:
            known = total[rows] > 0
            rows, share = rows[known], share[known]
        total[rows] += weight * share
    return total
