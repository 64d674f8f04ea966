"""Language-model scores from context-tree weighting over bytes.

The model reads a text as bytes, each byte as eight binary decisions.  For the
last 1 to ``DEPTH`` bytes as context, every decision has a Krichevsky-Trofimov
estimate from its counts in the training texts, and a node mixes its own estimate
with those of its longer contexts in proportion to how well each explains the
counts (Willems, Shtarkov and Tjalkens, 1995).  The root also weighs the
frequencies of bytes without context.

These weights depend on counts only, not on the order of the texts, so Spark
counts runs of bytes, and each subtree (contexts with the same last byte) is
computed on its own.  It gives a log probability to every run that the texts hold,
those to be scored included.  A byte never seen in a context gets the probability
left over there, shared in proportion to the shorter context.

The model stays a distributed table, one row per distinct run, and grows with the
corpus.  Texts meet it in blocks: a block asks once for each of its distinct runs,
which are far fewer than its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import column
from ledgerlake.session import written

DEPTH = 5
BLOCK_CHARS = 16_000_000  # of text that looks its runs up together
CHUNK_BYTES = 4_000_000  # of text turned into arrays at once
END_TOKEN = 0  # stands for the end of a text among the word hashes
_PAD = bytes(DEPTH)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LN_HALF = math.log(0.5)


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probabilities of every text, with a model of those for which ``held_out`` is false.

    ``score`` is the context tree's log10 probability of the text, A-Z in lower
    case, and of its end; ``bits_per_byte`` is the same as a code length.
    ``base_score`` is a plain word model's: tokens are the words and one end, and a
    token counted c times among N training tokens, V of them distinct, has the
    probability (c + 1) / (N + V + 1).  ``n_tokens`` and ``n_known`` count the text's
    tokens and those seen in training; ``train_tokens`` is N.

    Null texts count as empty: only their end is scored.  A null ``held_out`` counts
    as false.  Every input row gets its row, whether its id is null or repeated.
    Without training texts every byte is equally likely.
    """
    rows = docs.select(column(docs, doc_id).cast("long").cast("string").alias("id"), F.coalesce(column(docs, text), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = written(rows.mapInPandas(_deal, "block long, id string, text string, held_out boolean"), "blocks")
    asked = written(blocks.mapInPandas(_count, "block long, gram boolean, item long, n long"), "asked")
    counts = written(asked.groupBy("gram", "item").agg(F.sum("n").alias("n")), "counts")
    words, grams = counts.filter("NOT gram").select("item", "n"), counts.filter("gram").select("item", "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()

    values = fit(grams).select(F.lit(True).alias("gram"), "item", "value").unionByName(
        words.select(F.lit(False).alias("gram"), "item", F.col("n").cast("double").alias("value")))
    answers = asked.select("block", "gram", "item").join(values, ["gram", "item"])
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _scorer(total["n"] + total["distinct"] + 1),
        "id string, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
    return scored.select(
        F.col("id").cast("long").alias(doc_id), "held_out", "n_tokens", "n_known", F.lit(total["n"]).cast("long").alias("train_tokens"),
        "base_score", "score", "bits_per_byte")


def _deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the rows by blocks of about ``BLOCK_CHARS``."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for _, rows in batch.groupby(batch["text"].str.len().cumsum() // BLOCK_CHARS):
            yield rows.assign(block=block)
            block += 1


def _word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII blanks only
    hashes = np.full(len(words) + 1, END_TOKEN, np.int64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    return hashes


def _chunks(texts: pd.Series) -> Iterator[list[bytes]]:
    """Texts as lower-case bytes, in runs of about ``CHUNK_BYTES``."""
    held, size = [], 0
    for text in texts:
        held.append(text.encode("utf-8", "replace").lower())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A code for each byte of the texts and for each end, and where each text starts.

    The code holds the byte itself in its lowest 8 bits and the ``DEPTH`` bytes
    before it above, the nearest one highest.  Zeros stand before a text and for its end.
    """
    data = np.frombuffer(_PAD + _PAD.join(texts) + _PAD, np.uint8)
    codes = data[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        codes |= data[DEPTH - back : len(data) - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + DEPTH) - DEPTH
    wanted = np.ones(len(codes), bool)
    wanted[(ends[:, None] + np.arange(1, DEPTH)).ravel()] = False
    return codes[wanted], np.cumsum(lengths + 1) - lengths - 1


def _distinct(parts: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct items of all parts, sorted, and how often each occurs."""
    items, n = zip((np.empty(0, np.int64), np.empty(0, np.int64)), *(np.unique(part, return_counts=True) for part in parts))
    items, at = np.unique(np.concatenate(items), return_inverse=True)
    return items, np.bincount(at, np.concatenate(n), len(items)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct words and runs of each block, with their counts in training texts."""
    words = lambda texts: (np.concatenate([_word_hashes(text) for text in part]) for part in [texts] if len(part))
    runs = lambda texts: (byte_grams(chunk)[0].view(np.int64) for chunk in _chunks(texts))
    for batch in batches:
        for block, rows in batch.groupby("block"):
            for gram, listed in ((False, words), (True, runs)):
                learned, n = _distinct(listed(rows["text"][~rows["held_out"]]))
                others = np.setdiff1d(_distinct(listed(rows["text"][rows["held_out"]]))[0], learned, assume_unique=True)
                yield pd.DataFrame({"block": block, "gram": gram, "item": np.r_[learned, others], "n": np.r_[n, np.zeros(len(others), np.int64)]})


def fit(grams: DataFrame) -> DataFrame:
    """``item, value``: the natural log probability of each run's last byte after the others.

    ``grams`` holds distinct runs as ``item, n``, coded as by :func:`byte_grams`.  The
    model is learned from the counts ``n``; runs that training texts lack have 0.
    """
    single = np.zeros(256)
    for row in grams.groupBy((F.col("item").bitwiseAND(F.lit(255))).alias("byte")).agg(F.sum("n").alias("n")).collect():  # 256 rows at most
        single[row["byte"]] = row["n"]
    single = np.log((single + 0.5) / (single.sum() + 128))

    def subtree(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("item")
        return pd.DataFrame({"item": group["item"], "value": _subtree(group["item"].to_numpy().view(np.uint64), group["n"].to_numpy(), single)})

    return grams.withColumn("last", F.shiftright("item", 8 * DEPTH)).groupBy("last").applyInPandas(subtree, "item long, value double")


def _lgamma_half(n: np.ndarray) -> np.ndarray:
    """log Gamma(n + 1/2) by Stirling's series, shifted up by 4 to be exact for small n."""
    z = n + 4.5
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - np.log((n + 0.5) * (n + 1.5) * (n + 2.5) * (n + 3.5))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _lgamma_half(zeros) + _lgamma_half(ones) - _lgamma_half(zeros + ones + 0.5) - math.log(math.pi)


def _subtree(codes: np.ndarray, n: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Log probabilities of all runs whose contexts end in one byte, from their sorted codes and counts."""
    seen = n > 0
    if not seen.any():
        return single[(codes & np.uint64(255)).astype(np.int64)]
    eight = np.uint64(8)
    keys, counts, up = {DEPTH: codes[seen]}, {DEPTH: n[seen].astype(np.float64)}, {}
    for d in range(DEPTH - 1, 0, -1):  # leave out the farthest byte
        shorter = (keys[d + 1] >> np.uint64(16) << eight) | (keys[d + 1] & np.uint64(255))
        keys[d], up[d + 1] = np.unique(shorter, return_inverse=True)
        counts[d] = np.bincount(up[d + 1], counts[d + 1])
    logs = {d: np.zeros(len(keys[d])) for d in keys}
    bytes_alone = np.exp(single)
    for bit in range(8):
        own, stop, below = {}, {}, None
        for d in range(DEPTH, 0, -1):
            node = keys[d] >> np.uint64(8 - bit)
            starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            index = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(node)]))
            one = (keys[d] >> np.uint64(7 - bit) & np.uint64(1)).astype(np.float64)
            total, ones = np.add.reduceat(counts[d], starts), np.add.reduceat(counts[d] * one, starts)
            own[d] = (np.where(one == 1, ones[index], (total - ones)[index]) + 0.5) / (total[index] + 1)
            weight = _log_kt(total - ones, ones)
            if below is not None:
                longer = np.bincount(index[up[d + 1][below[0]]], below[1], len(starts))
                mixed = _LN_HALF + np.logaddexp(weight, longer)
                stop[d], weight = np.exp(_LN_HALF + weight - mixed)[index], mixed
            below = starts, weight
        # The same decision without context: the share of bytes that start with these bits.
        head = (keys[1] & np.uint64(255)).astype(np.int64) >> (7 - bit)
        halves = bytes_alone.reshape(2 << bit, -1).sum(axis=1)
        alone = halves[head] / (halves[head] + halves[head ^ 1])
        explained = np.add.reduceat(counts[1] * np.log(alone), below[0])
        first = np.exp(explained - np.logaddexp(explained, below[1]))[index]
        for d in keys:
            at, mixed = np.arange(len(keys[d])), own[d]
            for shorter in range(d - 1, 0, -1):
                at = up[shorter + 1][at]
                mixed = stop[shorter][at] * own[shorter][at] + (1 - stop[shorter][at]) * mixed
            logs[d] += np.log(first[at] * alone[at] + (1 - first[at]) * mixed)
    result, open_ = np.zeros(len(codes)), np.flatnonzero(~seen)
    result[seen] = logs[DEPTH]
    for d in range(DEPTH, 0, -1):
        # Of the runs not seen after a longer context, some are seen after this one.
        context = codes[open_] >> np.uint64(8 * (DEPTH + 1 - d))
        at, known = _find(keys[d], context << eight | codes[open_] & np.uint64(255))
        result[open_[known]] += logs[d][at[known]]
        open_, context = open_[~known], context[~known]
        # The others share what this context leaves over, if it occurs at all.
        contexts = keys[d] >> eight
        starts = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
        shorter = logs[d - 1][up[d]] if d > 1 else single[(keys[1] & np.uint64(255)).astype(np.int64)]
        left, left_shorter = (np.maximum(1e-9, 1 - np.add.reduceat(np.exp(v), starts)) for v in (logs[d], shorter))
        at, known = _find(contexts[starts], context)
        result[open_[known]] += np.log(left / left_shorter)[at[known]]
    result[open_] += single[(codes[open_] & np.uint64(255)).astype(np.int64)]
    return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _scorer(base_total: int):
    """Scores the texts of a block from the values of its words and runs."""
    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("item")
        of = {gram: part for gram, part in answers.groupby("gram")}

        def values(gram: bool, items: np.ndarray) -> np.ndarray:
            return of[gram]["value"].to_numpy()[np.searchsorted(of[gram]["item"].to_numpy(), items)]

        words = [_word_hashes(text) for text in rows["text"]]
        n_tokens = np.array([len(w) for w in words])
        first = np.cumsum(n_tokens) - n_tokens
        known = values(False, np.concatenate(words))
        logs, size = [], []
        for texts in _chunks(rows["text"]):
            codes, starts = byte_grams(texts)
            logs.append(np.add.reduceat(values(True, codes.view(np.int64)), starts))
            size.append(np.diff(np.r_[starts, len(codes)]))
        logs, size = np.concatenate(logs), np.concatenate(size)
        return pd.DataFrame({
            "id": rows["id"], "held_out": rows["held_out"], "n_tokens": n_tokens,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
            "base_score": np.add.reduceat(np.log10((known + 1) / base_total), first),
            "score": logs / math.log(10), "bits_per_byte": -logs / math.log(2) / size})

    return score
