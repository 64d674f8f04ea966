"""A quality classifier learned from good examples and unlabelled text.

Good examples are trusted; the rest of the web is unlabelled and holds good and bad
text.  The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning (Kiryo et al., 2017): the loss of calling unlabelled text bad, less what
the good part of it contributes according to the class prior, and never below zero.

The features are cheap counts over the whole text.  The model is small and is fit
on bounded samples; scoring is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import column

POSITIVES, UNLABELLED = 10_000, 20_000  # most examples used to fit; more would not change so small a model
STEPS, RATE, PENALTY = 600, 0.05, 1e-4
N_FEATURES = 256 + 7


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Estimated chance that each text is good."""
        z = (features - self.centre) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def features(text: str | None) -> np.ndarray:
    """Shares of the 256 byte values, and how much words and lines repeat."""
    data = (text or "").encode("utf-8", "replace")
    out = np.zeros(N_FEATURES, np.float32)
    if not data:
        return out
    # The square root lets a few odd characters in a long text count.
    out[:256] = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    out[256:] = (
        math.log1p(len(words)) / 10,
        len(set(words)) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        len(set(zip(words, islice(words, 1, None)))) / n,
        len(set(lines)) / len(lines),
        math.log1p(len(data) / n),
        math.log1p(max(map(len, words), default=0)),
    )
    return out


def fit_quality(docs: DataFrame, good: DataFrame, prior: float, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on the texts of ``docs`` whose ids are in ``good``, against all of ``docs`` as unlabelled text.

    ``prior`` is the estimated share of good texts in ``docs``.  At most
    ``POSITIVES`` and ``UNLABELLED`` texts are used, chosen by a hash of their ids.
    Without any good or unlabelled text the model answers ``prior`` for everything.
    """
    ids = docs.select(column(docs, doc_id).alias("id")).filter("id IS NOT NULL")
    good = good.select(F.col(good.columns[0]).alias("id")).distinct().join(ids, "id", "left_semi")
    chosen = _sample(good, POSITIVES).withColumn("good", F.lit(True)).union(_sample(ids, UNLABELLED).withColumn("good", F.lit(False)))
    texts = docs.select(column(docs, doc_id).alias("id"), column(docs, text).alias("text")).join(F.broadcast(chosen), "id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "x": [features(t).tobytes() for t in batch["text"]]})

    rows = texts.select("good", "text").mapInPandas(measure, "good boolean, x binary").toArrow()  # bounded by the samples
    marked = rows["good"].to_numpy().astype(bool)
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    good_x, unlabelled_x = x[marked], x[~marked]
    del rows, x  # the fit makes larger copies
    return fit_positive_unlabelled(good_x, unlabelled_x, prior)


def _sample(ids: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the ids, never more, by a hash; all of them if there are fewer."""
    share = most / max(most, ids.count())
    return ids.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003).limit(most)


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by gradient steps over all examples."""
    prior = min(max(prior, 0.01), 0.99)
    start = math.log(prior / (1 - prior))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), start)
    centre, scale = unlabelled.mean(axis=0, dtype=np.float64), unlabelled.std(axis=0, dtype=np.float64) + 0.01
    good, unlabelled = (good - centre) / scale, (unlabelled - centre) / scale
    w, b = np.zeros(good.shape[1]), start
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        zg, zu = good @ w + b, unlabelled @ w + b
        pg, pu = 1 / (1 + np.exp(-np.clip(zg, -500, 500))), 1 / (1 + np.exp(-np.clip(zu, -500, 500)))
        # Slopes of the logistic losses: of calling good text good, and of calling either kind bad.
        hit = np.append((pg - 1) @ good, (pg - 1).sum()) * prior / len(good)
        good_as_bad = np.append(pg @ good, pg.sum()) * prior / len(good)
        all_as_bad = np.append(pu @ unlabelled, pu.sum()) / len(unlabelled)
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zg).mean()
        # A negative risk means overfitting: step back from it instead of following it down.
        slope = hit + all_as_bad - good_as_bad if bad_risk >= 0 else good_as_bad - all_as_bad
        slope[:-1] += PENALTY * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return QualityModel(centre, scale, w, b)


def class_prior(labels: DataFrame, quality: Column) -> float:
    """Share of good texts, estimated from the labelled ones; one half without labels."""
    good, n = labels.agg(F.sum(quality.cast("int")), F.count(quality)).first()
    return good / n if n else 0.5


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that the text is good, in place of any column of that name.

    Null and empty texts are scored like any other, from features that are all zero.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([features(t) for t in texts])))

    return docs.withColumn("score", score(column(docs, text)))
