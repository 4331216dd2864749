"""Toxicity scores from a character n-gram linear classifier with naive Bayes scaling.

A text's features are the distinct character n-grams it holds, hashed into a
fixed number of buckets.  Each feature is scaled by its naive Bayes log-count
ratio between toxic and other training texts, and a logistic regression is
fitted on the scaled features.  Buckets whose ratio could be chance are left out, so most
n-grams of a text cost one table lookup and nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (4, 5, 6)
BUCKETS = 1 << 20
#: Training reads at most this many labelled texts, chosen by a hash of their id.
MAX_TRAINING_ROWS = 12_000
#: Tasks that count training n-grams; each sends two counts per bucket to the driver.
COUNTING_TASKS = 8
#: A feature counts if its log-count ratio, less two standard errors, is still above this.
MIN_RATIO = 0.7
MAX_FEATURES = 8_000
#: Characters hashed at a time; bounds a task's memory whatever the text lengths are.
BLOCK_CHARS = 2_000_000


@dataclass
class ToxicityModel:
    """``weights`` has one entry per bucket, zero for unused ones."""

    weights: np.ndarray
    bias: float


def _ngram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the n-gram that starts at each character, for every order."""
    codes = codes.astype(np.uint32)
    rolling = codes * np.uint32(0x9E3779B1)
    for width in range(2, max(ORDERS) + 1):
        rolling = (rolling[:-1] ^ (rolling[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[width - 1 :]
        if width in ORDERS:
            mixed = rolling * np.uint32(0xC2B2AE35)
            yield (mixed ^ (mixed >> np.uint32(16))) & np.uint32(BUCKETS - 1)


def _blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Characters of many texts in one array, with the row each belongs to.

    White space is folded and every text is framed by spaces, so n-grams see
    word boundaries.  A text longer than a block is continued in the next one,
    overlapping so that no n-gram is lost.
    """
    overlap = max(ORDERS) - 1
    parts: list[np.ndarray] = []
    rows: list[int] = []
    held = 0
    for row, text in enumerate(texts):
        codes = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le", "replace"), dtype="<u4")
        for start in range(0, max(len(codes) - overlap, 1), BLOCK_CHARS):
            part = codes[start : start + BLOCK_CHARS + overlap]
            parts.append(part)
            rows.append(row)
            held += len(part)
            if held >= BLOCK_CHARS:
                yield np.concatenate(parts), np.repeat(rows, [len(p) for p in parts])
                parts, rows, held = [], [], 0
    if parts:
        yield np.concatenate(parts), np.repeat(rows, [len(p) for p in parts])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def present_features(texts: pd.Series, used: np.ndarray) -> np.ndarray:
    """Distinct (row, bucket) pairs of the used buckets, as row * BUCKETS + bucket, sorted."""
    found = []
    for codes, rows in _blocks(texts):
        for buckets in _ngram_buckets(codes):
            width = len(codes) - len(buckets) + 1
            at = np.flatnonzero(used[buckets])
            at = at[rows[at] == rows[at + width - 1]]  # not across two texts
            found.append(_distinct(rows[at].astype(np.int64) * BUCKETS + buckets[at]))
    return _distinct(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)


def _training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text`` and ``toxic`` (0 or 1) of at most ``max_rows`` labelled documents."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    everything = np.ones(BUCKETS, dtype=bool)
    counts = np.zeros((2, BUCKETS), dtype="<i4")
    texts = np.zeros(2, dtype=np.int64)
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        texts += np.bincount(toxic, minlength=2)
        for start in range(0, len(batch), 500):
            found = present_features(batch["text"].iloc[start : start + 500], everything)
            label = toxic[start : start + 500][found // BUCKETS]
            for value in (0, 1):
                counts[value] += np.bincount(found[label == value] % BUCKETS, minlength=BUCKETS).astype("<i4")
    yield pd.DataFrame({"others": [texts[0]], "toxics": [texts[1]], "counts": [counts.tobytes()]})


def _selected_features(used: np.ndarray):
    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = present_features(batch["text"], used)
            bounds = np.searchsorted(found // BUCKETS, np.arange(len(batch) + 1))
            features = (found % BUCKETS).astype("<u4")
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "features": [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])],
                }
            )

    return select


def _fit_logistic(rows: np.ndarray, features: np.ndarray, scale: np.ndarray, toxic: np.ndarray, steps: int = 120):
    """Accelerated gradient descent on the regularised logistic loss over sparse binary features."""
    n, width = len(toxic), len(scale)
    weights, bias = np.zeros(width), float(np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5)))
    value = scale[features].astype(np.float32)
    norm = np.bincount(rows, weights=value**2, minlength=n).mean() + 1.0
    rate, penalty = 4.0 / norm, 0.1 / n
    ahead, ahead_bias = weights, bias
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights=value * ahead[features], minlength=n) + ahead_bias
        error = 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30))) - toxic
        gradient = np.bincount(features, weights=value * error[rows], minlength=width) / n + penalty * ahead
        new, new_bias = ahead - rate * gradient, ahead_bias - rate * error.mean()
        momentum = (step - 1) / (step + 2)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier on labelled documents (``labels``: doc_id, toxic).

    A document counts as toxic if any of its labels says so.  Null labels are
    ignored.  Without labels of both kinds every text gets the share of toxic
    labels as its score (0 without labels).
    """
    rows = _training_rows(docs, labels, max_rows)
    counted = rows.repartition(COUNTING_TASKS).mapInPandas(_count_features, "others long, toxics long, counts binary")
    texts, counts = np.zeros(2), np.zeros((2, BUCKETS), dtype=np.int32)
    for r in counted.toLocalIterator():
        texts += (r["others"], r["toxics"])
        counts += np.frombuffer(r["counts"], dtype="<i4").reshape(2, BUCKETS)
    unused = np.zeros(BUCKETS, dtype=np.float32)
    if not texts.all():
        share = float(np.clip(texts[1] / max(texts.sum(), 1), 1e-9, 1 - 1e-9))
        return ToxicityModel(unused, float(np.log(share / (1 - share))))
    smooth = counts + 0.5
    ratio = np.log(smooth[1] / (texts[1] + 1)) - np.log(smooth[0] / (texts[0] + 1))
    sure = np.abs(ratio) - 2 * np.sqrt(1 / smooth[1] + 1 / smooth[0])
    chosen = np.flatnonzero(sure >= min(MIN_RATIO, sure.max()))
    chosen = np.sort(chosen[np.argsort(-sure[chosen], kind="stable")[:MAX_FEATURES]])
    used = np.zeros(BUCKETS, dtype=bool)
    used[chosen] = True
    toxic, features = [], []
    for r in rows.mapInPandas(_selected_features(used), "toxic int, features binary").toLocalIterator():
        toxic.append(r["toxic"])
        features.append(np.frombuffer(r["features"], dtype="<u4"))
    row = np.repeat(np.arange(len(toxic)), [len(f) for f in features])
    column = np.searchsorted(chosen, np.concatenate(features))
    del features, counts, smooth, sure
    weights, bias = _fit_logistic(row, column, ratio[chosen], np.asarray(toxic))
    unused[chosen] = weights * ratio[chosen]
    return ToxicityModel(unused, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every document, by its text alone.

    Null and empty texts get the score of a text without known n-grams.
    """
    used = np.flatnonzero(model.weights).astype("<u4")
    weights, bias = model.weights[used], model.bias

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(BUCKETS)
        table[used] = weights
        is_used = table != 0
        for texts in batches:
            found = present_features(texts, is_used)
            margin = np.bincount(found // BUCKETS, weights=table[found % BUCKETS], minlength=len(texts)) + bias
            yield pd.Series(1.0 / (1.0 + np.exp(-np.clip(margin, -700, 700))))

    scored = docs.withColumn("score", F.pandas_udf(score, "double")(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
