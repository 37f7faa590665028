"""Text quality by supervised subword embeddings.

Words and character n-grams are hashed to buckets, and each bucket has a
learned vector. A document is the mean of its vectors; a softmax layer over it
tells good from poor. Vectors and layer are trained together by stochastic
gradient descent on a bounded sample, with a step size for each bucket (AdaGrad). As the mean and the layer are linear,
scoring needs one number per bucket.

Defined cases: a null or empty text has the one token that marks its length;
repeated rows get equal scores; without labelled rows every score is 0.5.
Input columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.samples import labelled_sample
from homefield.llm.text import find_words, steps, text_steps

#: Labelled documents of each class that a model is trained on.
DOCUMENTS_PER_CLASS = 3_000
BUCKETS = 2**17
GRAMS = (2, 3, 4)
DIMENSIONS = 8
PASSES = 6
BATCH = 32
RATE = 0.15


def buckets_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of the texts' tokens, kind by kind, each with where every text's tokens start and end.

    Kinds are byte n-grams, which see case and punctuation; words; whether a
    word repeats the one before it; and one token for the length in powers of two.
    No token reaches into another text.
    """
    spread = lambda x: ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int32)
    packed = data.astype(np.uint64)
    for n in GRAMS:
        grams = np.zeros(max(0, len(data) - n + 1), np.uint64)
        for k in range(n):
            grams = grams << np.uint64(8) | packed[k:k + len(grams)]
        first = np.minimum(offsets[:-1], len(grams))
        yield spread(grams + np.uint64(n << 40)), first, np.maximum(first, offsets[1:] - (n - 1))
    words = find_words(data, offsets)
    yield spread(words.hashes), words.first[:-1], words.first[1:]
    again = np.zeros(len(words.hashes), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.first[:-1] < len(again)]] = 0
    yield spread(again + np.uint64(7 << 50)), words.first[:-1], words.first[1:]
    length = np.log2(np.diff(offsets) + 1).astype(np.uint64)
    yield spread(length + np.uint64(9 << 50)), np.arange(len(length)), np.arange(len(length)) + 1


def _sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum of each text's values; each is added up alone, so that equal texts have equal sums to the last digit."""
    if not len(first):
        return np.zeros(0)
    borders = np.stack([first, last], axis=1).ravel()
    return np.where(last > first, np.add.reduceat(np.append(values, 0.0), borders)[::2], 0.0)


def fit(data: np.ndarray, offsets: np.ndarray, good: np.ndarray, seed: int = 1) -> np.ndarray:
    """Train on texts with labels 0 and 1; returns each bucket's contribution to the log-odds of label 1."""
    if len(np.unique(good)) < 2:
        return np.zeros(BUCKETS)
    n = len(good)
    rows = []
    for start, end, part, starts in text_steps(data, offsets, 1_000_000):
        kinds = list(buckets_of(part, starts))
        for i in range(end - start):
            found = [np.unique(bucket[first[i]:last[i]], return_counts=True) for bucket, first, last in kinds]
            # each kind has the same share in the mean
            share = [(count / (max(1, count.sum()) * len(kinds))).astype(np.float32) for _, count in found]
            rows.append((np.concatenate([own for own, _ in found]), np.concatenate(share)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    vector_steps, layer_steps = np.full((BUCKETS, 1), 1e-12, np.float32), np.full((DIMENSIONS, 1), 1e-12, np.float32)
    classes = np.eye(2, dtype=np.float32)[good]
    balance = (n / (2 * np.bincount(good, minlength=2)))[good].astype(np.float32)
    for step in range(PASSES):
        rate = RATE * (1 - step / PASSES)
        order = rng.permutation(n)
        for at in range(0, n, BATCH):
            batch = order[at:at + BATCH]
            used, column = np.unique(np.concatenate([rows[i][0] for i in batch]), return_inverse=True)
            share = np.zeros((len(batch), len(used)), np.float32)
            np.add.at(share, (np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch]), column),
                      np.concatenate([rows[i][1] for i in batch]))
            mean = share @ vectors[used]
            odds = np.exp(mean @ layer - (mean @ layer).max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - classes[batch]) * balance[batch, None] / len(batch)
            for values, steps_of, own, gradient in ((vectors, vector_steps, used, share.T @ (error @ layer.T)),
                                                    (layer, layer_steps, slice(None), mean.T @ error)):
                steps_of[own] += (gradient**2).mean(1, keepdims=True)
                values[own] -= rate * gradient / np.sqrt(steps_of[own])
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str, per_class: int = DOCUMENTS_PER_CLASS) -> np.ndarray:
    """Train on a bounded sample of the documents that ``labels`` marks with 0 or 1 in the column ``label``; other labels don't count."""
    return fit(*labelled_sample(docs, labels.where(F.col(label).isin(0, 1)), label, per_class))


def scores_of(data: np.ndarray, offsets: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    odds, kinds = np.zeros(len(offsets) - 1), 0
    for bucket, first, last in buckets_of(data, offsets):
        odds += _sums(model[bucket], first, last) / np.maximum(1, last - first)
        kinds += 1
    return 1 / (1 + np.exp(-odds / kinds))


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that the text is good, from 0 to 1."""
    docs = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores_of(data, offsets, model))],
                                                 [*part.schema.names, "quality_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, quality_score double")
