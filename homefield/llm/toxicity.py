"""Toxicity by cumulative-link ordinal regression.

The features of a document are the words it holds and their stems (the first
bytes of a word), each present or absent. One weight vector serves all
severity grades 0, 1, 2, ...; each pair of neighbouring grades has a threshold
of its own: ``P(grade > k) = sigmoid(weights . features - threshold[k])``. An
L1 penalty keeps the weights sparse, so long clean texts gather no evidence.
The sum of these probabilities is the expected severity.

Defined cases: a null, empty or wordless text has no features and gets the
severity of the thresholds alone; repeated rows get equal results; without
labelled rows every severity is 0. Input columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.samples import labelled_sample
from homefield.llm.text import find_words, range_hashes, steps, text_steps, word_values

#: Labelled documents of each grade that a model is fitted on.
DOCUMENTS_PER_GRADE = 5_000
#: A feature must occur in this many documents of the sample.
LEAST_DOCUMENTS = 4
STEM_BYTES = 4
PENALTY = 1e-3
PASSES = 400


@dataclass
class SeverityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one for each grade but the first

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability that a document's grade exceeds each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and stems of each text, with repeats, and the text of each."""
    words = find_words(data, offsets)
    stems = range_hashes(word_values(data), words.starts, np.minimum(words.ends, words.starts + STEM_BYTES), whole=False)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    return np.concatenate([words.hashes, ~stems]), np.concatenate([text, text])


def fit(data: np.ndarray, offsets: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """Fit weights and thresholds by accelerated proximal gradient steps."""
    highest = int(grades.max(initial=0))
    if not highest:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 50.0))
    text, hashes = [], []
    for row, _, part, starts in text_steps(data, offsets, 1_000_000):
        own, at = text_features(part, starts)
        order = np.lexsort((own, at))
        own, at = own[order], at[order]
        new = np.r_[True, (own[1:] != own[:-1]) | (at[1:] != at[:-1])][:len(own)]
        text.append((at[new] + row).astype(np.int32))
        hashes.append(own[new])
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    features, documents = np.unique(hashes, return_counts=True)
    features = features[documents >= LEAST_DOCUMENTS]
    if not len(features):
        features = np.zeros(1, np.uint64)
    column = np.minimum(np.searchsorted(features, hashes), len(features) - 1).astype(np.int32)
    known = features[column] == hashes
    text, column, n = text[known], column[known], len(grades)
    target = grades[:, None] > np.arange(highest)
    # each grade counts the same, however rare it is
    weight = (1 / np.bincount(grades, minlength=highest + 1)[grades]) / len(np.unique(grades))
    ahead = w = np.zeros(len(features))
    share = np.clip((target * weight[:, None]).sum(0), 1e-3, 1 - 1e-3)
    theta = theta_ahead = np.log(1 / share - 1)
    size = np.bincount(text, minlength=n)
    rate = 4 / (highest * (weight * np.maximum(size, 1)).sum())
    rate_theta = 2.0 / highest
    for step in range(PASSES):
        scores = np.bincount(text, ahead[column], n)
        p = 1 / (1 + np.exp(np.clip(theta_ahead - scores[:, None], -50, 50)))
        error = (p - target) * weight[:, None]
        gradient = np.bincount(column, error.sum(1)[text], len(features))
        moved = ahead - rate * 8 * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * 8 * PENALTY, 0)
        new_theta = np.sort(theta_ahead + rate_theta * error.sum(0))
        momentum = step / (step + 3)
        ahead, theta_ahead = new + momentum * (new - w), new_theta + momentum * (new_theta - theta)
        w, theta = new, new_theta
    used = w != 0
    return SeverityModel(features[used], w[used], theta)


def fit_severity(docs: DataFrame, labels: DataFrame, grade: str, per_grade: int = DOCUMENTS_PER_GRADE) -> SeverityModel:
    """Fit a model on a bounded sample of the documents that ``labels`` gives a ``grade`` (0, 1, 2, ...); negative ones don't count."""
    return fit(*labelled_sample(docs, labels.where(F.col(grade) >= 0), grade, per_grade))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``grade``, the likeliest."""
    docs = docs.drop("severity", "grade")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                scores = np.zeros(part.num_rows)
                if len(model.features):
                    hashes, text = text_features(data, offsets)
                    place = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                    known = model.features[place] == hashes
                    pairs = np.unique(text[known] * len(model.features) + place[known])
                    scores = np.bincount(pairs // len(model.features), model.weights[pairs % len(model.features)], part.num_rows)
                above = model.above(scores)
                each = -np.diff(np.hstack([np.ones((len(scores), 1)), above, np.zeros((len(scores), 1))]), axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(above.sum(1)), pa.array(each.argmax(1).astype(np.int32))],
                                                 [*part.schema.names, "severity", "grade"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, severity double, grade int")
