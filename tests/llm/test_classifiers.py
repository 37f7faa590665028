"""Toxicity and quality models on held-out rows; the marked words are made up."""

import random

import numpy as np
import pyarrow as pa
from rows import SCHEMA, corpus, prose

from homefield.llm import quality, toxicity
from homefield.llm.text import text_bytes


def graded(n, seed):
    """Texts of three grades: clean, mild and severe made-up insults."""
    rng, out = random.Random(seed), []
    for i in range(n):
        own, grade = prose(seed * 10_000 + i, 60).split(" "), rng.choice([0, 0, 1, 2])
        for _ in range(grade and 2):
            own.insert(rng.randrange(len(own)), ["", rng.choice(["grubble", "snark"]), rng.choice(["vexfoul", "mudwretch"])][grade])
        out.append((" ".join(own), grade))
    return out


def test_severity_grades(spark):
    train, test = graded(900, 1), graded(200, 2)
    model = toxicity.fit(*text_bytes(pa.array([t for t, _ in train])), np.array([g for _, g in train]))
    assert len(model.thresholds) == 2 and (np.diff(model.thresholds) >= 0).all()
    rows = toxicity.score_severity(spark.createDataFrame(test, "text string, true int"), model).collect()
    assert np.mean([r.grade == r.true for r in rows]) > 0.9
    means = [np.mean([r.severity for r in rows if r.true == g]) for g in range(3)]
    assert means[0] < 0.5 < means[1] < means[2]
    odd = toxicity.score_severity(spark.createDataFrame(corpus(), SCHEMA), model).collect()
    assert len(odd) == len(corpus()) and all(0 <= r.severity <= 2 for r in odd)


def test_quality_of_held_out_texts(spark):
    def rows(n, seed):
        good = [(prose(seed + i, 80), 1) for i in range(n)]
        return good + [(" | ".join(w.upper() + "!!" for w in prose(seed - i - 1, 80).split(" ")), 0) for i in range(n)]

    train, test = rows(150, 100_000), rows(60, 200_000)
    model = quality.fit(*text_bytes(pa.array([t for t, _ in train])), np.array([g for _, g in train]))
    found = quality.score_quality(spark.createDataFrame(test, "text string, good int"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.good == 1) for r in found]) > 0.95
    odd = quality.score_quality(spark.createDataFrame(corpus(), SCHEMA), model).collect()
    assert len(odd) == len(corpus()) and all(0 <= r.quality_score <= 1 for r in odd)


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    texts = ["ab", "", "a", "so so", "so", "x y", "é", "ab", prose(1, 50), "so", "abc", "abcd", "", "a"]
    model = np.random.default_rng(1).normal(size=quality.BUCKETS)
    alone = [quality.scores_of(*text_bytes(pa.array([t])), model)[0] for t in texts]
    assert quality.scores_of(*text_bytes(pa.array(texts)), model).tolist() == alone


def test_models_read_labelled_rows(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(graded(60, 3))] + [(None, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, g) for i, (_, g) in enumerate(graded(60, 3))] + [(None, 1), (3, None)], "doc_id bigint, label int")
    assert len(toxicity.fit_severity(docs, labels, "label").thresholds) == 2
    assert not len(toxicity.fit_severity(docs, labels.limit(0), "label").features)
    assert set(quality.fit_quality(docs, labels.limit(0), "label")) == {0.0}
