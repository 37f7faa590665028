"""Fingerprints: equal texts, empty texts, and estimates near the true similarity."""

from pyspark.sql import functions as F
from rows import prose, words

from homefield.llm import fingerprints


def test_likeness_estimates_jaccard(spark):
    base = prose(1, 600).split(" ")
    edits = [" ".join(base[:600 - k] + prose(k, k).split(" ")) for k in (0, 30, 100, 200, 400, 600)]
    pairs = [(" ".join(base), e) for e in edits] + [(None, ""), ("", "a b c"), ("A b", "a, b"), ("la " * 500, "la la la la la")]
    docs = spark.createDataFrame(pairs, "a string, b string")
    rows = fingerprints.with_fingerprints(docs, {"a": "fa", "b": "fb"}).withColumn(
        "near", fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()
    runs = lambda t: {tuple(words(t)[i:i + 5]) for i in range(max(1, len(words(t)) - 4))}
    for row in rows[:6]:
        a, b = runs(row.a), runs(row.b)
        assert abs(row.near - len(a & b) / len(a | b)) < 0.16
    assert [r.near for r in rows[6:]] == [1.0, 0.0, 1.0, 1.0]
    assert rows[0].fa == rows[0].fb and len(rows[0].fa) == fingerprints.BINS
