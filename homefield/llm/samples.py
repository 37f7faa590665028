"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import text_bytes
from homefield.session import materialize


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts and labels of about ``per_class`` documents of each label value, or of all where there are fewer.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the
    column ``label``; rows with a null in either label column are left out. A
    hash of the id picks the rows, so the sample is the same in every run.
    Returns the texts' bytes, their offsets and the labels.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = F.lit(1.0)
    for value, count in counts.items():
        share = F.when(F.col("label") == value, min(1.0, per_class / count)).otherwise(share)
    key = F.xxhash64(F.lit(41), "doc_id").bitwiseAND(2**31 - 1) / 2**31
    chosen = materialize(known.where(key < share), "labelled-sample")
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label").toArrow()
    rows = rows.take(pa.compute.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")]))
    data, offsets = text_bytes(rows.column("text"))
    return data, offsets, rows.column("label").to_numpy()
