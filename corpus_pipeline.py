"""From raw documents to token files, in five stages.

Each stage takes what the one before it kept: toxic documents go, one document
of each group of near duplicates stays, benchmark passages are cut out,
sources are mixed to their target weights, and the result is tokenized.
``run`` writes each stage's result and reads it again, so a lost executor only
repeats a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefield.llm import contamination, jobs, mixing, near_duplicates, token_files, toxicity
from homefield.llm.text import set_aside
from homefield.session import materialize, state_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected severity is below the limit; the model is fitted on the labelled ones."""
    model = toxicity.fit_severity(docs, jobs.read_table(spark, folder, "labels"), "toxic")
    own, restore = set_aside(docs, "text")
    return restore(toxicity.score_severity(own, model).where(F.col("severity") < jobs.REJECTED_SEVERITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    clean = contamination.remove_benchmark_passages(docs, jobs.read_table(spark, folder, "benchmark"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, from the files written: ``doc_id, token_ids, position``."""
    path = state_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, jobs.tokenizer_json(), jobs.END_ID)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a corpus folder."""
    docs = jobs.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
