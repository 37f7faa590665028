"""The operators applied to the tables of a corpus folder.

Each job takes ``(spark, folder)``, reads whole tables (``documents``,
``pages``, ``benchmark``, ``labels``) and returns one row per document or page
with digests of the operator's result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefield.llm import alignment, contamination, licenses, mixing, near_duplicates, packing, phrases, quality, repeats, token_files, toxicity, warc
from homefield.session import state_path

#: Tokenizer file within the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Tokenizer file of the packed sequences, the id that ends a document there, and the tokens of a sequence.
PACKED_TOKENIZER_FILE = "word_bpe_49k.json"
PACKED_END_ID = 0
SEQUENCE_TOKENS = 2048
#: Sentencepiece model whose tokens are aligned with those of ``TOKENIZER_FILE``.
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Documents of this expected severity or more count as toxic.
REJECTED_SEVERITY = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    return mixing.mixture_report(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    starts = F.col("phrase_starts")
    return licenses.scan_licenses(docs).select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("hit_items"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives and read back."""
    path = state_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path))


def tokenizer_json(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text()


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token ids and read back: place, number and checksum of each document's ids."""
    path = state_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_json(), END_ID)
    return token_files.token_index(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's pieces in sequences of equal size."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_json(file=PACKED_TOKENIZER_FILE), PACKED_END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are in the corpus."""
    model = Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()
    aligned, counts = alignment.align_tokens(read_table(spark, folder, "documents"), tokenizer_json(), model)
    return alignment.rate_links(aligned, counts).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity of each document, with a model fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, read_table(spark, folder, "labels"), "toxic")
    return toxicity.score_severity(docs, model).select(
        "doc_id", "severity", "grade", (F.col("severity") >= REJECTED_SEVERITY).alias("toxic"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, with a model trained on labelled ones; a third of the ids is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out), "quality")
    score = F.col("quality_score")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of each document, named by its smallest id, with the document's copies and links."""
    docs = near_duplicates.with_row_id(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = near_duplicates.duplicate_classes(docs)
    named = docs.select("row_id", "doc_id").join(found, "row_id")
    names = named.groupBy(F.col("class_row").alias("of")).agg(F.min("doc_id").alias("class_id"))
    return named.join(names, F.col("class_row") == F.col("of")).select("doc_id", "class_id", "copies", "links")
