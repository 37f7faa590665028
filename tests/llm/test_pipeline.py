"""The pipeline's stages on a small made-up corpus: clean documents stay, with all their columns."""

import os

from rows import corpus, prose
from tokenizers import Tokenizer

import corpus_pipeline
from homefield.llm import jobs

#: Columns of the corpus, most of them named like columns that the operators add.
CLASHING = ["severity", "grade", "n_words", "n_hit", "hit_items", "hit_spans", "row_id", "copies", "class_row", "size"]
SCHEMA = "doc_id bigint, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
PASSAGE = prose(2, 40)


def write_tables(spark, folder, docs, labels):
    tables = {"documents": spark.createDataFrame(docs, SCHEMA), "benchmark": spark.createDataFrame([("a", PASSAGE), ("b", None)], "item_id string, text string"),
              "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")


def test_stages(spark, tmp_path):
    folder = str(tmp_path)
    own = [f"{c} of the input" for c in CLASHING]
    docs = [(i, text, source, *own) for i, text, source, *_ in corpus()]
    docs += [(100 + i, prose(100 + i, 50) + (" grubble vexfoul" if i % 2 else ""), "x", *own) for i in range(60)]  # made-up insults
    write_tables(spark, folder, docs, [(100 + i, 1, i % 2) for i in range(40)] + [(0, 1, -1), (None, 1, 1)])

    left, before = {}, jobs.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, before, folder), "stage")
        assert after.columns == before.columns
        rows = after.collect()
        assert rows and all(list(r)[3:] == own for r in rows)
        left[name], before = rows, after
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    assert {100 + i for i in range(0, 60, 2)} <= ids["toxicity"] and not {100 + i for i in range(1, 60, 2)} & ids["toxicity"]
    assert len({0, 1, 2} & ids["near duplicates"]) == 1 and {100 + i for i in range(0, 60, 2)} <= ids["near duplicates"]
    assert 3 in ids["toxicity"] and not any(PASSAGE in (r.text or "") for r in left["benchmark decontamination"])
    assert ids["source mixture"] <= ids["benchmark decontamination"]

    stage = corpus_pipeline.STAGES[-1][1]
    tokenizer = Tokenizer.from_str(jobs.tokenizer_json(os.environ["TOKENIZER_DIR"]))
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [jobs.END_ID] for r in left["source mixture"])
    assert sorted(r.token_ids for r in stage(spark, before, folder).collect()) == want


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
