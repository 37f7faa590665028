"""Token files: ids equal the tokenizer's own, in order, and filters reach the files."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from rows import SCHEMA, corpus, two_letter_words
from tokenizers import Tokenizer

from homefield.llm import jobs, token_files

ODD = ["a  b", " \n x", "a\n b\n \n c  ", "don't 'LL we'll", "<|endoftext|> a<|endoftext|>b", "tab\t x 12ab3 « b » 　 z", "a" * 3000, "A.B!! ,,, ...x",
       " ".join(two_letter_words(1024) + two_letter_words(65536)), "nul\x00 nul\x00\x00 nul"]


def test_round_trip(spark, tmp_path):
    rows = corpus() + [(50 + i, t, None, None, None) for i, t in enumerate(ODD)]
    definition = jobs.tokenizer_json(os.environ["TOKENIZER_DIR"])
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path, definition, 2)
    tokenizer = Tokenizer.from_str(definition)
    want = sorted((-1 if r[0] is None else r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    stored = token_files.read_token_files(spark, path)
    in_order = [(-1 if r.doc_id is None else r.doc_id, r.token_ids) for r in stored.orderBy("position").collect()]
    assert sorted(in_order) == want and [i for i, _ in in_order] == [i for i, _ in want]
    start = 0
    for row, (_, ids) in zip(token_files.token_index(spark, path).orderBy("start").collect(), in_order):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    plan = stored.where(F.col("doc_id") == 51)._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,51)" in plan
