"""Packed sequences: the tokenizer's own ids, every piece once, no gaps, and few sequences."""

import os
import zlib

import numpy as np
import pytest
from rows import SCHEMA, corpus, prose, two_letter_words
from tokenizers import Tokenizer

from homefield.llm import jobs, packing

ODD = ["DON'T 'LL we'll", "<|endoftext|> a<|startoftext|>B", "tab\t x 12ab3 « b » 　 z", "é É ≠ ΟΔΟΣ ΟΔΟΣ, İ", " \n ", "A.B!! ,,, ...x 's"]


@pytest.mark.parametrize("group", [100_000, 7])  # in one round, and in several
def test_every_piece_once_without_gaps(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", group)
    texts = ODD + [" ".join(two_letter_words(1024))] + [prose(100 + i, 3 + 11 * (i % 13)) for i in range(60)]
    rows = corpus() + [(50 + i, t, None, None, None) for i, t in enumerate(texts)]
    definition = jobs.tokenizer_json(os.environ["TOKENIZER_DIR"], jobs.PACKED_TOKENIZER_FILE)
    tokenizer, capacity = Tokenizer.from_str(definition), 256
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pieces = packing.token_pieces(docs, definition, 0, capacity, with_ids=True)
    packed = packing.pack(pieces.drop("token_ids"), capacity)
    found = packed.collect()
    want, total = [], 0
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        for k, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            want.append((-1 if doc_id is None else doc_id, k, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    ends = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= capacity
    least = -(-total // capacity)
    assert len(ends) <= (least + 1 if group > 7 else 1.1 * least)
    sequences = packing.token_sequences(packed, pieces).collect()
    assert {s.sequence_id: len(s.token_ids) for s in sequences} == ends
    by_piece = {r.piece_id: r.token_ids for r in pieces.collect()}
    ids_of = {s.sequence_id: s.token_ids for s in sequences}
    assert all(ids_of[r.sequence_id][r.offset:r.offset + r.length] == by_piece[r.piece_id] for r in found)


def test_best_fit_matches_a_plain_search():
    sizes = np.sort(np.random.default_rng(5).integers(1, 101, 500))[::-1]
    rooms, want = [], []
    for size in sizes.tolist():
        fitting = [r for r in rooms if r >= size]
        room = min(fitting) if fitting else 100
        if fitting:
            rooms.remove(room)
        want.append(100 - room)
        rooms.append(room - size)
    home, place = packing.best_fit(sizes, 100)
    assert place.tolist() == want and len(set(home.tolist())) == len(rooms)


def test_no_documents(spark):
    pieces = packing.token_pieces(spark.createDataFrame([], SCHEMA), jobs.tokenizer_json(file=jobs.PACKED_TOKENIZER_FILE), 0, 8)
    assert packing.pack(pieces, 8).count() == 0
