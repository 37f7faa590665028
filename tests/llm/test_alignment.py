"""Aligned tokens against a plain alignment of whole texts, token by token."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from rows import SCHEMA, corpus, prose, two_letter_words
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from homefield.llm import alignment, jobs

ODD = ["a  b", " \n x", "a\n b\n \n c  ", "don't 'LL we'll", "<|endoftext|> a<|endoftext|>b <s>x</s> <0x41>", "tab\t x 12ab3 « b » 　 z", "a▁b c", "▁",
       "🙂🙂 日本 x", "a b \x00 c\x85 d", " ".join(two_letter_words(1024)), "á é ́x", "   ", "\r\n", "ab " * 40_000, "x\x1c y\xa0 z"]


def plain_tokens(text, a, b):
    """Ids and byte ends of both sides, or none."""
    padded = (" " + text).encode()
    decode = alignment.byte_level_decoding()
    first = [(i, bytes(decode[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, bytes([i - b.piece_to_id("<0x00>")]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if not text or any(b"".join(t for _, t in side) != padded for side in (first, second)):
        return [], []
    out = []
    for side in (first, second):
        end, own = 0, []
        for i, token in side:
            own.append((i, end, end + len(token)))
            end += len(token)
        out.append(own)
    return out


def plain_links(a, b):
    links, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        links.append((a[i][0], b[j][0]))
        end, other = a[i][2], b[j][2]
        i, j = i + (end <= other), j + (other <= end)
    return links


@pytest.mark.parametrize("shared", [10**6, 0])  # link counts sent to every worker, and joined
def test_matches_a_plain_alignment(spark, monkeypatch, shared):
    monkeypatch.setattr(alignment, "SHARED_PAIRS", shared)
    rows = corpus() + [(50 + i, t, None, None, None) for i, t in enumerate([*ODD, prose(70, 500)])]
    folder = Path(os.environ["TOKENIZER_DIR"])
    definition, model = jobs.tokenizer_json(folder), (folder / jobs.PIECE_MODEL_FILE).read_bytes()
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    texts = [plain_tokens(r[1] or "", a, b) for r in rows]
    links = [plain_links(*t) for t in texts]
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (_, second), n in counts.items():
        most[second] = max(n, most.get(second, 0))
    want = []
    for row, (first, second), own in zip(rows, texts, links):
        cuts = sorted({t[2] for t in first} & {t[2] for t in second})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(t[0]) for t in side if start < t[2] <= cut) for side in (first, second))
                          if len(first) < 2000 else None)
            start = cut
        written = ";".join(groups) if None not in groups else None
        want.append((-1 if row[0] is None else row[0], len(first), len(second), len(cuts), len(own),
                     sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), written))
    aligned, links = alignment.align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), definition, model, with_groups=True)
    found = alignment.rate_links(aligned, links).collect()
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in found)
    long = {w[0] for w in want if w[7] is None}
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum,
            None if r.doc_id in long else r.groups) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligned, links = alignment.align_tokens(spark.createDataFrame([], SCHEMA), jobs.tokenizer_json(folder), (folder / jobs.PIECE_MODEL_FILE).read_bytes())
    assert alignment.rate_links(aligned, links).count() == 0
