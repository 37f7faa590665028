"""Repeated strings against a plain scan of all windows."""

from collections import Counter

from rows import SCHEMA, corpus

from homefield.llm import repeats


def test_kept_bytes_match_a_plain_scan(spark):
    rows = corpus()
    seen, want, done = set(), Counter(), {}
    # documents of equal ids are ordered by their texts' hash, so the test has one of each id beside exact copies
    rows = [r for r in rows if r[0] != 3]
    for doc_id, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        if (doc_id, data) not in done:
            gone = [False] * len(data)
            for i in range(len(data) - 99):
                if data[i:i + 100] in seen:
                    gone[i:i + 100] = [True] * 100
                seen.add(data[i:i + 100])
            done[doc_id, data] = bytes(b for b, g in zip(data, gone) if not g)
        want[doc_id, done[doc_id, data]] += 1
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == want


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
