"""Benchmark passages against a plain search for runs of ten words."""

from rows import SCHEMA, corpus, prose, two_letter_words, words

from homefield.llm import contamination


def expected(texts, items):
    phrases = {}
    for number, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9)) if own else ():
            phrases.setdefault(tuple(own[i:i + 10]), set()).add(str(number))
    out = []
    for text in texts:
        own, found = words(text), set()
        hit = [False] * len(own)
        for size in {len(p) for p in phrases}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in phrases:
                    found |= phrases[tuple(own[i:i + size])]
                    hit[i:i + size] = [True] * size
        out.append((len(own), sum(hit), ",".join(sorted(found))))
    return sorted(out)


def test_passages_match_a_plain_search(spark, monkeypatch):
    rows = corpus()
    items = [(1, prose(2, 40)), (2, "b C"), (3, None), (4, "la la la"), (5, prose(2, 40)[30:200])]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string")
    want = expected([r[1] for r in rows], items)
    for block in (100, 2):  # in one search, and in several that are merged
        monkeypatch.setattr(contamination, "ITEMS_PER_BLOCK", block)
        found = contamination.find_benchmark_passages(docs, benchmark).collect()
        assert sorted((r.n_words, r.n_hit, ",".join(sorted(r.hit_items))) for r in found) == want


def test_removal_keeps_clean_documents_and_all_columns(spark):
    rows = [(1, "Before, " + prose(2, 40) + " after.", "x", "kept", "kept"), (2, prose(9, 50), "x", "kept", None), (3, None, None, None, None),
            (4, prose(2, 40), "x", None, None)]
    benchmark = spark.createDataFrame([(1, prose(2, 40))], "item_id int, text string")
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id bigint, text string, source string")
    clean = {r.doc_id: r for r in contamination.remove_benchmark_passages(docs, benchmark).collect()}
    assert set(clean) == {1, 2, 3} and clean[2].text == rows[1][1] and clean[3].text is None
    assert words(clean[1].text) == ["before", "after"]
    assert contamination.remove_benchmark_passages(docs.limit(0), benchmark.limit(0)).count() == 0


def test_long_words_that_differ_are_no_hit(spark):
    one, other = two_letter_words(1024)
    docs = spark.createDataFrame([(1, other), (2, one)], "doc_id bigint, text string")
    found = contamination.find_benchmark_passages(docs, spark.createDataFrame([(1, one)], "item_id int, text string"))
    assert {r.doc_id: r.n_hit for r in found.collect()} == {1: 0, 2: 1}
