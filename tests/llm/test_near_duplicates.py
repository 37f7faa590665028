"""Near-duplicate classes against all pairs, with groups in one block and in several."""

from collections import Counter

from rows import SCHEMA, corpus, prose, words

from homefield.llm import near_duplicates


def test_classes_and_links_match_all_pairs(spark, monkeypatch):
    family = prose(11, 200).split(" ")
    texts = [r[1] for r in corpus()] + [" ".join(family[:k] + ["neu"] + family[k:]) for k in range(0, 200, 9)]
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else {None})
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = [sum(near(a, b) for b in sets) - 1 for a in sets]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min(root[j] for j, b in enumerate(sets) if near(a, b)) for a in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "row_id bigint, text string")
    for size in (1000, 4):
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", size)
        found = near_duplicates.duplicate_classes(docs).collect()
        assert Counter((r.row_id, r.class_row, r.links) for r in found) == Counter(zip(range(len(sets)), root, links))


def test_one_document_of_each_class_stays(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = [tuple(words(r.text)) for r in kept.collect()]
    assert len(set(texts)) == len(texts) and tuple(words(corpus()[12][1])) in texts
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0
