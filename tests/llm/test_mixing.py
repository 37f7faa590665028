"""Source mixture: targets by a plain loop, totals near them, and the same rows in every run."""

import pytest

from homefield.llm import mixing


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, full, rest = {}, set(), sum(sizes.values())
    while True:
        left = [s for s in order if s not in full]
        total = sum(weight[s] for s in left)
        share = {s: rest * weight[s] / total for s in left}
        over = [s for s in left if share[s] >= 3 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 3 * sizes[s]
            rest -= target[s]
            full.add(s)


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (i % 17 + 1), ["big", "big", "big", "a", "b", None, "tiny"][i % 7] if i % 70 else "rare") for i in range(1400)]
    rows += [(None, None, "a"), (5, "", "empty"), (1, rows[1][1], rows[1][2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    report = mixing.mixture_report(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in report:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert sorted(map(str, report)) == sorted(map(str, mixing.mixture_report(docs.repartition(5)).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in report)


def test_no_document_that_fits_is_left_out(spark):
    """Made-up sources with one very long document each, and a few repeated rows."""
    rows = [(i, "w " * (300_000 if i < 8 else 20 + i % 90), f"s{i % 8}") for i in range(2400)]
    rows += rows[100:140]
    report = mixing.mixture_report(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    for source in {r.source for r in report}:
        own = [r for r in report if r.source == source]
        gap = own[0].target - sum(r.taken for r in own)
        passes = own[0].target // own[0].source_size
        group = {}
        for r in own:
            assert r.copies in (passes, passes + 1)
            if r.copies == passes:
                group[r.doc_id] = group.get(r.doc_id, 0) + r["size"]
        assert gap >= 0 and (gap == 0 or all(size > gap for size in group.values()))


def test_empty_table(spark):
    assert mixing.mixture_report(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
