"""Licence scan against a plain search for phrases."""

from rows import SCHEMA, corpus, words

from homefield.llm import licenses


def test_phrases_and_notices(spark):
    notice = licenses.NOTICES[2][1]
    texts = ["Released under the MIT License. Under THE mit license", "x CC BY-NC cc by nc", "Apache License, Version 2.0", "cc by", notice + " when",
             notice.replace("without", "with no"), "This work is licensed under the GNU General Public License, version 3.", "redistribution and use"]
    rows = [(100 + i, t, None, None, None) for i, t in enumerate(texts)] + corpus()
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    for row in found:
        own, starts, labels = words(row.text), [], set()
        for phrase, label in licenses.PHRASES.items():
            at = [i for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split()]
            starts += at
            labels |= {label} if at else set()
        assert (row.n_words, sorted(row.phrase_starts), row.phrase_labels) == (len(own), sorted(starts), sorted(labels))
        assert 0 <= row.license_score <= 1 and set(labels) <= set(row.license_labels)
    by_id = {r.doc_id: r for r in found}
    assert by_id[104].license_labels == ["bsd"] and by_id[104].license_score == 1
    assert by_id[105].license_labels == ["bsd"] and 0.5 < by_id[105].license_score < 1
    assert by_id[106].license_labels == ["gpl"] and by_id[107].license_labels == []


def test_key_phrases_with_other_words_around_them(spark):
    """Every key phrase gives its label, also when the notice's other words are missing."""
    texts = ["Licensed under the Mozilla Public License 2.0"] * 2 + ["subject and terms"] * 9
    texts += [text for _, _, key in licenses.NOTICES for text in (key, f"x {key} y")]
    found = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in found:
        own = f" {' '.join(words(row.text))} "
        assert row.license_labels == sorted({label for label, _, key in licenses.NOTICES if f" {key} " in own})
    assert found[0].license_labels == ["mpl-2"]
