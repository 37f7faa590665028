"""Phrases against a plain count of all runs of words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows import LOWER, corpus, two_letter_words

from homefield.llm import phrases


def plain_phrases(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    own[tuple(words[i:i + size])] += 1
    out = []
    for lang, own in counts.items():
        found = []
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= own[p[i:j]]}
        for phrase, a in kept.items():
            if phrase not in inner:
                cuts = [(1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                        for k in range(1, len(phrase))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def table():
    rng = random.Random(3)
    vocabulary = ["the", "OF", "and", "né", "x-y", "wörd", "日本", "a", "b", *two_letter_words(1024)]
    texts = ["".join(rng.choices(vocabulary, weights=[30, 20, 9, 5, 5, 4, 4, 3, 3, 1, 1])[0] + rng.choice(["  ", "\t", " ", " ", " ", ", ", ".\n"])
                     for _ in range(rng.randint(0, 90))) for _ in range(150)]
    passage = "one two three four five six seven eight"
    texts += [passage, "\x85" + passage + ";", passage.upper() + "\r" + passage] * 9 + [r[1] for r in corpus()]
    return [(t, rng.choice(["en", "en", "en", "de", None, "und"])) for t in texts]


@pytest.mark.parametrize("prefix", [250_000, 40, 3])  # small prefixes force longer ones, up to whole phrases
def test_matches_a_plain_count(spark, monkeypatch, prefix):
    monkeypatch.setattr(phrases, "PREFIX_SUFFIXES", prefix)
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 50 * prefix)
    rows = table()
    found = phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string").repartition(3), least=8, top=40)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 8, 40)


def test_score_is_exact_beyond_64_bits(spark):
    values = [(10**12 + 7, 10**14 + 9, 10**12 + 11, 10**12 + 13), (123_456_789_012, 999_999_999_999_999, 123_456_789_013, 123_456_789_012)]
    rows = spark.createDataFrame(values, "a bigint, n bigint, l bigint, r bigint")
    found = [r.score for r in rows.select(phrases.attraction(*map(F.col, "anlr")).alias("score")).collect()]
    assert found == [1000 * a * n // (left * right) for a, n, left, right in values]


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
