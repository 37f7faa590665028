"""Licence scan with a positional index of licence words.

The index holds the words of licence notices with their positions. Document
frequencies over the whole corpus rank them. For each notice, a text is looked
up by the two rarest words that it must hold, those of the notice's mandatory
key phrase. Each occurrence of such a word proposes where the notice would
start. Where the proposals of both words agree, the key phrase is compared word
for word, so every key phrase is found, whatever the words around it. All this
happens within a row, so no text is shuffled and a hot word stays cheap.

Defined cases: a null or empty text has no words and no labels; repeated rows
are scanned alone; other columns pass through, but for those named like the
result's own, which the result replaces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import word_array

#: Short phrases that alone settle a label, wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licence notices: label, words of the notice, mandatory key phrase within it.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license",
     "use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
     "this permission notice shall be included in all copies or substantial portions"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
     "without warranties or conditions of any kind either express or implied",
     "software distributed under the license is distributed on an as is basis"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
     "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
     "documentation and or other materials provided with the distribution",
     "redistributions in binary form must reproduce the above copyright notice"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the "
     "above copyright notice and this permission notice appear in all copies",
     "distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages "
     "arising from the use of this software", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
     "gnu affero general public license"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
     "eclipse public license"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying "
     "documentation covered by this license", "person or organization obtaining a copy of the software and accompanying documentation"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
     "waived all copyright and related or neighboring rights"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
)


def license_vocabulary() -> list[str]:
    """Every word of the phrases and notices, sorted."""
    return sorted({w for text in (*PHRASES, *(n[1] for n in NOTICES)) for w in text.split()})


def inverse_frequencies(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each licence word, from a column ``words`` over all documents; 1 for a word in every document.

    The result has one entry per word of the notices, whatever the corpus size.
    """
    vocabulary = license_vocabulary()
    known = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.col("words"))
    counts = words.select(F.explode(F.array_append(known, F.lit(""))).alias("word")).groupBy("word").count().collect()
    seen = {row["word"]: row["count"] for row in counts}
    total = seen.get("", 0)
    return {w: 1 + math.log((1 + total) / (1 + seen.get(w, 0))) for w in vocabulary}


def _proposed_starts(hits: Column, places: list[tuple[str, int]]) -> Column:
    """Each notice's number with the start that an occurrence of its word proposes; ``places`` tells word and position by notice."""
    index = {}
    for number, (word, at) in enumerate(places):
        index.setdefault(word, []).append(F.struct(F.lit(number).alias("notice"), F.lit(at).alias("at")))
    postings = F.create_map(*[part for word, found in index.items() for part in (F.lit(word), F.array(*found))])
    starts = lambda h: F.transform(postings[h["word"]], lambda p: F.struct(p["notice"].alias("notice"), (h["at"] - p["at"]).alias("start")))
    return F.flatten(F.transform(F.filter(hits, lambda h: h["word"].isin(*index)), starts))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licences found in ``text``.

    Adds ``n_words``; ``phrase_starts``, the word positions of all phrases;
    ``phrase_labels`` and ``license_labels``, sorted; and ``license_score``:
    1 for a phrase, else the largest share of a notice's words in place, rare
    words weighing more, else 0.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    packed = packed.withColumn("words", word_array(F.col("row")[text]))
    idf = inverse_frequencies(packed.select("words"))
    notices = [(label, phrase.split(), 0, phrase.split()) for phrase, label in PHRASES.items()]
    notices += [(label, notice.split(), notice[:notice.index(key)].count(" "), key.split()) for label, notice, key in NOTICES]
    rarest, second = [], []
    for _, _, at, key in notices:
        ranked = sorted(set(key), key=lambda w: (-idf[w], w))
        rarest.append((ranked[0], at + key.index(ranked[0])))
        second.append((ranked[1], at + key.index(ranked[1])))

    each = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    found = packed.withColumn("hits", F.filter(each, lambda h: h["word"].isin(*{w for w, _ in rarest + second})))
    found = found.withColumn("places", F.array_intersect(_proposed_starts(F.col("hits"), rarest), _proposed_starts(F.col("hits"), second)))
    key_of = F.array(*[F.struct(F.lit(at).alias("at"), F.array(*map(F.lit, key)).alias("words")) for _, _, at, key in notices])

    def holds(place: Column) -> Column:
        key = F.get(key_of, place["notice"])
        at = place["start"] + key["at"]
        return (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, F.size(key["words"])) == key["words"])

    found = found.withColumn("places", F.filter("places", holds))
    weighed = F.array(*[F.array(*[F.struct(F.lit(w).alias("word"), F.lit(idf[w]).alias("weight")) for w in notice]) for _, notice, _, _ in notices])

    def share(place: Column) -> Column:
        notice = F.get(weighed, place["notice"])
        in_place = F.transform(notice, lambda w, k: F.when(F.get("words", place["start"] + k) == w["word"], w["weight"]).otherwise(0.0))
        total = lambda weights: F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
        return total(in_place) / total(notice["weight"])

    is_phrase = lambda place: place["notice"] < len(PHRASES)
    names = F.array(*[F.lit(label) for label, *_ in notices])
    labels = lambda places: F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, p["notice"]))))
    phrases = F.filter("places", is_phrase)
    result = {
        "n_words": F.size("words").cast("long"), "phrase_starts": phrases["start"], "phrase_labels": labels(phrases), "license_labels": labels(F.col("places")),
        "license_score": F.when(F.exists("places", is_phrase), 1.0).otherwise(F.coalesce(F.array_max(F.transform("places", share)), F.lit(0.0)))}
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in result], *[column.alias(name) for name, column in result.items()])
