"""Small corpora for the tests; all texts are made up."""

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: A column of the corpus, and two named like columns that operators add.
SCHEMA = "doc_id bigint, text string, source string, n_words string, severity string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ké", "lo", "mi", "Nu", "ß"]) for _ in range(rng.randint(1, 4))) + rng.choice(["", "", ",", ".\n"])
                    for _ in range(n))


def corpus():
    """Rows with copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids."""
    base = prose(1, 120)
    passage = prose(2, 40)
    texts = [base, base, base + " tail", passage, prose(3, 30) + "\n" + passage + "\n" + prose(4, 30), None, "", "...", "One", "one!",
             "a b c", "la " * 400, prose(5, 3000), base.upper(), prose(6, 25) + passage[:90], passage + passage]
    rows = [(i, t, ["x", "y", None][i % 3], "kept", "kept") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, prose(7, 60), "y", None, None), (3, prose(8, 60), None, None, None)]


def two_letter_words(size):
    """Two different words of ``size`` letters (a power of two) whose letters cancel out in sums over powers of one base."""
    bits = [0]
    while len(bits) < size:
        bits += [1 - b for b in bits]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)
