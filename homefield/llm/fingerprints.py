"""Document fingerprints by one-permutation MinHash.

The runs of five words of a text are hashed once. The top bits of a hash name
its bin, and each bin keeps its smallest hash. An empty bin copies a filled
one that a hash of both bins picks at random, the same in every text (optimal
densification). Of each bin, four bits are stored, as one hexadecimal digit.

Defined cases: a text of one to four words has one run, all its words; a null,
empty or wordless text has the empty fingerprint, which is like another empty
one (1.0) and unlike all others (0.0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import word_array

#: Number of bins; a power of two.
BINS = 128
RUN = 5
_SHIFT = 64 - BINS.bit_length() + 1
_DIGITS = "0123456789abcdef"


def _run_hashes(words: Column) -> Column:
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), n - RUN), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))
    return F.when(n >= RUN, runs).when(n > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(
        F.array().cast("array<bigint>"))


def _digits(least: Column, bins: Column) -> Column:
    """One digit per bin, from the smallest hashes of the filled bins and the numbers of those bins."""
    digits = F.split(F.lit(",".join(_DIGITS)), ",")
    digit = lambda h: F.get(digits, h.bitwiseAND(len(_DIGITS) - 1).cast("int"))

    def of_bin(j: Column) -> Column:
        own = F.array_position(bins, j).cast("int")
        # a hash of both bins with the stored digit as its lowest bits: the smallest one brings its digit along
        ranked = lambda h: F.xxhash64(j, F.shiftright(h, _SHIFT)).bitwiseAND(-len(_DIGITS)).bitwiseOR(h.bitwiseAND(len(_DIGITS) - 1))
        return digit(F.when(own > 0, F.get(least, own - 1)).otherwise(F.array_min(F.transform(least, ranked))))

    numbers = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
    return F.when(F.size(least) > 0, F.array_join(F.transform(numbers, of_bin), "")).otherwise("")


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column; ``columns`` maps text to fingerprint names."""
    out = docs
    for text, name in columns.items():
        # each step is a column of its own, so that no step is evaluated once per use
        out = out.withColumn("_words", word_array(F.col(text)))
        out = out.withColumn("_sorted", F.sort_array(_run_hashes(F.col("_words")))).drop("_words")
        first = lambda h, i: (i == 0) | (F.shiftright(h, _SHIFT) != F.shiftright(F.get(F.col("_sorted"), i - 1), _SHIFT))
        out = out.withColumn("_least", F.filter("_sorted", first)).drop("_sorted")
        out = out.withColumn("_bins", F.transform("_least", lambda h: F.shiftright(h, _SHIFT)))
        out = out.withColumn(name, _digits(F.col("_least"), F.col("_bins"))).drop("_least", "_bins")
    return out


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts, from their fingerprints, 0 to 1.

    Bins that differ still agree in their stored digit once in 16 times; the
    share of equal digits is corrected for that.
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    by_chance = 1 / len(_DIGITS)
    estimate = (same / BINS - by_chance) / (1 - by_chance)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), estimate))
