"""Frequent phrases whose words attract each other, per language.

Punctuation and line breaks cut a text into pieces, spaces and tabs cut a piece
into words, and A-Z are lower-cased. The phrases of up to five words that start
at each word form a suffix tree of that depth. The tree is built in parts that
each fit a task's memory:

1. All words are counted, and neighbouring words by a hash of each pair. A pair
   below the least count is in no frequent phrase, so suffixes end within it.
2. A prefix is a task's unit of work: two words at first. Prefixes with too many
   suffixes are made one word longer and counted again, until each is small or
   five words long.
3. Groups of prefixes take their suffixes from all texts. Each group builds its
   subtrees level by level, only below nodes that are frequent, and reads the
   counts of the nodes from their leaves.

Words are handled as 64-bit numbers. They are checked to be different for all
words of the corpus, and drawn anew otherwise.

Defined cases: a null text has no words; a null language counts as ``und``;
repeated rows count as often as they occur; an empty table gives no phrases.
Columns other than ``text`` and ``lang`` are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homefield.llm.text import distinct_ranges, mix, range_hashes, ranges, steps
from homefield.session import materialize

LONGEST = 5
#: Suffixes that one task handles at once, about; and how many a prefix may have.
GROUP_SUFFIXES = 2_000_000
PREFIX_SUFFIXES = 250_000
#: Size of the table that tells which words can be frequent; a power of two.
WORD_SLOTS = 2**22
#: Least and largest size of the table that tells which pairs can be frequent, and the slots that one task sums up.
PAIR_SLOTS = (2**16, 2**28)
BLOCK_SLOTS = 2**20
NO_LANGUAGE = "und"

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_ENDS_PIECE = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(_BYTES, list(b" \t"))


@dataclass
class PieceWords:
    """Words of consecutive texts: bytes, places, row, number, and how many words follow in the same piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    keys: np.ndarray
    piece: np.ndarray


def find_piece_words(data: np.ndarray, offsets: np.ndarray, languages: pa.Array, seed: int) -> PieceWords:
    low = _LOWER[data]
    inside = ~_ENDS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    opens[cuts] = inside[cuts]
    closes[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    values = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)
    values[_ENDS_WORD] = 0
    codes = languages.dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "little") for name in codes.dictionary.to_pylist()], np.uint64)
    keys = mix(range_hashes(values[low], starts, ends) ^ salts[codes.indices.to_numpy()][row]) if len(starts) else np.zeros(0, np.uint64)
    borders = _ENDS_PIECE[data]
    borders[cuts] = True  # a text starts a piece; its first byte may be part of a word
    return PieceWords(low, starts, ends, row, keys, np.cumsum(borders)[starts] if len(starts) else starts)


def _languages(batch: pa.RecordBatch) -> pa.Array:
    return batch.column("lang").cast(pa.string()).fill_null(NO_LANGUAGE)


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``lang, word, key, n``: how often each word occurs, and its number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                languages = _languages(part)
                words = find_piece_words(data, offsets, languages, seed)
                which, example = distinct_ranges(words.data, words.starts, words.ends)
                codes = languages.dictionary_encode()
                n = max(len(codes.dictionary), 1)
                which, pairs = pd.factorize(which * n + codes.indices.to_numpy()[words.row])
                starts, sizes = words.starts[example[pairs // n]], (words.ends - words.starts)[example[pairs // n]]
                first = np.empty(len(pairs), np.int64)
                first[which[::-1]] = np.arange(len(which))[::-1]
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pairs), [
                    None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(words.data[ranges(starts, sizes)])])
                yield pa.RecordBatch.from_arrays(
                    [codes.dictionary.take(pa.array(pairs % n)), text.cast(pa.binary()).cast(pa.string()),
                     pa.array(words.keys[first].view(np.int64)), pa.array(np.bincount(which, minlength=len(pairs)))], ["lang", "word", "key", "n"])

    found = docs.mapInArrow(count, "lang string, word string, key bigint, n bigint")
    return found.groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def _factorize(node: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers of the pairs of a node and the next word's code."""
    which, names = pd.factorize((node.astype(np.int64) << 32) | code)
    return which, len(names)


@dataclass
class Heavy:
    """Prefixes of one length that have too many suffixes: their words' numbers, in the order of their hashes."""

    words: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def of(words: np.ndarray) -> Heavy:
        hashes = prefix_hashes(words)
        order = np.argsort(hashes)
        return Heavy(words[order], hashes[order])

    def hold(self, prefixes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(prefixes), bool)
        at = np.minimum(np.searchsorted(self.hashes, prefix_hashes(prefixes)), len(self.hashes) - 1)
        return (self.words[at] == prefixes).all(axis=1)


def prefix_hashes(words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words), np.uint64)
    for k in range(words.shape[1]):
        out = mix(out * np.uint64(3) + words[:, k])
    return out


@dataclass
class Filters:
    """Which words and which pairs of neighbours can be frequent, and the pairs that may have too many suffixes, by slot."""

    words: np.ndarray
    pairs: np.ndarray | None = None
    large: np.ndarray | None = None
    slots: int = 0

    def neighbours(self, words: PieceWords) -> tuple[np.ndarray, np.ndarray]:
        """Places of words that can be frequent and have such a successor in their piece, and the slot of each such pair."""
        live = self.words[(words.keys & np.uint64(WORD_SLOTS - 1)).astype(np.int64)]
        at = np.flatnonzero(live[:-1] & live[1:] & (words.piece[:-1] == words.piece[1:]))
        return at, (prefix_hashes(words.keys[at[:, None] + np.arange(2)]) & np.uint64(self.slots - 1)).astype(np.int64)


@dataclass
class Suffixes:
    """Suffixes of a step: place of the first word among ``keys``, number of words, and length of the prefix that names the group."""

    keys: np.ndarray
    first: np.ndarray
    length: np.ndarray
    prefix: np.ndarray
    large: np.ndarray

    def words(self, rows: np.ndarray, n: int) -> np.ndarray:
        return self.keys[self.first[rows][:, None] + np.arange(n)]


def find_suffixes(words: PieceWords, filters: Filters, heavy: list[Heavy]) -> Suffixes:
    """Suffixes of two words or more; they end at their piece's end or within a pair that can't be frequent."""
    at, slot = filters.neighbours(words)
    kept = np.unpackbits(filters.pairs[slot >> 3][:, None], axis=1)[np.arange(len(slot)), slot & 7] == 1
    at, slot = at[kept], slot[kept]
    goes_on = np.zeros(len(words.keys) + LONGEST, bool)
    goes_on[at] = True
    length, going = np.full(len(at), 2), np.ones(len(at), bool)
    for k in range(1, LONGEST - 1):
        going &= goes_on[at + k]
        length += going
    found = Suffixes(words.keys, at, length, np.full(len(at), 2), np.isin(slot, filters.large))
    for n, level in enumerate(heavy, 2):
        rows = np.flatnonzero((found.prefix == n) & (found.length >= n))
        found.prefix[rows[level.hold(found.words(rows, n))]] += 1
    return found


def _find_pairs(docs: DataFrame, seed: int, frequent: np.ndarray, total: int, least: int, most: int) -> Filters:
    """Count neighbouring words by slot. Slots are so many that pairs that only share a slot rarely seem frequent."""
    filters = Filters(frequent, slots=min(max(1 << (4 * total // least).bit_length(), PAIR_SLOTS[0]), PAIR_SLOTS[1]))
    block = min(filters.slots, BLOCK_SLOTS)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _step_words(batches, seed):
            slots, counts = np.unique(shared.value.neighbours(words)[1], return_counts=True)
            names, at = np.unique(slots // block, return_index=True)
            ends = np.append(at[1:], len(slots))
            parts = [[values[a:b].tobytes() for a, b in zip(at, ends)] for values in ((slots % block).astype(np.uint32), counts.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array(names), *(pa.array(p, pa.binary()) for p in parts)], ["block", "slots", "counts"])

    def add(table: pa.Table) -> pa.Table:
        sums = np.zeros(block, np.int64)
        for slots, counts in zip(table["slots"], table["counts"]):
            sums[np.frombuffer(slots.as_py(), np.uint32)] += np.frombuffer(counts.as_py(), np.uint32)
        return pa.table({"block": table["block"][:1], "pairs": pa.array([np.packbits(sums >= least).tobytes()], pa.binary()),
                         "large": pa.array([np.flatnonzero(sums > most)], pa.list_(pa.int64()))})

    counts = docs.mapInArrow(count, "block bigint, slots binary, counts binary")
    found = counts.groupBy("block").applyInArrow(add, "block bigint, pairs binary, large array<bigint>").toArrow().to_pylist()
    pairs = np.zeros(filters.slots // 8, np.uint8)
    for row in found:
        pairs[row["block"] * block // 8:(row["block"] + 1) * block // 8] = np.frombuffer(row["pairs"], np.uint8)
    large = [row["block"] * block + slot for row in found for slot in row["large"]]
    return Filters(frequent, pairs, np.array(large, np.int64), filters.slots)


def _step_words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[PieceWords]:
    for batch in batches:
        for part, data, offsets in steps(batch, "text"):
            yield find_piece_words(data, offsets, _languages(part), seed)


def _lists(words: np.ndarray) -> pa.Array:
    """Rows of word numbers as lists."""
    return pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * words.shape[1], pa.array(words.view(np.int64).ravel()))


def _heavy_prefixes(docs: DataFrame, seed: int, shared: Broadcast, heavy: list[Heavy], most: int) -> pa.Table:
    """``keys, n`` of prefixes with more than ``most`` suffixes, one word longer than the longest in ``heavy``."""
    size = len(heavy) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _step_words(batches, seed):
            found = find_suffixes(words, shared.value, heavy)
            rows = np.flatnonzero((found.prefix == size) & (found.length >= size) & found.large)
            codes = pd.factorize(found.keys)[0]
            node = codes[found.first[rows]]
            for k in range(1, size):
                node, _ = _factorize(node, codes[found.first[rows] + k])
            _, example, n = np.unique(node, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([_lists(found.words(rows[example], size)), pa.array(n)], ["keys", "n"])

    counts = docs.mapInArrow(count, "keys array<bigint>, n bigint").groupBy("keys").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") > most).toArrow()


def _grow_subtrees(table: pa.Table, least: int) -> pa.Table:
    """``keys, n`` of the frequent nodes of one group's subtrees."""
    keys = np.concatenate([np.frombuffer(b.as_py(), np.uint64) for b in table["keys"]])
    shape = np.concatenate([np.frombuffer(b.as_py(), np.uint8) for b in table["shape"]]).astype(np.int64)
    length, prefix = shape % 8, shape // 8
    first = np.cumsum(length) - length
    codes = pd.factorize(keys)[0]
    node = codes[first]
    phrases, counts = [], []
    for size in range(2, LONGEST + 1):
        rows = np.flatnonzero(length >= size)
        first, length, prefix = first[rows], length[rows], prefix[rows]
        node, n = _factorize(node[rows], codes[first + size - 1])
        leaves = np.bincount(node, minlength=n)
        own = prefix <= size  # the counts of shorter prefixes are known, and spread over groups
        kept = ~own | (leaves[node] >= least)
        shown = np.flatnonzero(own & kept)
        names, example = np.unique(node[shown], return_index=True)
        phrases.append(_lists(keys[first[shown[example]][:, None] + np.arange(size)]))
        counts.append(leaves[names])
        first, length, prefix, node = first[kept], length[kept], prefix[kept], node[kept]
    return pa.table({"keys": pa.concat_arrays(phrases), "n": pa.array(np.concatenate(counts).astype(np.int64))})


def count_phrases(docs: DataFrame, words: DataFrame, seed: int, least: int) -> DataFrame:
    """``keys, n`` of all phrases of up to five words that occur ``least`` times; ``keys`` are the words' numbers."""
    spark = docs.sparkSession
    common = words.where(F.col("n") >= least)
    slots = common.select(F.col("key").bitwiseAND(WORD_SLOTS - 1).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    frequent = np.zeros(WORD_SLOTS, bool)
    frequent[slots] = True
    total = common.agg(F.sum("n")).first()[0] or 0
    most = max(PREFIX_SUFFIXES, least)  # so that all prefixes that are made longer are frequent
    filters = _find_pairs(docs, seed, frequent, total, least, most)
    shared = spark.sparkContext.broadcast(filters)
    heavy, known = [], []
    while len(heavy) < LONGEST - 1 and len(heavy[-1].hashes if heavy else filters.large):
        found = _heavy_prefixes(docs, seed, shared, heavy, most)
        known.append(found)
        heavy.append(Heavy.of(np.array(found["keys"].to_pylist(), np.int64).view(np.uint64).reshape(-1, len(heavy) + 2)))
    groups = total // GROUP_SUFFIXES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _step_words(batches, seed):
            found = find_suffixes(words, shared.value, heavy)
            group = np.full(len(found.first), -1)
            for n in range(2, LONGEST + 1):
                rows = np.flatnonzero((found.prefix == n) & (found.length >= n))
                group[rows] = prefix_hashes(found.words(rows, n)) % np.uint64(groups)
            rows = np.flatnonzero(group >= 0)
            rows = rows[np.argsort(group[rows], kind="stable")]
            names, at = np.unique(group[rows], return_index=True)
            at = np.append(at, len(rows))
            length = found.length[rows]
            until = np.append(0, np.cumsum(length))
            keys = found.keys[ranges(found.first[rows], length)].tobytes()
            shape = (length + 8 * found.prefix[rows]).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array([keys[8 * until[a]:8 * until[b]] for a, b in zip(at[:-1], at[1:])], pa.binary()),
                 pa.array([shape[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())], ["group", "keys", "shape"])

    suffixes = docs.mapInArrow(deal, "group bigint, keys binary, shape binary")
    phrases = suffixes.groupBy("group").applyInArrow(lambda table: _grow_subtrees(table, least), "keys array<bigint>, n bigint")
    for found in known:
        if len(found):
            phrases = phrases.unionByName(spark.createDataFrame(found))
    return phrases


def attraction(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 a n / (left right)), exact for counts of up to 15 digits."""
    a, n, left, right = (c.cast("decimal(15,0)") for c in (a, n, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (a * n), left * right)


def _first_of_each(df: DataFrame, group: str, order: list[Column], top: int, rank: str) -> DataFrame:
    """The first ``top`` rows of each group, first within shares of it, so that no task orders a whole group."""
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    within = df.withColumn(rank, F.row_number().over(Window.partitionBy(group, share).orderBy(*order))).where(F.col(rank) <= top)
    return within.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(rank) <= top)


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, covered: int = 100) -> DataFrame:
    """The phrases of each language whose words attract each other most: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``. A phrase of two to five words occurs ``a`` times, at least ``least``. Cut in two,
    its parts occur ``l`` and ``r`` times among the language's ``n`` words; ``score`` is floor(1000 a n / (l r)) of the
    lowest-scoring cut. A phrase goes when a longer frequent one around it has ``covered`` percent of its occurrences.
    """
    docs = docs.select("text", "lang")
    seed = 1
    while True:
        words = materialize(count_words(docs, seed), "words")
        common = words.where(F.col("n") >= least)
        if words.join(common.select("key").distinct(), "key", "left_semi").count() == common.count():
            break
        seed += 1  # two words have the same number
    counted = materialize(count_phrases(docs, words, seed, least), "counted-phrases")
    places = counted.select("keys", "n", F.posexplode("keys").alias("place", "key")).join(common.select("lang", "key", "word"), "key")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda p: p["word"])
    phrases = materialize(places.groupBy("keys", "n").agg(F.first("lang").alias("lang"), in_order.alias("words")).select(
        "lang", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a")), "phrases")

    size = F.size("words")
    known = common.select("lang", F.col("word").alias("phrase"), F.col("n").alias("a")).unionByName(phrases.drop("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = cuts.join(F.broadcast(total), "lang").withColumn("score", attraction(*map(F.col, ("a", "n", "l", "r"))))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    left = best.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    rows = left.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return _first_of_each(rows, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
