"""Benchmark decontamination with an FM-index of each training shard.

Each task cuts its documents into shards of a few megabytes and indexes every
shard: words become numbers, their suffixes are sorted, and the Burrows-Wheeler
transform goes into a wavelet tree. All test phrases are then searched
backwards at once through the tree's ranks. Occurrences are located from
sampled suffix positions and merged into spans to remove. No document is
shuffled, and words that occur in no phrase only separate others.

A test phrase is any run of ten words of a benchmark item; an item with fewer
words, but not none, is one phrase.

Defined cases: null and empty texts have no words and no hits; repeated items
are reported under each of their ids; repeated documents are searched alone;
an empty benchmark hits nothing. Input columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import find_words, ranges, set_aside, steps, text_bytes

PHRASE_WORDS = 10
#: Every such word position of a shard keeps its place in the text.
SAMPLE = 8
#: Benchmark items are searched in blocks of this many, so what tasks hold doesn't grow with the benchmark.
ITEMS_PER_BLOCK = 20_000

RESULTS = "n_words bigint, n_hit bigint, hit_items array<string>, hit_spans array<struct<start:bigint,end:bigint>>"


class WaveletTree:
    """Ranks of symbols in a sequence of small integers, for many queries at once."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, until: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``until``."""
        start = np.zeros_like(until)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            until = np.where(one, zeros + before[until], until - before[until])
            start = np.where(one, zeros + before[start], start - before[start])
        return until - start


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array of numbers, where each 0 is a separator of its own, in order of position.

    Ranks by the first word are refined by doubling the compared length. Only
    suffixes that still share their rank are sorted again.
    """
    n = len(text)
    gaps = np.flatnonzero(text == 0)
    order = np.argsort(text, kind="stable")
    sorted_text = text[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.searchsorted(sorted_text, sorted_text)
    rank[gaps] = np.arange(len(gaps))
    open_rows = np.flatnonzero(text > 0)
    length = 1
    while len(open_rows):
        ahead = open_rows + length
        key = rank[open_rows] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        rows, key = open_rows[by], key[by]
        group = rank[rows]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_key = np.r_[True, key[1:] != key[:-1]]
        at = np.arange(len(rows))
        group_start = np.maximum.accumulate(np.where(new_group, at, 0))
        key_start = np.maximum.accumulate(np.where(new_key, at, 0))
        rank[rows] = group + key_start - group_start
        alone = new_key & np.r_[new_key[1:], True]
        open_rows = rows[~alone]
        length *= 2
    order[rank] = np.arange(n)
    return order


class ShardIndex:
    """FM-index of a shard's words, given as numbers; 0 separates runs and ends the shard."""

    def __init__(self, text: np.ndarray, largest: int):
        suffixes = sort_suffixes(text)
        self.last = text[suffixes - 1]  # the word before each suffix
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        self.tree = WaveletTree(self.last, largest)
        sampled = (suffixes % SAMPLE == 0) | (self.last == 0)
        self.sampled = sampled
        self.sample_of = np.cumsum(sampled) - 1
        self.places = suffixes[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of phrases of one length (a row each): phrase and start in the text."""
        which = np.arange(len(phrases))
        low, high = self.first_row[phrases[:, -1]], self.first_row[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            found = low < high
            which, low, high = which[found], low[found], high[found]
            word = phrases[which, column]
            low, high = self.first_row[word] + self.tree.rank(word, low), self.first_row[word] + self.tree.rank(word, high)
        count = np.maximum(high - low, 0)
        return np.repeat(which, count), self.locate(ranges(low, count))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back word by word until a sampled one."""
        out = np.zeros(len(rows), np.int64)
        at, walked, step = np.arange(len(rows)), rows, 0
        while len(at):
            known = self.sampled[walked]
            out[at[known]] = self.places[self.sample_of[walked[known]]] + step
            at, walked = at[~known], walked[~known]
            word = self.last[walked]
            walked = self.first_row[word] + self.tree.rank(word, walked)
            step += 1
        return out


@dataclass
class Phrases:
    """Test phrases of a block of items, as word numbers, and the items of each phrase."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place, from 1
    by_length: list[tuple[np.ndarray, np.ndarray]]  # phrases of one length, number of each phrase
    item_first: np.ndarray
    items: np.ndarray
    ids: list[str]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Phrases:
        words = find_words(*text_bytes(pa.array(texts, pa.string())))
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        found: dict[tuple, set[int]] = {}
        for item in range(len(texts)):
            own = (numbers[words.first[item]:words.first[item + 1]] + 1).tolist()
            for start in range(max(1, len(own) - PHRASE_WORDS + 1)) if own else ():
                found.setdefault(tuple(own[start:start + PHRASE_WORDS]), set()).add(item)
        by_length: dict[int, list[int]] = {}
        phrases = list(found)
        for number, phrase in enumerate(phrases):
            by_length.setdefault(len(phrase), []).append(number)
        owners = [sorted(found[p]) for p in phrases]
        return cls(vocabulary, [(np.array([phrases[i] for i in own]), np.array(own)) for own in by_length.values()],
                   np.cumsum([0, *map(len, owners)]), np.array([i for own in owners for i in own], np.int64),
                   ["" if i is None else str(i) for i in ids])


def search_shard(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, words hit, pairs of text and item, and spans (text, first byte, end) of a shard."""
    words = find_words(data, offsets)
    n_words, n_texts = np.diff(words.first), len(offsets) - 1
    none = np.zeros((0, 2), np.int64), np.zeros((0, 3), np.int64)
    if not phrases.by_length or not len(words.hashes):
        return n_words, np.zeros(n_texts, np.int64), *none
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[place] == words.hashes, place + 1, 0)
    # runs of words that phrases have, at least as long as the shortest phrase, each followed by a separator
    text_of = np.repeat(np.arange(n_texts), n_words)
    known = numbers > 0
    joined = known[1:] & known[:-1] & (text_of[1:] == text_of[:-1])
    starts = np.flatnonzero(known & np.r_[True, ~joined])
    lengths = np.flatnonzero(known & np.r_[~joined, True]) + 1 - starts
    keep = lengths >= min(p.shape[1] for p, _ in phrases.by_length)
    starts, lengths = starts[keep], lengths[keep]
    if not len(starts):
        return n_words, np.zeros(n_texts, np.int64), *none
    source = ranges(starts, lengths + 1)
    text = numbers[np.minimum(source, len(numbers) - 1)]
    text[np.cumsum(lengths + 1) - 1] = 0
    index = ShardIndex(text, len(phrases.vocabulary))
    change = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = []
    for rows, number in phrases.by_length:
        which, at = index.search(rows)
        first = source[at]
        np.add.at(change, first, 1)
        np.add.at(change, first + rows.shape[1], -1)
        pairs.append(np.unique(text_of[first] * len(phrases.item_first) + number[which]))
    hit = np.cumsum(change[:-1]) > 0
    pair = np.concatenate(pairs)
    owner, phrase = np.divmod(pair, len(phrases.item_first))
    count = phrases.item_first[phrase + 1] - phrases.item_first[phrase]
    items = np.unique(np.stack([np.repeat(owner, count), phrases.items[ranges(phrases.item_first[phrase], count)]], 1), axis=0)
    same = hit[1:] & hit[:-1] & (text_of[1:] == text_of[:-1])
    opens, closes = np.flatnonzero(hit & np.r_[True, ~same]), np.flatnonzero(hit & np.r_[~same, True])
    spans = np.stack([text_of[opens], words.starts[opens], words.ends[closes]], 1)
    return n_words, np.bincount(text_of[hit], minlength=n_texts), items, spans


def _lists(rows: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Values as one list per text; ``rows`` tells the text of each value, ascending."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), values)


def _search_block(docs: DataFrame, phrases: Phrases) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch, "text", 16_000_000):
                n = part.num_rows
                n_words, n_hit, items, spans = search_shard(data, offsets, phrases)
                base = offsets[spans[:, 0]]
                found = pa.StructArray.from_arrays([pa.array(spans[:, 1] - base), pa.array(spans[:, 2] - base)], ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(n_words), pa.array(n_hit),
                     _lists(items[:, 0], n, pa.array([phrases.ids[i] for i in items[:, 1]], pa.string())),
                     _lists(spans[:, 0], n, found)],
                    [*part.schema.names, "n_words", "n_hit", "hit_items", "hit_spans"])

    return docs.mapInArrow(search, f"{_ddl(docs)}, {RESULTS}")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with what they share with the items ``(item_id, text)`` of a benchmark.

    Adds ``n_words``; ``n_hit``, the words within occurrences of test phrases;
    ``hit_items``, the ids of the items found; and ``hit_spans``, the merged
    spans in bytes of the UTF-8 text. A benchmark of several blocks is searched
    block by block, and the spans of all blocks are merged.
    """
    docs = docs.drop("n_words", "n_hit", "hit_items", "hit_spans")
    blocks, ids, texts = [], [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == ITEMS_PER_BLOCK:
            blocks.append(Phrases.of(ids, texts))
            ids, texts = [], []
    blocks.append(Phrases.of(ids, texts))
    found = _search_block(docs, blocks[0])
    for phrases in blocks[1:]:
        earlier = {c: f"earlier_{c}" for c in ("n_words", "n_hit", "hit_items", "hit_spans")}
        found = _merge_blocks(_search_block(found.withColumnsRenamed(earlier), phrases), docs.columns)
    return found


def _merge_blocks(both: DataFrame, names: list[str]) -> DataFrame:
    """Union of the items and spans that two searches found in the same rows."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                words = find_words(data, offsets)
                items, spans, n_hit = [], [], []
                for i, row in enumerate(part.select(["hit_items", "earlier_hit_items", "hit_spans", "earlier_hit_spans"]).to_pylist()):
                    first = words.first[i], words.first[i + 1]
                    starts = words.starts[slice(*first)] - offsets[i]
                    ends = words.ends[slice(*first)] - offsets[i]
                    hit = np.zeros(len(starts), bool)
                    for s in row["hit_spans"] + row["earlier_hit_spans"]:
                        hit[np.searchsorted(starts, s["start"]):np.searchsorted(ends, s["end"]) + 1] = True
                    edge = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
                    spans.append([{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(edge[::2], edge[1::2])])
                    items.append(sorted({*row["hit_items"], *row["earlier_hit_items"]}))
                    n_hit.append(int(hit.sum()))
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), part.column("n_words"), pa.array(n_hit, pa.int64()),
                     pa.array(items, pa.list_(pa.string())), pa.array(spans, span)],
                    [*names, "n_words", "n_hit", "hit_items", "hit_spans"])

    return both.mapInArrow(merge, f"{_ddl(both.select(*names))}, {RESULTS}")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the passages they share with the benchmark.

    A removed span leaves a line break. Documents of which no word is left go;
    documents without a hit stay as they are.
    """
    own, restore = set_aside(docs, "text")
    found = find_benchmark_passages(own, benchmark)
    data = F.col("text").cast("binary")
    # what stays lies between the end of one span and the start of the next
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("hit_spans.end"))
    starts = F.concat(F.col("hit_spans.start"), F.array(F.octet_length("text").cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    clean = F.when(F.col("n_hit") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    found = found.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words"))).withColumn("text", clean)
    return restore(found)
