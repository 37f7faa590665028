"""Words of whole texts, as Spark column expressions and as NumPy arrays.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII; A-Z are lower-cased first. A null text has no words. The column
expressions run in the JVM. The array functions work on the UTF-8 bytes of an
Arrow batch: every byte of a character beyond ASCII is a word byte, so word
borders need no decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters between words, after A-Z are lower-cased.
GAP_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text that one step of an array function handles at once; a longer text is a step of its own.
STEP_BYTES = 4_000_000
#: Longer byte ranges are hashed by blocks of this size.
HASH_BLOCK = 64
#: Byte ranges of up to 8 times this size are compared as numbers.
HEAD_NUMBERS = 3

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32,
                  np.where((_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128),
                           _BYTES, 0)).astype(np.uint8)
_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_ALL_VALUES = _VALUES.copy()
_VALUES[0] = 0
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def word_array(text: Column) -> Column:
    """The words of a text in order, as an array column; empty for a null or wordless text."""
    spaced = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), GAP_PATTERN, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but the ``used`` ones under numbered names, and the way back to the columns of ``docs``.

    In between, an operator can add columns that are named like those of the input.
    """
    names = {c: c if c in used else f"set_aside_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    return renamed, lambda found: found.select(*[F.col(name).alias(c) for c, name in names.items()])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each range of bits is usable as a hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64, for byte positions up to ``n``."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, STEP_BYTES // 4)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: bool = True) -> np.ndarray:
    """64-bit hashes of the byte ranges from each start to its end.

    Bytes between the ranges have the value 0, unless ``whole`` is false: then the ranges may end early.
    Powers of one base alone would give some long strings of two letters the same hash. So ranges above
    ``HASH_BLOCK`` bytes sum up the hashes of their blocks, each spread anew by its place.
    """
    blocks = np.maximum(-(-(ends - starts) // HASH_BLOCK), 1)
    if not len(starts) or blocks.max() == 1:
        return _block_hashes(values, starts, ends, whole)
    first = np.cumsum(blocks) - blocks
    place = ranges(np.zeros(len(starts), np.int64), blocks)
    opens = np.repeat(starts, blocks) + place * HASH_BLOCK
    hashes = _block_hashes(values, opens, np.minimum(opens + HASH_BLOCK, np.repeat(ends, blocks)), whole)
    placed = mix(hashes + place.astype(np.uint64) * np.uint64(_BASE))
    return np.where(blocks == 1, hashes[first], np.add.reduceat(placed, first))


def _block_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: bool) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    # positions count from the first range of each step, so one small table of powers serves every length
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + STEP_BYTES // 4)))
        base = starts[at]
        up, down = _powers(int(ends[end - 1] - base))
        scaled = values[base:ends[end - 1]] * up[:ends[end - 1] - base]
        if whole:
            sums = np.add.reduceat(scaled, starts[at:end] - base)
        else:
            until = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scaled)])
            sums = until[ends[at:end] - base] - until[starts[at:end] - base]
        hashes[at:end] = sums * down[starts[at:end] - base]
        at = end
    return mix(hashes)


def range_heads(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first bytes of each range as ``HEAD_NUMBERS`` numbers, followed by zeros, and its size as one more."""
    padded = np.concatenate([data, np.zeros(8 * HEAD_NUMBERS, np.uint8)])
    at_any_byte = np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))
    sizes = ends - starts
    heads = np.empty((HEAD_NUMBERS + 1, len(starts)), np.uint64)
    for k in range(HEAD_NUMBERS):
        inside = np.clip(sizes - 8 * k, 0, 8)
        kept = np.where(inside == 8, np.uint64(2**64 - 1), (np.uint64(1) << (inside.astype(np.uint64) % np.uint64(8) * np.uint64(8))) - np.uint64(1))
        heads[k] = at_any_byte[np.minimum(starts + 8 * k, len(data))] & kept
    heads[-1] = sizes
    return heads


def head_hashes(heads: np.ndarray) -> np.ndarray:
    """One hash of each column of ``range_heads``."""
    out = np.zeros(heads.shape[1], np.uint64)
    for numbers in heads:
        out = (out ^ numbers) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out)


def distinct_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each byte range's group of equal ranges, and one range of each group.

    Ranges are equal only when all bytes are: those that fit ``range_heads`` are compared as numbers, others as strings.
    """
    heads = range_heads(data, starts, ends)
    which, found = pd.factorize(head_hashes(heads))
    example = np.empty(len(found), np.int64)
    example[which[::-1]] = np.arange(len(which))[::-1]
    apart = heads[-1] > 8 * HEAD_NUMBERS
    apart |= (heads != heads[:, example[which]]).any(axis=0)
    rows = np.flatnonzero(apart)
    if not len(rows):
        return which, example
    groups: dict[bytes, int] = {}
    more: list[int] = []
    raw = data.tobytes()
    for row, a, b in zip(rows.tolist(), starts[rows].tolist(), ends[rows].tolist()):
        number = groups.setdefault(raw[a:b], len(groups))
        if number == len(more):
            more.append(row)
        which[row] = len(example) + number
    used = np.zeros(len(example) + len(more), bool)
    used[which] = True
    return (np.cumsum(used) - 1)[which], np.concatenate([example, more]).astype(np.int64)[used]


def byte_prefix_hashes(data: np.ndarray, kind: int = 0) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes any byte ranges, given by starts and sizes; each ``kind`` hashes differently."""
    up, down = _powers(len(data) + 1)
    until = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_ALL_VALUES if not kind else mix(_ALL_VALUES + np.uint64(kind)))[data] * up[:len(data)], out=until[1:])
    return lambda starts, sizes: (until[starts + sizes] - until[starts]) * down[starts]


def word_values(data: np.ndarray) -> np.ndarray:
    """The value of each byte in the hashes of words: the same for A-Z and a-z, and 0 between words."""
    return _VALUES[_LOWER[data]]


@dataclass
class Words:
    """Words of consecutive texts: byte range and 64-bit hash of each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # per text, with the total at the end


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each text starts (and the last ends); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_steps(data: np.ndarray, offsets: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut texts into runs of about ``size`` bytes: first text, last text's successor, bytes and offsets."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def steps(batch: pa.RecordBatch, column: str, size: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; each with its bytes and offsets."""
    for row, end, data, offsets in text_steps(*text_bytes(batch.column(column)), size):
        yield batch.slice(row, end - row), data, offsets


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Locate and hash the words of texts given as bytes; words never cross texts."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    low = _LOWER[data]
    inside = low > 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(starts, ends, range_hashes(_VALUES[low], starts, ends), np.searchsorted(starts, offsets))


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``find_words`` gives them in a text."""
    data, offsets = text_bytes(pa.array(words, pa.string()))
    found = find_words(data, offsets)
    if len(found.starts) != len(words):
        raise ValueError("each entry must be exactly one word")
    return found.hashes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return np.arange(total, dtype=np.int64) + shift


def word_shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs start.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(words.first)
    whole = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size)
    n = whole + short
    first = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
    out = np.zeros(first[-1], np.uint64)
    factor, factors = 1, []
    for _ in range(size):
        factor = factor * 0xD6E8FEB86659FD93 % 2**64
        factors.append(np.uint64(factor))
    at = ranges(words.first[:-1], whole)
    full = ranges(first[:-1], whole)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value += words.hashes[at + k] * factors[k]
    out[full] = value
    for text in np.flatnonzero(short):
        run = words.hashes[words.first[text]:words.first[text + 1]]
        out[first[text]] = (run * np.array(factors[:len(run)])).sum(dtype=np.uint64) + np.uint64(len(run))
    return mix(out), first
