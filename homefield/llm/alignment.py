"""Alignment of two tokenizers' tokens over the same texts.

The first tokenizer is a byte-level BPE, the second a sentencepiece BPE with
byte fallback, which puts a space before each text. So both read a space and
the text. Both never merge tokens over a space that follows a word, and texts
are therefore cut there into segments. Each distinct segment of a step is
tokenized once.

A token's end comes from the spans that the libraries report: character offsets
on the one side, byte spans on the other. Spans are too coarse where several
tokens share one character; there the tokens' own bytes give the ends. Byte
offsets at which tokens of both sides end cut the text into groups. A link
joins two tokens whose bytes overlap, and each stretch between neighbouring
ends of either side is exactly one link.

Defined cases: a null or empty text has no tokens, and neither has a text that
the tokens' bytes don't give back, such as one with the character that
sentencepiece writes for a space. Repeated rows count as often as they occur.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import distinct_ranges, ranges, steps
from homefield.session import materialize

#: Distinct segments are tokenized together, in texts of about this many bytes.
CHUNK_BYTES = 50_000
#: Link counts of up to this many id pairs are sent to every worker; more are joined by a shuffle.
SHARED_PAIRS = 4_000_000
#: How sentencepiece writes a space.
SPACE_MARK = "▁"
MEASURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


def byte_level_decoding() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, and the characters from 256 on for the other bytes in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Tokens:
    """Tokens of consecutive segments: id and end of each in the segments' bytes."""

    ids: np.ndarray
    ends: np.ndarray


class TokenBytes:
    """The bytes of every id of a vocabulary, in one array."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


def refine_ends(ends: np.ndarray, exact: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Token ends, with those that are not ``exact`` counted on from the last exact one by the tokens' sizes."""
    until = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
    base = np.where(last < 0, 0, ends[last] - until[last])
    return base + until


class PairEncoder:
    """Tokenizes segments with both tokenizers."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.byte_level = Tokenizer.from_str(tokenizer_json)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        of = byte_level_decoding()
        vocabulary = self.byte_level.get_vocab(with_added_tokens=False)
        entries = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            entries[number] = bytes(of[c] for c in entry) if all(c in of for c in entry) else b""
        self.a_bytes = TokenBytes(entries)
        own = range(self.pieces.get_piece_size())
        names = [self.pieces.id_to_piece(i) for i in own]
        self.b_bytes = TokenBytes([bytes([int(n[1:-1], 16)]) if self.pieces.is_byte(i) else n.replace(SPACE_MARK, " ").encode()
                                   for i, n in zip(own, names)])
        self.first_b = 2 * len(self.a_bytes.sizes)
        self.written = pa.array([f"{i}{end}" for n, ends in ((len(self.a_bytes.sizes), ",|"), (len(names), ",;"))
                                 for i in range(n) for end in ends], pa.large_string())

    def _encode(self, text: bytes) -> tuple[Tokens, Tokens] | None:
        """Both sides' tokens of a text that starts with a space, or none if their bytes don't give it back."""
        data = np.frombuffer(text, np.uint8)
        found = self.byte_level.encode(text.decode(), add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        alone = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        a_ends = refine_ends(chars[spans[:, 1]], alone, self.a_bytes.sizes[a])
        b_pieces = self.pieces.encode(text[1:].decode(), return_type="proto").pieces
        b = np.array([p.id for p in b_pieces], np.int64)
        begins, ends = np.array([p.begin for p in b_pieces], np.int64), np.array([p.end for p in b_pieces], np.int64)
        b_ends = refine_ends(ends + 1, ends > begins, self.b_bytes.sizes[b])
        if all(np.array_equal(side.joined(ids), data) and np.array_equal(ends, np.cumsum(side.sizes[ids]))
               for side, ids, ends in ((self.a_bytes, a, a_ends), (self.b_bytes, b, b_ends))):
            return Tokens(a, a_ends), Tokens(b, b_ends)
        return None

    def encode(self, data: np.ndarray, ends: np.ndarray, joinable: np.ndarray) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both sides' tokens of consecutive segments, and which segments have tokens.

        Joinable segments are encoded in longer texts, as the tokenizers never merge over their borders.
        """
        raw = data.tobytes()
        kept = np.ones(len(ends), bool)
        parts: list[tuple[Tokens, Tokens]] = []

        def add(first: int, last: int) -> None:
            start = int(ends[first - 1]) if first else 0
            found = self._encode(raw[start:int(ends[last - 1])])
            if found:
                parts.append(tuple(Tokens(side.ids, side.ends + start) for side in found))
            elif last - first == 1:
                kept[first] = False
            else:
                for segment in range(first, last):
                    add(segment, segment + 1)

        at = 0
        while at < len(ends):
            last = at + 1
            if joinable[at]:
                last = max(last, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES)))
                alone = np.flatnonzero(~joinable[at:last])
                last = at + int(alone[0]) if len(alone) else last
            add(at, last)
            at = last
        none = Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64))
        sides = list(zip(*parts)) if parts else [[none], [none]]
        a, b = (Tokens(np.concatenate([p.ids for p in side]), np.concatenate([p.ends for p in side])) for side in sides)
        return a, b, kept

    def write_groups(self, a: Tokens, b: Tokens, cuts: np.ndarray, segments: np.ndarray) -> pa.Array:
        """Each segment's groups as text, ``a1,a2|b1;`` for each group."""
        a_until, b_until = (np.searchsorted(side.ends, cuts, "right") for side in (a, b))
        a_group, b_group = (np.searchsorted(cuts, side.ends) for side in (a, b))
        code = np.empty(len(a.ids) + len(b.ids), np.int64)
        code[np.arange(len(a.ids)) + np.append(0, b_until)[a_group]] = 2 * a.ids + np.isin(a.ends, cuts, assume_unique=True)
        code[np.arange(len(b.ids)) + a_until[b_group]] = self.first_b + 2 * b.ids + np.isin(b.ends, cuts, assume_unique=True)
        n = np.searchsorted(a.ends, segments, "right") + np.searchsorted(b.ends, segments, "right")
        parts = self.written.take(pa.array(code))
        offsets = np.frombuffer(parts.buffers()[1], np.int64) if len(parts) else np.zeros(1, np.int64)
        return pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(offsets[np.append(0, n)]), parts.buffers()[2])


_ENCODERS: dict[int, PairEncoder] = {}


def _encoder(tokenizer_json: str, piece_model: bytes) -> PairEncoder:
    key = hash((tokenizer_json, piece_model))
    if key not in _ENCODERS:
        _ENCODERS[key] = PairEncoder(tokenizer_json, piece_model)
    return _ENCODERS[key]


def padded_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that is not empty."""
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], 32), offsets + np.append(0, np.cumsum(filled))


def cut_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where segments start, and whether each character before a border is surely no white space.

    A segment starts at a text's start and at each space after an ASCII character or a two-byte letter, unless
    the text ends with that space.
    """
    solid = (data > 32) & (data < 127)
    solid[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut = np.zeros(len(data), bool)
    cut[1:] = solid[:-1] & (data[1:] == 32)
    filled = np.diff(offsets) > 0
    cut[offsets[1:][filled] - 1] = False
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    return starts, solid[np.append(starts[1:], len(data)) - 1] if len(starts) else np.zeros(0, bool)


def _align(encoder: PairEncoder, data: np.ndarray, offsets: np.ndarray, with_groups: bool) -> tuple[dict[str, pa.Array], pa.Array, pa.Array]:
    """Measures and links of each text, and the pairs and numbers of all links of the texts."""
    n = len(offsets) - 1
    data, offsets = padded_texts(data, offsets)
    starts, solid = cut_segments(data, offsets)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    which, example = distinct_ranges(data, starts, ends)
    sizes = (ends - starts)[example]
    segments = np.cumsum(sizes)
    a, b, kept = encoder.encode(data[ranges(starts[example], sizes)], segments, solid[example])

    text = np.searchsorted(offsets, starts, "right") - 1
    good = np.bincount(text, ~kept[which], n) == 0
    cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
    links = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")
    links = links[np.diff(links, prepend=-1) > 0]
    pairs = (a.ids[np.searchsorted(a.ends, links)] << 32) | b.ids[np.searchsorted(b.ends, links)]
    pair, names = pd.factorize(pairs)

    used = good[text]
    measures = {}
    for name, places in (("n_a", a.ends), ("n_b", b.ends), ("n_groups", cuts), ("n_links", links)):
        per_segment = np.diff(np.searchsorted(places, segments, "right"), prepend=0)
        measures[name] = pa.array(np.bincount(text[used], per_segment[which[used]], n).astype(np.int64))
    written = encoder.write_groups(a, b, cuts, segments).take(pa.array(which[used]))
    at = np.frombuffer(written.buffers()[1], np.int64)[:len(written) + 1] if len(written) else np.zeros(1, np.int64)
    at = at[np.searchsorted(text[used], np.arange(n + 1))].tolist()
    raw = memoryview(written.buffers()[2] or b"") if len(written) else memoryview(b"")
    measures["groups_sha256"] = pa.array([hashlib.sha256(raw[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(at[:-1], at[1:])])
    if with_groups:
        measures["groups"] = pa.array([bytes(raw[x:y - 1]).decode() if y > x else "" for x, y in zip(at[:-1], at[1:])])

    until = np.searchsorted(links, segments, "right")
    first = np.append(0, until[:-1])
    counts = (until - first)[which[used]]
    of_text = np.repeat(text[used], counts) * len(names) + pair[ranges(first[which[used]], counts)]
    own, times = np.unique(of_text, return_counts=True)
    borders = pa.array(np.searchsorted(own, np.arange(n + 1) * len(names)).astype(np.int32))
    own = own % max(len(names), 1)
    measures["pairs"] = pa.ListArray.from_arrays(borders, pa.array(names[own]))
    measures["times"] = pa.ListArray.from_arrays(borders, pa.array(times.astype(np.int32)))
    total = np.bincount(own, times, len(names)).astype(np.int64)
    return measures, pa.array(names[total > 0]), pa.array(total[total > 0])


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, with_groups: bool = False) -> tuple[DataFrame, DataFrame]:
    """Aligned texts, and how many links hold each pair of ids.

    The first table has a row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256`` (and ``groups`` on
    demand: ``a1,a2|b1;a3|b2,b3``, ids in order), with its distinct ``pairs`` and their ``times``. The second has
    ``pair, links``. A pair is the first tokenizer's id times 2^32 plus the second's.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = ", groups_sha256 string" + (", groups string" if with_groups else "")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, piece_model)
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                measures, names, total = _align(encoder, data, offsets, with_groups)
                columns = {"doc_id": part.column("doc_id")} | measures
                # one more row carries the links of all these texts, summed up
                sums = {name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                        for name, values in (("all_pairs", names), ("all_times", total))}
                yield pa.RecordBatch.from_pydict(
                    {name: pa.concat_arrays([values, pa.nulls(1, values.type)]) for name, values in columns.items()}
                    | {name: pa.concat_arrays([pa.nulls(len(part), values.type), values]) for name, values in sums.items()})

    found = materialize(docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, {MEASURES}{texts}, pairs array<bigint>, times array<int>, all_pairs array<bigint>, all_times array<bigint>"), "aligned")
    sums = found.where("all_pairs is not null").select(F.inline(F.arrays_zip("all_pairs", "all_times")))
    counts = materialize(sums.groupBy(F.col("all_pairs").alias("pair")).agg(F.sum("all_times").alias("links")), "links")
    return found.where("all_pairs is null").drop("all_pairs", "all_times"), counts


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, but with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the corpus-wide counts of the document's links. ``n_best`` are the links whose count no
    other pair with the same id of the second tokenizer exceeds.
    """
    second = F.col("pair").bitwiseAND(2**32 - 1)
    most = counts.groupBy(second.alias("second")).agg(F.max("links").alias("most"))
    rated = counts.join(most, second == F.col("second")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    if counts.count() > SHARED_PAIRS:
        return _rate_by_join(aligned, rated)
    table = rated.toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["links"].to_numpy(), table["best"].to_numpy().astype(np.int64)))
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shared.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pairs, lists.flatten().to_numpy())
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            sums = []
            for values in (best, links):
                until = np.append(0, np.cumsum(values[at] * times))
                sums.append(pa.array(np.diff(until[np.searchsorted(row, np.arange(len(batch) + 1))])))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + sums, [f.name for f in kept] + ["n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(rate, f"{schema}, n_best bigint, count_sum bigint")


def _rate_by_join(aligned: DataFrame, rated: DataFrame) -> DataFrame:
    rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-rows")
    links = rows.select(F.col("row").alias("of"), F.inline(F.arrays_zip("pairs", "times"))).join(rated, F.col("pairs") == F.col("pair"))
    sums = links.groupBy("of").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                   F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return rows.join(sums, F.col("row") == F.col("of"), "left").drop("pairs", "times", "row", "of").withColumns(
        {name: F.coalesce(name, none) for name in ("n_best", "count_sum")})
