"""Token ids in ORC files.

``write_token_files`` tokenizes whole texts and writes one row per document in
ascending ``doc_id`` order. ORC stores the ids with integer run-length
encoding. Row indexes and Bloom filters on ``doc_id`` let a reader skip stripes
and row groups, and stripes are read in parallel.

Defined cases: a null or empty text holds only the end id; null ids come
first; repeated rows are stored as often as they occur; an empty table gives
an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homefield.llm.text import HEAD_NUMBERS, distinct_ranges, head_hashes, range_heads, ranges, steps
from homefield.session import materialize

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 * 2**20),
}
#: A worker remembers the ids of this many pieces at most, a power of two, ...
REMEMBERED = 2**20
#: ... each of this many ids at most.
SHORT = 6
#: Pieces that the tokenizer gets at once.
PIECES_PER_CALL = 10_000

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 65) & (_BYTES <= 90) | (_BYTES >= 97) & (_BYTES <= 122)
#: ASCII bytes that don't continue a run of letters.
_ENDS_LETTERS = (_BYTES < 128) & ~_LETTER
#: First bytes of characters that are no white space: neither ASCII controls nor lead bytes that white space shares.
_SOLID = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class PieceEncoder:
    """Encodes texts by pieces and remembers the ids of frequent pieces.

    The vocabulary is a BPE that never merges across the borders of its
    words. Two places always are such borders: before a space that other text
    follows, and between an ASCII letter and an ASCII character that is none.
    The ids of a text are therefore those of the pieces between these places.
    A text that holds a special token is one piece.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in added.values()]
        self.mark = next(((t.content, i) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip)), (None, None))
        self.heads = np.zeros((HEAD_NUMBERS + 1, REMEMBERED), np.uint64)
        self.lengths = np.zeros(REMEMBERED, np.int32)
        self.ids = np.zeros((REMEMBERED, SHORT), np.int32)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts start."""
        cut = np.zeros(len(data), bool)
        cut[1:] = _LETTER[data[:-1]] & _ENDS_LETTERS[data[1:]]
        cut[:-1] |= (data[:-1] == 32) & _SOLID[data[1:]]
        raw = data.tobytes()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                cut[offsets[text]:offsets[text + 1]] = False
                at = raw.find(token, int(offsets[text + 1]))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece. A special token between pieces keeps them apart, so one call encodes them all."""
        mark, number = self.mark
        if mark is None or any(mark in p for p in pieces):
            return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        ids = np.array(self.tokenizer.encode_batch_fast([mark.join(pieces)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.append(np.flatnonzero(ids == number), len(ids))
        starts = np.append(0, ends[:-1] + 1)
        return [ids[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces: where each piece's ids start, how many they are, and all ids.

        A piece is known when all its bytes are; pieces too long for ``range_heads`` are never remembered.
        """
        heads = range_heads(data, starts, ends)
        slots = (head_hashes(heads) & np.uint64(REMEMBERED - 1)).astype(np.int64)
        known = (self.heads[:, slots] == heads).all(axis=0) & (self.lengths[slots] > 0) & (heads[-1] <= 8 * HEAD_NUMBERS)
        lengths = np.where(known, self.lengths[slots], 0).astype(np.int64)
        ids = self.ids[slots]
        long: dict[int, np.ndarray] = {}
        new = np.flatnonzero(~known)
        for at in range(0, len(new), PIECES_PER_CALL):
            rows = new[at:at + PIECES_PER_CALL]
            found = self._encode_pieces([data[a:b].tobytes().decode() for a, b in zip(starts[rows], ends[rows])])
            until = np.cumsum([len(own) for own in found])
            for row, own in zip(rows.tolist(), found):
                if len(own) > SHORT:
                    long[row] = own
            counts = np.diff(until, prepend=0)
            short = counts <= SHORT
            lengths[rows[short]] = counts[short]
            places = np.arange(SHORT) < np.where(short, counts, 0)[:, None]
            block = np.zeros((len(rows), SHORT), np.int32)
            block[places] = np.concatenate(found)[np.repeat(short, counts)]
            ids[rows] = block
        fresh = new[lengths[new] > 0]
        fresh = fresh[np.unique(slots[fresh], return_index=True)[1]]
        self.heads[:, slots[fresh]], self.lengths[slots[fresh]], self.ids[slots[fresh]] = heads[:, fresh], lengths[fresh], ids[fresh]
        flat = [ids[np.arange(SHORT) < lengths[:, None]]]
        first = np.cumsum(lengths) - lengths
        end = len(flat[0])
        for row, own in long.items():
            first[row], lengths[row] = end, len(own)
            flat.append(own)
            end += len(own)
        return first, lengths, np.concatenate(flat)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start (and the last end), and the ids of all texts, each with the end id."""
        n = len(offsets) - 1
        starts = self._pieces(data, offsets) if len(data) else np.zeros(0, np.int64)
        if not len(starts):
            return np.arange(n + 1), np.full(n, end_id, np.int32)
        ends = np.append(starts[1:], len(data))
        which, example = distinct_ranges(data, starts, ends)
        first, lengths, ids = self._look_up(data, starts[example], ends[example])
        per_piece = lengths[which]
        until = np.concatenate([[0], np.cumsum(per_piece)])[np.searchsorted(starts, offsets)] + np.arange(n + 1)
        out = np.full(until[-1], end_id, np.int32)
        inner = np.ones(len(out), bool)
        inner[until[1:] - 1] = False
        out[inner] = ids[ranges(first[which], per_piece)]
        return until, out


_ENCODERS: dict[int, PieceEncoder] = {}


def shared_encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder of a tokenizer; it keeps what it remembers between batches."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(tokenizer_json)
    return _ENCODERS[key]


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``doc_id, token_ids`` of rows ``(doc_id, text)``, in the order of the rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                first, ids = encoder.encode(data, offsets, end_id)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (``doc_id, text``) below ``path``, in ascending ``doc_id`` order.

    ``position`` orders the rows over all files: file number, then row.
    """
    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text", tie.alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    rows = tokenize(ordered, tokenizer_json, end_id).withColumn("position", F.monotonically_increasing_id())
    rows.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, token_ids, position``; a filter on ``doc_id`` skips stripes and row groups."""
    return spark.read.orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the stream of all ids: ``doc_id, start, n_tokens, ids_crc32``.

    Ids are counted per file first; each file's start is the sum of the files
    before it, so no task sees more than one file's rows.
    """
    rows = read_token_files(spark, path)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("position"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "position", "n_tokens", "ids_crc32"])

    found = materialize(rows.mapInArrow(measure, f"doc_id {kind}, position bigint, n_tokens bigint, ids_crc32 bigint").withColumn(
        "file", F.shiftright("position", 33)), "token-counts")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        F.col("file").alias("of"), (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    in_file = Window.partitionBy("file").orderBy("position")
    return found.withColumn("until", F.sum("n_tokens").over(in_file)).join(files, F.col("file") == F.col("of")).select(
        "doc_id", (F.col("before") + F.col("until") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
