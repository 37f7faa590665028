"""Packing of tokenized documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and a rest; no other
document is cut. The pieces are packed in rounds. In each round, groups of
pieces are packed side by side by best fit, largest first. Sequences that are
nearly full stay as they are. The others go on as items of the next round,
where fewer groups bring together sequences that were apart before. The rounds
end when all open sequences fit one group, or when a round saves next to none.
A group has a bounded number of pieces, whatever their lengths.

Defined cases: a null or empty text is a piece of one end id; repeated rows and
ids are packed as often as they occur; an empty table gives no sequences.
Columns other than ``doc_id`` and ``text`` are not carried along.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import ranges, steps
from homefield.llm.token_files import shared_encoder
from homefield.session import materialize

#: Pieces that one task packs at once.
PIECES_PER_GROUP = 100_000
#: A sequence with at most this share of its tokens free is done.
NEARLY_FULL = 1 / 128
#: Rounds end when one saves less than this share of the open sequences.
LEAST_SAVING = 1 / 1000


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: ``piece_id, doc_id, piece, start, length, ids_crc32``, written as a table.

    ``start`` counts the document's ids before the piece, and ``piece_id`` is unique. ``token_ids`` are kept on
    demand, for ``token_sequences``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                first, ids = encoder.encode(data, offsets, end_id)
                sizes = np.diff(first)
                counts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = ranges(np.zeros(len(sizes), np.int64), counts)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                at = first[doc] + start
                raw = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = {"doc_id": part.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                           "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["token_ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + (", token_ids array<int>" if with_ids else "")
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    return materialize(pieces.select(F.monotonically_increasing_id().alias("piece_id"), "*"), "pieces")


def best_fit(used: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items of the given sizes, in this order: the first item of each item's bin, and its place there.

    Each item goes to the bin with the least room that holds it. Bins are kept by their room, and the bits of
    one number say for which rooms there are bins.
    """
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    home, place = [], []
    for item, size in enumerate(used.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, item
        home.append(own)
        place.append(capacity - room)
        left = room - size
        if left:
            bins[left].append(own)
            rooms |= 1 << left
    return np.array(home, np.int64), np.array(place, np.int64)


def _pack_group(capacity: int, table: pa.Table) -> pa.Table:
    """Pack the sequences of one group as items; ``room`` is what stays free in each piece's sequence."""
    names, of = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
    length = table["length"].to_numpy()
    used = np.bincount(of, weights=length).astype(np.int64)
    order = np.lexsort((names, -used))
    home, place = np.empty_like(order), np.empty_like(order)
    packed, place[order] = best_fit(used[order], capacity)
    home[order] = order[packed]
    room = capacity - np.bincount(home, weights=used, minlength=len(used)).astype(np.int64)
    new = {"sequence_id": names[home[of]], "offset": table["offset"].to_numpy() + place[of], "room": room[home[of]]}
    for name, values in new.items():
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values))
    return table


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (``piece_id``, ``length`` of 1 to ``capacity``, others) with ``sequence_id`` and ``offset`` in it."""
    one = F.lit(0).cast("long")
    items = pieces.select("*", F.col("piece_id").alias("sequence_id"), one.alias("offset"), one.alias("room"))
    done: list[DataFrame] = []
    n, sequences = items.count(), math.inf
    while True:
        groups = max(1, -(-n // PIECES_PER_GROUP))
        group = F.pmod(F.xxhash64("sequence_id", F.lit(len(done))), F.lit(groups))
        packed = materialize(items.groupBy(group).applyInArrow(lambda table: _pack_group(capacity, table), items.schema), "packed")
        full = F.col("room") <= int(capacity * NEARLY_FULL)
        left = packed.where(~full).agg(F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("sequences")).first()
        if groups == 1 or left.sequences > sequences * (1 - LEAST_SAVING):
            done.append(packed)
            break
        done.append(packed.where(full))
        items, n, sequences = packed.where(~full), left.n, left.sequences
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("room")


def token_sequences(packed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``sequence_id, token_ids`` of packed pieces; ``pieces`` are those of ``token_pieces`` with their ids."""
    parts = packed.select("piece_id", "sequence_id", "offset").join(pieces.select("piece_id", "token_ids"), "piece_id")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["token_ids"])).alias("token_ids"))
