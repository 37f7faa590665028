"""Removal of byte strings that occur before, by grouping windows of text in two passes.

Every ``WINDOW`` bytes in a row are a window. Windows are grouped by digits,
which are hashes, and only those that still share all digits with another go
on to the next pass. What is equal after the last pass is the set of repeated
windows.

The first digit of a window is its smallest ``GRAM``-byte string by hash.
Neighbouring windows mostly share it, so they travel as one row, a stretch,
and equal windows always meet. Stretches that are equal as a whole are settled
there. Only windows of stretches that share the first digit but differ
elsewhere reach the second pass, which takes the full window.

Defined cases: texts shorter than a window keep everything; a null text is
empty; null ids come first; rows equal in id and text count as one document
and don't remove each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import byte_prefix_hashes, mix, ranges, steps
from homefield.session import materialize

WINDOW = 100
GRAM = 48
#: Bits that number a byte within a text; the rest of a key orders strings by hash.
_PLACE_BITS = 30


def _smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each run of ``width`` hashes, the first one of equals."""
    keys = (grams & ~np.uint64(2**_PLACE_BITS - 1)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:len(keys) - reach], keys[reach:])
        reach *= 2
    if width > reach:
        keys = np.minimum(keys[:len(keys) - (width - reach)], keys[width - reach:])
    return (keys & np.uint64(2**_PLACE_BITS - 1)).astype(np.int64)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest string: text, start, bytes, hash of that string, hash of the run."""
    windows = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    starts = ranges(offsets[:-1], windows)
    if not len(starts):
        return *(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(2))
    of = byte_prefix_hashes(data)
    grams = mix(of(np.arange(len(data) - GRAM + 1), GRAM))
    anchor = _smallest(grams, WINDOW - GRAM + 1)[starts]
    text = np.repeat(np.arange(len(windows)), windows)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    start = starts[first]
    size = starts[np.r_[first[1:], len(starts)] - 1] - start + WINDOW
    whole = mix(of(start, size) + ((anchor[first] - start) * 1024 + size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return text[first], start - offsets[text[first]], size, grams[anchor[first]], whole


_ROW = "first_digit bigint, rest bigint, doc_id {id}, tie bigint, start bigint, size int, settled boolean"
_NAMES = ["first_digit", "rest", "doc_id", "tie", "start", "size", "settled"]


def _rows(batch: pa.RecordBatch, row: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_ROW``; ``row`` tells which document of the batch each belongs to."""
    first, rest, start, size, settled = columns
    at = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [pa.array(first.view(np.int64)), pa.array(rest.view(np.int64)), batch.column("doc_id").take(at), batch.column("tie").take(at),
         pa.array(start), pa.array(size.astype(np.int32)), pa.array(settled)], _NAMES)


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of the documents. Of equal ones in a batch, only the earliest goes on; the others are settled."""
    for batch in batches:
        parts, row = [], 0
        for part, data, offsets in steps(batch, "text", 1_000_000):
            text, *rest = stretches(data, offsets)
            parts.append((text + row, *rest))
            row += part.num_rows
        text, start, size, digit, whole = (np.concatenate(x) for x in zip(*parts)) if parts else stretches(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        place = np.empty(batch.num_rows, np.int64)
        keys = pa.Table.from_batches([batch.select(["doc_id", "tie"])])
        place[pa.compute.sort_indices(keys, [("doc_id", "ascending"), ("tie", "ascending")], null_placement="at_start")] = np.arange(len(place))
        order = np.lexsort((start, place[text], whole, digit))
        text, start, size, digit, whole = (x[order] for x in (text, start, size, digit, whole))
        again = np.r_[False, (digit[1:] == digit[:-1]) & (whole[1:] == whole[:-1])][:len(text)]
        keep = ~again
        yield _rows(batch, text[keep], digit[keep], whole[keep], start[keep], size[keep], np.zeros(keep.sum(), bool))
        # neighbouring settled stretches of a text join to one row; its digit only spreads the rows
        text, start, end = text[again], start[again], (start + size)[again]
        order = np.lexsort((start, text))
        text, start, end = text[order], start[order], end[order]
        if len(text):
            gap = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (start[1:] > end[:-1])])
            last = np.r_[gap[1:], len(text)] - 1
            spread = mix((text[gap] * 2**32 + start[gap]).astype(np.uint64))
            yield _rows(batch, text[gap], spread, spread, start[gap], end[last] - start[gap], np.ones(len(gap), bool))


def _shared_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by digits and place: later copies, now settled, and rows that share only the first digit."""
    waiting, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        done = batch.column("settled").to_numpy(zero_copy_only=False)
        if done.any():
            yield batch.filter(pa.array(done))
            batch = batch.filter(pa.array(~done))
            if not batch.num_rows:
                continue
        digit, rest = batch.column("first_digit").to_numpy(), batch.column("rest").to_numpy()
        before = last if last is not None else (~digit[0], 0)
        same_digit = digit == np.r_[before[0], digit[:-1]]
        copy = same_digit & (rest == np.r_[before[1], rest[:-1]])
        last = digit[-1], rest[-1]
        if copy.any():
            found = batch.filter(pa.array(copy))
            yield found.set_column(6, "settled", pa.array(np.ones(found.num_rows, bool)))
        firsts = np.flatnonzero(~copy)
        if not len(firsts):
            continue
        with_earlier = same_digit[firsts]
        with_later = np.r_[with_earlier[1:], False]
        if waiting is not None and with_earlier[0]:
            yield waiting
        shared = with_earlier | with_later
        if shared.any():
            yield batch.take(pa.array(firsts[shared]))
        waiting = None if shared[-1] else batch.slice(int(firsts[-1]), 1)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the listed stretches, with two hashes of all its bytes."""
    for batch in batches:
        for part, data, offsets in steps(batch, "text", 1_000_000):
            lists = part.column("stretches")
            flat = lists.flatten()
            text = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            start, count = flat.field("start").to_numpy(), flat.field("size").to_numpy().astype(np.int64) - WINDOW + 1
            text, start = np.repeat(text, count), ranges(start, count)
            at = start + offsets[text]
            one, two = (mix(byte_prefix_hashes(data, kind)(at, WINDOW)) if len(at) else np.zeros(0, np.uint64) for kind in (0, 1))
            yield _rows(part, text, one, two, start, np.full(len(at), WINDOW), np.zeros(len(at), bool))


def _repeated(rows: DataFrame, schema: str) -> DataFrame:
    """Sort rows by digits and keep what shares them (one pass of the radix sort)."""
    by_digit = rows.repartition("first_digit").sortWithinPartitions("first_digit", "rest", "doc_id", "tie", "start")
    return by_digit.mapInArrow(_shared_digits, schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes covered by earlier windows: ``doc_id, tie, spans``, for documents ``(doc_id, tie, text)`` that have any."""
    schema = _ROW.format(id=docs.schema["doc_id"].dataType.simpleString())
    found = materialize(_repeated(docs.mapInArrow(_first_pass, schema), schema).select(
        "doc_id", "tie", "start", "size", "settled"), "shared-stretches")
    open_stretches = found.where("not settled").groupBy(F.col("doc_id").alias("of"), F.col("tie").alias("of_tie")).agg(
        F.collect_list(F.struct("start", "size")).alias("stretches"))
    texts = docs.join(open_stretches, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tie") == F.col("of_tie"))).select(
        "doc_id", "tie", "text", "stretches")
    windows = materialize(_repeated(texts.mapInArrow(_windows, schema), schema).where("settled").select(
        "doc_id", "tie", "start", "size"), "shared-windows")
    spans = found.where("settled").select("doc_id", "tie", "start", "size").unionByName(windows)
    return spans.groupBy("doc_id", "tie").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining UTF-8 bytes) and ``removed`` (merged byte spans) of ``(doc_id, text)``.

    A byte goes if a window that covers it also starts earlier: in a document
    of smaller id, or before in the same one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    # only repeated ids need the text's hash to tell documents apart
    docs = docs.withColumn("tie", F.lit(0).cast("long") if unique else F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    distinct = docs if unique else docs.dropDuplicates(["doc_id", "tie"])
    spans = repeated_spans(distinct).withColumnsRenamed({"doc_id": "of", "tie": "of_tie"})
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tie") == F.col("of_tie")), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part, data, offsets in steps(batch, "text"):
                lists = part.column("spans")
                kept, removed = [], []
                for i in range(part.num_rows):
                    text = data[offsets[i]:offsets[i + 1]]
                    if not lists[i].is_valid:
                        kept.append(text.tobytes())
                        removed.append([])
                        continue
                    own = lists[i].values
                    start, size = own.field("start").to_numpy(), own.field("size").to_numpy()
                    change = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + size, minlength=len(text) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).tolist()
                    kept.append(text[~gone].tobytes())
                    removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, span)],
                                                 ["doc_id", "kept", "removed"])

    return joined.select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, kept binary, removed array<struct<start:bigint,end:bigint>>")
