"""Near-duplicate documents: an n-gram Jaccard join with Bayesian candidate pruning.

Two texts are linked if the Jaccard similarity of their runs of five words is
at least 0.8. Texts with the same runs are joined first, so copies cost one
text. MinHash values put the rest into buckets, where pairs are compared
piece by piece: given the values that agree so far, a pair is dropped as soon
as the posterior probability that it reaches the threshold is below a
tolerance. What is left is verified with the full sets of runs.

Pairs are compared inside tasks and never become rows: a task returns each
text's number of links and one edge towards the first text of its group. A
large group is dealt out in blocks, each pair of blocks to a task of its own.

Defined cases: a text of one to four words has one run, all its words; null,
empty and wordless texts are copies of each other; documents with repeated or
null ids are told apart by row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefield.llm.text import find_words, mix, ranges, steps, word_shingles
from homefield.session import materialize

THRESHOLD = 0.8
#: Two texts at the threshold share one of these bands of MinHash values with probability 0.99995.
BANDS, BAND_VALUES = 25, 5
#: Bytes of the sketch that are compared at each step, one per MinHash value.
STEP_VALUES = (16, 32, 48, 64)
#: A pair is dropped when it reaches the threshold with a smaller posterior probability.
TOLERANCE = 1e-4
#: Texts, or runs of words, that one block of a large group holds.
BLOCK_TEXTS, BLOCK_RUNS = 1_000, 1_000_000

_FACTORS = np.random.default_rng(3).integers(1, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_agreeing(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each step, how many values must agree for a pair to stay, with a uniform prior on the similarity."""
    similarity = np.linspace(0, 1, 20_001)[1:-1]
    agree = similarity + (1 - similarity) / 256  # one byte of unequal values agrees by chance
    out = []
    for n in STEP_VALUES:
        for m in range(n + 1):
            log = m * np.log(agree) + (n - m) * np.log(1 - agree)
            weight = np.exp(log - log.max())
            if weight[similarity >= threshold].sum() >= tolerance * weight.sum():
                out.append(m)
                break
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: two sums that identify its runs of words, its bands and its sketch."""
    for batch in batches:
        for part, data, offsets in steps(batch, "text", 1_000_000):
            runs, first = word_shingles(find_words(data, offsets))
            n = np.diff(first)
            some = np.flatnonzero(n)
            least = np.zeros((part.num_rows, len(_FACTORS)), np.uint64)
            one, two = np.zeros(part.num_rows, np.uint64), np.zeros(part.num_rows, np.uint64)
            if len(some):
                at = first[some]
                one[some], two[some] = np.add.reduceat(runs, at), np.add.reduceat(mix(runs ^ np.uint64(99)), at)
                for k, factor in enumerate(_FACTORS):
                    least[some, k] = np.minimum.reduceat(runs * factor, at)
            band = np.zeros((part.num_rows, BANDS), np.uint64)
            for k in range(BAND_VALUES):
                band = mix(band + least[:, k::BAND_VALUES] + np.arange(BANDS, dtype=np.uint64))
            sketch = np.ascontiguousarray((mix(least[:, :STEP_VALUES[-1]]) >> np.uint64(56)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [part.column("row_id"), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(n.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS), pa.array(band.view(np.int64).ravel())),
                 pa.FixedSizeBinaryArray.from_buffers(pa.binary(STEP_VALUES[-1]), part.num_rows, [None, pa.py_buffer(sketch)]).cast(pa.binary())],
                ["row_id", "one", "two", "runs", "bands", "sketch"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches so that no group (``key, low, high``) is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(c)[-1] for c in ("key", "low", "high")]
        same = np.ones(batch.num_rows, bool)
        for column, value in zip(("key", "low", "high"), last):
            same &= batch.column(column).to_numpy() == value.as_py()
        cut = int(np.argmax(same))
        if held and cut == 0 and any(held[-1].column(c)[-1] != v for c, v in zip(("key", "low", "high"), last)):
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _surviving_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same group that the comparison of their sketches doesn't drop."""
    key, low, high, block = (table.column(c).to_numpy() for c in ("key", "low", "high", "block"))
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(key), -1)
    cut = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    end = np.repeat(np.r_[cut[1:], len(key)], np.diff(np.r_[cut, len(key)]))
    needed = least_agreeing()
    x, distance = np.arange(len(key)), 1
    while len(x := x[x + distance < end[x]]):
        # a pair of different blocks takes only the pairs across them
        a = x[(low[x] == high[x]) | (block[x] != block[x + distance])]
        b, agreed, done = a + distance, np.zeros(len(a), np.int64), 0
        for until, least in zip(STEP_VALUES, needed):
            agreed = agreed + (sketch[a, done:until] == sketch[b, done:until]).sum(1)
            stay = agreed >= least
            a, b, agreed, done = a[stay], b[stay], agreed[stay], until
        if len(a):
            yield a, b
        distance += 1


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each row is connected to."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        differ = root[a] != root[b]
        a, b = a[differ], b[differ]
    return root


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the texts of a bucket as the pairs that are left do."""
    for table in _whole_groups(batches):
        node = table.column("node").to_numpy()
        root = np.arange(len(node))
        for a, b in _surviving_pairs(table):  # joined step by step, so that pairs of a large group aren't held
            root = _roots(len(node), np.r_[np.arange(len(node)), a], np.r_[root, b])
        moved = np.flatnonzero(node != node[root])
        yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["a", "b"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each text within its group, by exact similarity, and the first text it is connected to."""
    for table in _whole_groups(batches):
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        lists = table.column("runs").combine_chunks()
        first = lists.offsets.to_numpy().astype(np.int64)
        _, number = np.unique(lists.values.to_numpy(), return_inverse=True)
        size, links, root = np.diff(first), np.zeros(len(node), np.int64), np.arange(len(node))
        own = np.zeros(len(number) + 1, bool)
        pairs = list(_surviving_pairs(table))
        a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        cut = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else []
        kept = []
        for start, end in zip(cut, np.r_[cut[1:], len(a)] if len(a) else []):
            row, others = a[start], b[start:end]
            runs = number[first[row]:first[row + 1]]
            own[runs] = True
            until = np.r_[0, np.cumsum(own[number[ranges(first[others], size[others])]])]
            shared = np.diff(until[np.r_[0, np.cumsum(size[others])]])
            own[runs] = False
            linked = others[shared >= THRESHOLD * (size[row] + size[others] - shared) - 1e-9]
            links[row] += copies[linked].sum()
            links[linked] += copies[row]
            kept.append((np.full(len(linked), row), linked))
        if kept:
            root = _roots(len(node), *(np.concatenate(x) for x in zip(*kept)))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(node[root])], ["node", "links", "root"])


def _in_blocks(rows: DataFrame, key: str, blocks) -> DataFrame:
    """Deal each group out to pairs of blocks, and bring the rows of a pair together, sorted."""
    dealt = rows.withColumn("blocks", blocks.cast("int")).withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    dealt = dealt.withColumnRenamed(key, "key").drop("blocks", "other")
    return dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "node")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node ``a`` or ``b`` of the edges is connected to: ``node, root``.

    Each round links the neighbours of a node to the smallest of them, first
    the larger ones, then the smaller ones. The rounds end when nothing changes.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        smallest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(smallest, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        links = materialize(small.union(smallest).distinct(), "links")


def with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_id``: the ``doc_id`` if it is one, else a number in a written copy."""
    whole = docs.schema["doc_id"].dataType.simpleString() in ("bigint", "int")
    if whole and docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id").cast("long"))
    return materialize(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-rows")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Classes of linked documents, from rows ``(row_id, text)`` with unique ids.

    Returns one row per document: ``row_id``; ``class_row``, the smallest row
    of its class; ``copies``, the documents with the same runs of words,
    itself included; and ``links``, the other documents it is linked to.
    """
    sketched = materialize(docs.select("row_id", "text").mapInArrow(
        _sketches, "row_id bigint, one bigint, two bigint, runs bigint, bands array<bigint>, sketch binary"), "sketches")
    texts = materialize(sketched.groupBy("one", "two").agg(
        F.min("row_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("runs").alias("n_runs"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "texts")
    member = texts.where("n_runs > 0").select("node", F.explode("bands").alias("band"))
    buckets = member.groupBy("band").count().where("count > 1")
    shared = member.join(buckets, "band").join(texts.select("node", "sketch"), "node")
    edges = _in_blocks(shared, "band", F.ceil(F.col("count") / BLOCK_TEXTS)).select(
        "key", "low", "high", "block", "node", "sketch").mapInArrow(_candidates, "a bigint, b bigint")
    found = connected(edges)
    groups = materialize(found.union(found.select("root", "root").distinct()), "candidate-groups")
    members = groups.join(texts.select("node", "copies", "n_runs", "sketch"), "node")
    sizes = groups.join(texts.select("node", "n_runs"), "node").groupBy(F.col("root").alias("of")).agg(
        F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_runs") / BLOCK_RUNS).alias("size"))
    members = members.join(sizes, F.col("root") == F.col("of")).drop("of")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch, "text", 1_000_000):
                runs, first = word_shingles(find_words(data, offsets))
                own = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, own)]).astype(np.int32)), pa.array(np.concatenate(own).view(np.int64)))
                yield part.drop_columns(["text"]).append_column("runs", lists)

    read = docs.select("row_id", "text").join(members, F.col("row_id") == F.col("node")).select(
        "root", "node", "copies", "sketch", "size", "text").mapInArrow(
        runs_of, "root bigint, node bigint, copies bigint, sketch binary, size double, runs array<bigint>")
    checked = materialize(_in_blocks(read, "root", F.ceil("size")).select(
        "key", "low", "high", "block", "node", "copies", "sketch", "runs").mapInArrow(
        _verified, "node bigint, links bigint, root bigint"), "verified-links")
    classes = connected(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy(F.col("node").alias("of")).agg(F.sum("links").alias("links"))
    result = texts.select("one", "two", "node", "copies").join(classes, "node", "left").join(links, F.col("node") == F.col("of"), "left")
    result = materialize(result.select(
        F.col("one").alias("of_one"), F.col("two").alias("of_two"), F.coalesce("root", "node").alias("class_row"), "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "text-classes")
    return sketched.join(result, (F.col("one") == F.col("of_one")) & (F.col("two") == F.col("of_two"))).select(
        "row_id", "class_row", "copies", "links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each class, the document with the smallest row id stays."""
    names = docs.columns
    numbered = with_row_id(docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), "doc_id", "text"))
    first = duplicate_classes(numbered).where("row_id = class_row").select("row_id")
    return numbered.join(first, "row_id", "left_semi").select(*[F.col("row")[c].alias(c) for c in names])
