"""Mixing sources to target weights.

Every document gets a seeded hash as its random key. Within a source, the mix
takes whole passes over all documents and then the documents with the lowest
keys until the next one would exceed the source's budget. That one is left out,
and the later documents that fit what is left are taken in the same way, until
none fits. Each cut comes from distributed prefix sums: sizes are summed per
source and key range, and only the one range in which the budget ends is
sorted. Texts are never shuffled.

Defined cases: a null source is a source of its own and comes last; a null
size counts as 0; equal rows have equal keys and are taken together; a source
without words gets the target 0; an empty table gives empty results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homefield.session import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: No source and no document is taken more often than this.
MAX_PASSES = 3
#: A key's top bits name its range: 2^12 ranges for each source.
RANGE_SHIFT = 52


def whitespace_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_key(*columns: Column, seed: int = 0) -> Column:
    """A key that is spread evenly, and the same whenever the columns are the same."""
    return F.xxhash64(F.lit(seed), *columns)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Targets per source from rows ``(source, size)``: ``source, source_size, target``.

    The sum of all sizes is shared by weight. No target exceeds ``max_passes``
    times its source's size: sources reach that limit in the order of their
    size by weight, so after sorting by it, one running sum tells which sources
    are at the limit and what share of the rest each unit of weight gets.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    limit = F.lit(max_passes) * F.col("source_size")
    order = Window.orderBy((limit / F.col("weight")), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = weighed.withColumn("share", rest / open_weight)
    free = F.col("share") * F.col("weight") < limit
    level = F.min(F.when(free, F.struct(limit / F.col("weight"), F.col("share")))).over(everything)["share"]
    return shared.select(
        "source", "source_size",
        F.least(limit.cast("double"), F.coalesce(level * F.col("weight"), limit.cast("double"))).alias("target"))


def _next_cuts(groups: DataFrame) -> DataFrame:
    """Where each source's budget ends, from rows ``(of, gap, key, size)`` with one row per source and key.

    Returns ``of, start, gap``: the key of the first row that exceeds the
    budget, and what the rows before it leave of the budget. Sources whose rows
    all fit are left out.
    """
    groups = groups.withColumn("slot", F.shiftright("key", RANGE_SHIFT))
    sums = groups.groupBy("of", "gap", "slot").agg(F.sum("size").alias("size")).withColumn(
        "until", F.sum("size").over(Window.partitionBy("of").orderBy("slot")))
    ends = sums.where("until > gap").groupBy(F.col("of").alias("ending")).agg(
        F.min(F.struct("slot", (F.col("until") - F.col("size")).alias("before"))).alias("end"))
    ends = materialize(ends.select("ending", F.col("end.slot").alias("end_slot"), F.col("end.before").alias("before")), "mixture-ranges")
    last = groups.join(ends, F.col("of").eqNullSafe(F.col("ending")) & (F.col("slot") == F.col("end_slot"))).withColumn(
        "until", F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("key")))
    cuts = last.where("until > gap").groupBy("of").agg(
        F.min(F.struct("key", (F.col("gap") - F.col("until") + F.col("size")).alias("gap"))).alias("cut"))
    return materialize(cuts.select("of", F.col("cut.key").alias("start"), F.col("cut.gap").alias("gap")), "mixture-cuts")


def mixture_cuts(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 max_passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """How much of each source the mix takes, from rows ``(source, size, key)``.

    The first table has one row per source: ``source, source_size, target,
    passes`` (whole passes over the source), ``cut_key`` (one more copy is taken
    of the documents below that key). The second has ``fill_source, fill_key``
    of the later documents that are taken once more. Together they fit in the
    place of one document, so their number does not grow with the source.
    """
    groups = materialize(sized.groupBy("source", "key").agg(F.sum("size").alias("size")), "mixture-groups")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(source_targets(groups, weights, max_passes).withColumn("passes", passes.cast("long")), "mixture-targets")
    budgets = targets.select(F.col("source").alias("of"), (F.col("target") - F.col("passes") * F.col("source_size")).alias("gap"))
    of_source = F.col("source").eqNullSafe(F.col("of"))
    fits = of_source & (F.col("key") > F.col("start")) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    cuts = [_next_cuts(groups.join(budgets.where("gap > 0"), of_source))]
    while not cuts[-1].isEmpty():
        cuts.append(_next_cuts(groups.join(cuts[-1], fits)))
    spans = materialize(reduce(DataFrame.unionByName, cuts).withColumn(
        "stop", F.lead("start").over(Window.partitionBy("of").orderBy("start"))), "mixture-spans")
    fills = groups.join(spans, fits & (F.col("stop").isNull() | (F.col("key") < F.col("stop"))))
    fills = fills.select(F.col("source").alias("fill_source"), F.col("key").alias("fill_key")).repartition("fill_key")
    return (targets.join(cuts[0], of_source, "left").select("source", "source_size", "target", "passes", F.col("start").alias("cut_key")),
            materialize(fills, "mixture-fills"))


def with_copies(rows: DataFrame, source: Column, key: Column, cuts: DataFrame, fills: DataFrame) -> DataFrame:
    """``rows`` with the cuts of their source and ``copies``, how often the mix takes the row.

    The cuts have one row per source, and the fills are few. Spark broadcasts
    them if their size allows, so rows with texts stay where they are.
    """
    cuts = materialize(cuts.withColumnRenamed("source", "cut_source"), "mixture-passes")
    extra = F.when((key < F.col("cut_key")) | F.col("fill_key").isNotNull(), 1).otherwise(0)
    return rows.join(cuts, source.eqNullSafe(F.col("cut_source"))).join(
        fills, source.eqNullSafe(F.col("fill_source")) & (key == F.col("fill_key")), "left").withColumn(
        "copies", F.col("passes") + extra).drop("cut_source", "fill_source", "fill_key")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; more columns pass through.
    """
    names = docs.columns
    key = random_key(F.col("doc_id"), F.col("text"), seed=seed)
    sized = materialize(docs.select("source", whitespace_words(F.col("text")).alias("size"), key.alias("key")), "mixture-sizes")
    cuts, fills = mixture_cuts(sized, weights, max_passes)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    mixed = with_copies(packed, F.col("row")["source"], random_key(F.col("row")["doc_id"], F.col("row")["text"], seed=seed),
                        cuts.select("source", "passes", "cut_key"), fills)
    taken = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*[F.col("row")[c].alias(c) for c in names])


def mixture_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                   seed: int = 0) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken, source, copies``."""
    key = random_key(F.col("doc_id"), F.col("text"), seed=seed)
    sized = materialize(docs.select("doc_id", "source", whitespace_words(F.col("text")).alias("size"), key.alias("key")),
                        "mixture-sizes")
    return with_copies(sized, F.col("source"), F.col("key"), *mixture_cuts(sized, weights, max_passes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"),
        "source", "copies")
