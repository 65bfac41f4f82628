"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's text is cut into blocks of equal length.  With weight ``w`` (a share of one), block
``j`` of a source is released at slot ``floor(j / w)`` and due by slot ``ceil((j + 1) / w)``.  Giving
every slot to the released block that is due first meets all deadlines, so at any slot each source
is less than one block away from its target share.

Weights are whole parts, so the schedule repeats.  One period is worked out per set of sources that
still have text, and every block finds its slot from it.  Without weights the sources take turns, so
a block's slot follows from its number and its source's rank, however many sources there are.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import read

#: Parts into which the targets are rounded at least, and parts that the smallest target has at least.
PARTS, LEAST = 1000, 20
#: Sources with a target of their own; smaller ones share one.  No target is under this part of the largest.
TARGETS, SMALLEST = 50, 0.01
#: Documents, on average, that are numbered in one group.
GROUP = 20_000
OTHER = "\x00other"


def one_period(parts: dict[str, int], blocks: dict[str, int] | None = None) -> list[str]:
    """The source served in each slot of a period, earliest deadline first among released blocks.

    With ``blocks`` it ends early, once a source has had all of its blocks.
    """
    total, slots = sum(parts.values()), []
    waiting = [(0, -(-total // w), name, 0) for name, w in parts.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, due, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (due, name, block))
        _, name, block = heapq.heappop(ready)
        slots.append(name)
        if blocks and block + 1 == blocks[name]:
            break
        if (block := block + 1) < parts[name]:
            heapq.heappush(waiting, (block * total // parts[name], -(-(block + 1) * total // parts[name]), name, block))
    return slots


@dataclass
class Stretch:
    """Blocks ``first`` to ``last`` (exclusive) of a source, served while the same sources have text."""

    source: str
    first: int
    last: int
    start: int
    period: int
    offsets: list[int]


def whole_parts(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole parts, one at least."""
    total = math.fsum(weights.values())
    parts = max(PARTS, math.ceil(LEAST * total / min(w for w in weights.values() if w > 0)))
    return {name: max(1, round(parts * w / total)) for name, w in weights.items()}


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> list[Stretch]:
    """Where each source's blocks go, from the number of blocks and the target weight of each.

    When a source runs out, the others go on in proportion to their weights.
    """
    left, done, start, out = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0), 0, []
    while left:
        parts = whole_parts({s: weights[s] for s in left})
        slots = one_period(parts, left)
        offsets: dict[str, list[int]] = {s: [] for s in left}
        for slot, source in enumerate(slots):
            offsets[source].append(slot)
        rounds = min(left[s] // parts[s] for s in left)
        served = {s: rounds * parts[s] for s in left}
        length = rounds * len(slots)
        if not any(served[s] == left[s] for s in left):
            for source in slots:  # the round in which the first source runs out
                served[source] += 1
                length += 1
                if served[source] == left[source]:
                    break
        for s in (s for s in left if served[s]):
            out.append(Stretch(s, done[s], done[s] + served[s], start, len(slots), offsets[s]))
            done[s] += served[s]
        left = {s: n - served[s] for s, n in left.items() if n > served[s]}
        start += length
    return out


def damped_weights(docs: DataFrame) -> dict[str, float]:
    """Target weights that grow with the root of each source's text, so that small sources are read more often than their size says.

    The ``TARGETS`` largest sources have a weight each, ``SMALLEST`` times the largest one at least.  All others,
    and documents without a source, share the sum of theirs; within it they come in random order, so each keeps its share.
    """
    sizes = docs.groupBy("source").agg(F.sqrt(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).alias("weight")).checkpoint()
    top = {row.source: row.weight for row in sizes.where("source is not null").orderBy(F.desc("weight"), "source").limit(TARGETS).collect()}
    rest = sizes.where(F.col("source").isNull() | ~F.col("source").isin(*top)).agg(F.sum("weight")).first()[0]
    least = SMALLEST * max([*top.values(), rest or 0.0])
    return {name: max(weight, least) for name, weight in (top | ({OTHER: rest} if rest else {})).items()}


def _in_turn(sums: DataFrame, groups: int, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """``(source, rank)``, most blocks first, and the stretches ``(first, last, start, sources)`` of equal turns.

    A stretch holds the blocks ``first`` to ``last`` (exclusive) of all sources that have as many.  There are
    fewer stretches than the root of twice the number of blocks.
    """
    sizes = sums.groupBy("source").agg(F.ceil(F.sum("chars") / block_chars).cast("long").alias("blocks"))
    sizes = sizes.withColumn("group", F.pmod(F.xxhash64("source"), F.lit(groups))).checkpoint()
    levels = sorted((row.blocks, row.sources) for row in sizes.groupBy("blocks").agg(F.count("*").alias("sources")).collect())
    left, first, start, stretches, above = sum(n for _, n in levels), 0, 0, [], []
    for blocks, sources in levels:
        stretches.append((first, blocks, start, left))
        start, first, left = start + (blocks - first) * left, blocks, left - sources
        above.append((blocks, left))
    make = sums.sparkSession.createDataFrame
    inside = F.row_number().over(Window.partitionBy("blocks", "group").orderBy("source")) - 1
    before = F.coalesce(F.sum("n").over(Window.partitionBy("blocks").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = sizes.groupBy("blocks", "group").agg(F.count("*").alias("n")).select("blocks", "group", before.alias("before"))
    ranked = sizes.withColumn("inside", inside).join(earlier, ["blocks", "group"]).join(F.broadcast(make(above, "blocks long, above long")), "blocks")
    return ranked.select("source", (F.col("above") + F.col("before") + F.col("inside")).alias("rank")), make(stretches, "first long, last long, start long, sources long")


def _placed(docs: DataFrame, chars: Column, weights: dict[str, float] | None, block_chars: int) -> DataFrame:
    """``docs`` as the struct ``doc``, with ``slot`` and ``place`` (its order inside the slot)."""
    source = F.coalesce("source", F.lit(OTHER))
    if weights:
        source = F.when(F.col("source").isin(*weights), F.col("source")).otherwise(OTHER)
    groups = docs.count() // GROUP + 1
    rows = docs.select(F.struct("*").alias("doc"), source.alias("source"), (F.coalesce(chars, F.lit(0)) + 1).alias("chars"), F.xxhash64("doc_id").alias("place"))
    rows = rows.withColumn("part", F.pmod("place", F.lit(groups)))
    sums = rows.groupBy("source", "part").agg(F.sum("chars").alias("chars")).checkpoint()

    before = F.sum("chars").over(Window.partitionBy("source").orderBy("part")) - F.col("chars")
    offsets = sums.select("source", "part", before.alias("before"))
    if not weights:
        ranks, stretches = _in_turn(sums, groups, block_chars)
        offsets = offsets.join(ranks, "source")
    inside = F.sum("chars").over(Window.partitionBy("source", "part").orderBy("place", "chars").rowsBetween(Window.unboundedPreceding, -1))
    numbered = rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(offsets, ["source", "part"])
    blocks = numbered.withColumn("block", F.floor((F.col("before") + F.col("inside")) / block_chars))
    if weights:
        weights = {OTHER: math.fsum(weights.values()) / len(weights)} | weights
        totals = {row.source: row.chars for row in sums.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
        plan = schedule({s: -(-n // block_chars) for s, n in totals.items()}, weights)
        kind = "source string, first long, last long, start long, period long, offsets array<int>"
        stretches = docs.sparkSession.createDataFrame([astuple(x) for x in plan], kind)
        # The plan has a row per source and set of remaining sources: its size depends on the sources alone.
        planned = blocks.join(F.broadcast(stretches), "source").where("block >= first and block < last")
        step, parts = F.col("block") - F.col("first"), F.size("offsets")
        slot = F.col("start") + F.floor(step / parts) * F.col("period") + F.get("offsets", (step % parts).cast("int"))
    else:
        planned = blocks.join(F.broadcast(stretches), (F.col("block") >= F.col("first")) & (F.col("block") < F.col("last")))
        slot = F.col("start") + (F.col("block") - F.col("first")) * F.col("sources") + F.col("rank")
    return planned.select("doc", slot.alias("slot"), "block", (F.col("before") + F.col("inside")).alias("place"))


def mix_slots(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = 100_000) -> DataFrame:
    """``(doc_id, source, block, slot, place)`` for every row of ``docs(doc_id, source, text)``.

    ``slot`` is the turn of the document's block in the mix, ``place`` its order inside the source.
    ``weights`` maps sources to target shares of the characters; without it every source gets an
    equal share, null included.  Sources that given weights do not name are mixed as one with the mean weight.
    When a source runs out, the others go on in proportion.  Every row stays; a null or empty text
    counts as one character, and a document longer than a block takes up several of its source.
    """
    thin = docs.select("doc_id", "source", F.length("text").alias("n"))
    return _placed(thin, F.col("n"), weights, block_chars).select("doc.doc_id", "doc.source", "block", "slot", "place")


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = 100_000) -> DataFrame:
    """All rows and columns of ``docs`` in the order of ``mix_slots``, so that files written from it are mixed."""
    placed = _placed(docs, F.length("text"), weights, block_chars)
    return placed.orderBy("slot", "place").select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix whose targets grow with the root of each source's text."""
    docs = read(spark, data_dir, "documents")
    return mix_slots(docs, damped_weights(docs))
