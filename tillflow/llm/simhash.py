"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits.  Two fingerprints are linked when they
differ in at most ``radius`` bits, and linked documents form one group.

Every position of the fingerprint gets a non-zero code of ``radius + 1`` bits.
Each non-zero vector ``v`` of that length defines one mask: the positions whose
code has an odd overlap with ``v``.  The codes of any ``radius`` positions leave
some ``v`` that is orthogonal to all of them, so two fingerprints within the
radius agree on all of that mask's bits.  Grouping by masked fingerprint, once
per mask, therefore misses no link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import read
from tillflow.llm.components import connected_components

SEED = 42
#: Distinct fingerprints that one comparison block holds at most, on average.
BLOCK = 4096


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of UTF-8 text: a bit is set if over half of the shingle hashes set it.

    Text is lower-cased in A-Z and cut at ASCII white space.  A text shorter than one
    shingle is one shingle; a text without words has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(x) for x in zip(*(words[i:] for i in range(words_per_shingle)))] or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), 65536):
        part = shingles[start : start + 65536]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(shingles), bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int) -> list[int]:
    """One 64-bit mask per non-zero vector of ``radius + 1`` bits."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``(doc_id, content, fingerprint)`` for every row of ``docs(doc_id, text)``: ``content`` is a hash of
    the text, and the fingerprint's 64 bits are a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), words_per_shingle) for x in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "content", "fingerprint"])

    whole = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), F.col("text").cast("binary"))
    return whole.mapInArrow(run, "doc_id long, content long, fingerprint long")


def _stars(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within the radius among ``values``, each to one member of its component."""
    left = values
    while len(left) > 1:
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= radius
            if near.any():
                for value in left[near]:
                    yield int(value), int(root)
                reached.extend(left[near])
                left = left[~near]


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all ``fingerprint`` values within the radius, directly or over others.

    A bucket is compared inside one task and returns a spanning set of links, not all pairs.
    Buckets beyond ``BLOCK`` fingerprints are cut into parts, and every two parts meet in a
    block of their own, so no task holds a whole large bucket and no link is lost.
    """
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(covering_masks(radius))))
    buckets = distinct.select("fingerprint", F.inline(masks))
    sizes = buckets.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    members = (
        buckets.join(sizes, ["mask", "key"])
        .select("mask", "key", "fingerprint", parts.alias("parts"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    block = ["mask", "key", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            ends = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            found = [pair for group in np.split(values, ends) for pair in _stars(group, radius)]
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        keys, values = np.empty((0, 4), np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)], axis=1)])
            values = np.concatenate([values, batch.column(4).to_numpy()])
            if len(keys) and (keys[0] != keys[-1]).any():  # the last block may go on in the next batch
                cut = np.flatnonzero(np.any(keys != keys[-1], axis=1))[-1] + 1
                yield linked(keys[:cut], values[:cut])
                keys, values = keys[cut:], values[cut:]
        if len(keys):
            yield linked(keys, values)

    return members.repartition(*block).sortWithinPartitions(*block, "fingerprint").mapInArrow(run, "a long, b long")


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, root, component_id)`` for every distinct fingerprint: its group, and the smallest id in it."""
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(links(classes.select("fingerprint"), radius)).checkpoint()
    merged = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    merged = merged.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    return merged.join(merged.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    Documents with equal fingerprints are one node of the graph, so a group of copies costs one
    comparison.  Null and empty texts share the fingerprint zero.  A null ``doc_id`` keeps its row;
    its component is the smallest id of its group, or null if none has one.  Other columns are ignored.
    """
    prints = fingerprints(docs, words_per_shingle).checkpoint()
    return prints.join(_groups(prints, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id stays.

    Every row is judged by its own text, so rows that share an id but not their text are no copies, and rows
    without an id are compared like all others; such a row stays only if its whole group has no id.
    All columns are kept.
    """
    prints = fingerprints(docs, words_per_shingle).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    first = prints.join(_groups(prints, radius).select("fingerprint", "root"), "fingerprint").groupBy("root").agg(F.min(order).alias("first"))
    stays = first.select(F.col("first.doc_id").alias("id"), F.col("first.content").alias("content"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("content"))
    # Rows with equal id and text are thinned out before they are shuffled, so that none of these groups is large.
    once = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "content").orderBy("id"))).where("copy = 1")
    same = once["id"].eqNullSafe(stays["id"]) & (once["content"] == stays["content"])
    return once.join(stays, same, "left_semi").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and group of near-duplicates of every document."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
