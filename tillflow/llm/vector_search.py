"""Nearest neighbours by largest inner product, over balanced posting lists.

Vectors are spread over posting lists of about equal length, each around a centroid; a vector near
a border is written to several lists.  The centroids are few and are kept in memory as a graph, in
which each query finds its nearest ones.  All lists whose centroid is hardly farther than the
nearest are searched exactly.

One more coordinate gives all vectors the same length, so that the largest inner product is the
smallest distance.  Equal vectors are searched once: of their ids only the smallest can be in a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import read

#: Distinct vectors that centroids are fitted on: this many, or ``PER_LIST`` for each list if that is more.
SAMPLE, PER_LIST = 20_000, 10
#: Vectors aimed at in a list.
LIST = 400
#: Rows of vectors, or of queries, compared in one task.
BLOCK = 5000
#: Queries whose scores are held at once.
ROWS = 256
#: A vector is written to each list within this ratio of its nearest centroid's distance, up to ``COPIES``.
BORDER, COPIES = 1.05, 4
#: A query reads each list within this ratio.
REACH = 1.15


def list_count(vectors: int) -> int:
    """Number of lists: one for ``LIST`` vectors, but from 2.5 million vectors on only four times their root.

    So the centroids, which each worker keeps in memory, stay few, while neither their number nor the lists' length
    grows in proportion to the vectors.
    """
    return max(1, min(vectors // LIST, 4 * math.isqrt(vectors)))


def balanced_centroids(vectors: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Centroids of ``lists`` equal parts, cut in two again and again at the median between two centres."""
    rng = np.random.default_rng(seed)

    def cut(part: np.ndarray, lists: int) -> list[np.ndarray]:
        if lists == 1 or len(part) < 2:
            return [part.mean(axis=0)]
        centres, left = part[rng.choice(len(part), 2, replace=False)], lists // 2
        for _ in range(8):
            order = np.argsort(part @ (centres[1] - centres[0]) - (centres[1] @ centres[1] - centres[0] @ centres[0]) / 2)
            at = min(max(1, len(part) * left // lists), len(part) - 1)
            centres = np.stack([part[order[:at]].mean(axis=0), part[order[at:]].mean(axis=0)])
        return cut(part[order[:at]], left) + cut(part[order[at:]], lists - left)

    return np.stack(cut(vectors, lists))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Distances of each point to its own row of centroids."""
    return np.sqrt(((centroids - points[:, None, :]) ** 2).sum(axis=2))


@dataclass
class CentroidGraph:
    """Centroids linked to their nearest ones and to a few random ones, which keep the graph connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, near: int = 12, far: int = 4, seed: int = 0) -> CentroidGraph:
        n, squares = len(centroids), (centroids**2).sum(axis=1)
        blocks = [slice(start, start + 1000) for start in range(0, n, 1000)]
        closest = np.vstack([np.argsort(squares - 2 * centroids[rows] @ centroids.T, axis=1)[:, : near + 1] for rows in blocks])
        ring = (np.arange(n)[:, None] + 1) % n  # one cycle through all of them
        return cls(centroids, np.hstack([closest, ring, np.random.default_rng(seed).integers(0, n, (n, far))]))

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Per point the ``width`` nearest centroids found and their distances, nearest first.

        Each step follows the links of the nearest centroids not yet followed, until none is left.
        """
        n, rows = len(self.centroids), np.arange(len(points))[:, None]
        width = min(width, n)
        found = np.broadcast_to(np.linspace(0, n - 1, width).astype(int), (len(points), width)).copy()
        distance, followed = _distances(points, self.centroids[found]), np.zeros((len(points), n), bool)
        seen = np.zeros((len(points), n), bool)
        seen[rows, found] = True
        while True:
            waiting = np.where(followed[rows, found], np.inf, distance)
            nearest = np.argsort(waiting, axis=1)[:, :4]
            if not np.isfinite(waiting[rows, nearest]).any():
                order = np.argsort(distance, axis=1, kind="stable")
                return found[rows, order], distance[rows, order]
            followed[rows, found[rows, nearest]] = True
            new = np.sort(self.links[found[rows, nearest]].reshape(len(points), -1), axis=1)
            again = seen[rows, new]
            again[:, 1:] |= new[:, 1:] == new[:, :-1]
            seen[rows, new] = True
            to_new = np.where(again, np.inf, _distances(points, self.centroids[new]))
            found, distance = np.hstack([found, new]), np.hstack([distance, to_new])
            best = np.argpartition(distance, width - 1, axis=1)[:, :width]
            found, distance = found[rows, best], distance[rows, best]

    def within(self, points: np.ndarray, ratio: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per point the centroids within ``ratio`` of the nearest one's distance, and all that were looked at.

        The search widens for points that have more such centroids than it looked for.
        """
        width, left = 32, np.arange(len(points))
        out: list = [None] * len(points)
        while len(left):
            found, distance = self.search(points[left], width)
            chosen = distance <= ratio * distance[:, :1] + 1e-9
            more = chosen[:, -1] & (width < len(self.centroids))
            for i in np.flatnonzero(~more):
                out[left[i]] = (found[i][chosen[i]], found[i])
            left, width = left[more], width * 4
        return iter(out)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that gives them all the length ``longest``."""
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))[:, None]])


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, the shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for i, vector in enumerate(column):
        values = vector.values.to_numpy(zero_copy_only=False)
        out[i, : len(values)] = values
    return out


def _distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """``(vector, ids, class)``: each distinct usable vector once, with its ``k + 1`` smallest ids."""
    usable = "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable).distinct()
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(f"place <= {k + 1}")
    grouped = first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return grouped.withColumn("class", F.element_at("ids", 1))


FOUND = pa.list_(pa.struct([("minus", pa.float64()), ("vec_id", pa.int64())]))


def best_in_block(points: np.ndarray, ids: pa.ListArray, asked: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """``(query, found)``: for each vector of ``asked`` the ``k + 1`` ids in ``points`` with the largest products, ties by id."""
    if not len(points) or not len(asked):
        return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], FOUND)})
    first, flat = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
    parts = []
    for start in range(0, len(asked), ROWS):
        scores = asked[start : start + ROWS] @ points.T
        least = np.partition(scores, max(0, len(points) - k - 1), axis=1)[:, max(0, len(points) - k - 1)]
        # A little below the last one, since the products are not yet rounded as the final ones are.
        row, at = np.nonzero(scores >= (least - 1e-12 * np.abs(scores).max(axis=1))[:, None])
        exact = (points[at] * asked[start + row]).sum(axis=1)
        copies = np.diff(first)[at]
        row, exact = np.repeat(row + start, copies), np.repeat(exact, copies)
        found = flat[np.repeat(first[at] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
        order = np.lexsort([found, -exact, row])
        row = row[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) <= k
        parts.append((row[kept], -exact[order][kept], found[order][kept]))
    row, minus, found = (np.concatenate(part) for part in zip(*parts))
    offsets = np.searchsorted(row, np.arange(len(asked) + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(minus), pa.array(found)], ["minus", "vec_id"])
    return pa.table({"query": pa.array(queries, pa.int64()), "found": pa.ListArray.from_arrays(offsets, pairs)})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = REACH) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product for each query.

    Both tables hold ``vec_id`` and ``embedding``.  A query's own id is left out; ties go to the
    smaller id.  Vectors that are null, zero, or hold null or non-finite components take no part,
    and neither do rows without an id.  If vectors differ in length, missing components count as
    zero.  The centroids are fitted on a sample that grows with the root of their number at most; every vector is indexed.
    """
    classes = _distinct_vectors(vectors, k).checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    count, width, longest = classes.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    wanted = _distinct_vectors(queries, 0).select("vector", "class")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector"))
    if not count:
        empty = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], empty)
    width = max(width, queries.agg(F.max(F.size("embedding"))).first()[0] or 0)
    lists = list_count(count)
    sample = classes.select("vector", "class").orderBy(F.xxhash64("class"), "class").limit(max(SAMPLE, PER_LIST * lists)).select("vector").toArrow()
    graph = CentroidGraph.build(balanced_centroids(_lengthened(_matrix(sample["vector"], width), longest), lists))

    def to_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                points = _lengthened(_matrix(batch.column("vector"), width), longest)
                found, distance = (x[:, :COPIES] for x in graph.search(points, 2 * COPIES))
                close = distance <= BORDER * distance[:, :1] + 1e-9
                yield batch.append_column("lists", pa.array([x[y].tolist() for x, y in zip(found, close)], pa.list_(pa.int32())))

    posted = classes.mapInArrow(to_lists, "vector array<double>, ids array<long>, class long, lists array<int>")
    posted = posted.withColumn("list", F.explode("lists")).drop("lists").checkpoint()
    lengths = np.zeros(lists, int)
    for row in posted.groupBy("list").count().collect():
        lengths[row.list] = row["count"]

    def to_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                points = _matrix(batch.column("vector"), width)
                points *= longest / np.sqrt((points**2).sum(axis=1))[:, None]
                chosen = []
                for near, seen in graph.within(np.hstack([points, np.zeros((len(points), 1))]), reach):
                    # Lists that hold enough vectors for a full result, however close the first is.
                    enough = 1 + np.searchsorted(np.cumsum(lengths[seen]), 2 * (k + 1) * COPIES)
                    chosen.append((seen[:enough] if enough > len(near) else near).tolist())
                yield batch.append_column("lists", pa.array(chosen, pa.list_(pa.int32())))

    sent = wanted.mapInArrow(to_queries, "vector array<double>, class long, lists array<int>")
    sent = sent.select(F.col("class").alias("query"), "vector", F.explode("lists").alias("list")).checkpoint()
    loads = sent.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = loads.join(parts, "list").checkpoint()
    # Long lists and crowded ones are cut into blocks; every two blocks meet once.
    block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = posted.join(F.broadcast(sizes), "list").select("list", block("class", "blocks").alias("b"), every("query_blocks").alias("q"), "vector", "ids")
    right = sent.join(F.broadcast(sizes), "list").select("list", every("blocks").alias("b"), block("query", "query_blocks").alias("q"), "vector", "query")

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        points, asked = (_matrix(table["vector"].combine_chunks(), width) for table in (vectors, queries))
        return best_in_block(points, vectors["ids"].combine_chunks(), asked, queries["query"].to_numpy(), k)

    key = ["list", "b", "q"]
    met = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query long, found array<struct<minus:double,vec_id:long>>")
    # A vector lies in at most COPIES lists, so the first k + 1 different ones are among these.  Dropping repeats compares
    # each with each, so it comes last.
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, (k + 1) * COPIES)
    merged = F.slice(F.array_distinct(nearest), 1, k + 1)
    results = met.groupBy("query").agg(merged.alias("found"))
    answered = wanted.join(results, wanted["class"] == results["query"]).select("vector", "found")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(answered, "vector").select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.minus")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every one whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
