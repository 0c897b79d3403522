"""Approximate nearest neighbours with a permutation index.

Each vector is represented by its nearest pivots in order of distance, and posted in the inverted files of those
pivots with the place each takes. Two vectors are near where the same pivots take similar places: the files of a
query's pivots add up to the footrule distance of the two orders. The vectors that come first by it are
ranked again by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatewatch.llm.staging import map_batches, stage

PIVOTS = 256
PLACES = 64
#: Vectors from which the pivots are drawn, chosen by a hash.
PIVOT_SAMPLE = 4096
#: Share of a block of vectors that is ranked again by distance, and the least number.
RERANKED, LEAST_RERANKED = 0.1, 200
#: Vectors of a block, which has inverted files of its own, and queries sent to all blocks at once.
BLOCK, QUERIES = 20_000, 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(_distances(vectors, pivots), axis=1, kind="stable")[:, :PLACES]


def choose_pivots(vectors: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the vectors, each as far as possible from those before it among 16 drawn at random."""
    rng, chosen = np.random.default_rng(1), [0]
    while len(chosen) < min(PIVOTS, len(vectors)):
        drawn = rng.integers(0, len(vectors), 16)
        chosen.append(int(drawn[_distances(vectors[drawn], vectors[chosen]).min(1).argmax()]))
    return vectors[chosen]


def search_block(vectors: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ``k`` nearest vectors found in a block, with ties of the last, and their distances."""
    order, wanted = places(vectors, pivots), places(queries, pivots)
    n, width = order.shape
    by = np.argsort(order.ravel(), kind="stable")
    begins = np.searchsorted(order.ravel()[by], np.arange(len(pivots) + 1))
    posted, place = by // width, by % width
    most = max(LEAST_RERANKED, int(RERANKED * n))
    for q, own in zip(queries, wanted, strict=True):
        # Footrule distance, less what two orders without a common pivot have.
        apart = np.zeros(n)
        for at, pivot in enumerate(own.tolist()):
            file = slice(begins[pivot], begins[pivot + 1])
            apart[posted[file]] -= (width - at) + (width - place[file]) - np.abs(at - place[file])
        near = np.flatnonzero(apart <= np.partition(apart, most - 1)[most - 1]) if n > most else np.arange(n)
        exact = np.sqrt(((vectors[near] - q) ** 2).sum(1))
        if len(near) > k:
            best = exact <= np.partition(exact, k - 1)[k - 1]
            near, exact = near[best], exact[best]
        yield near, exact


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query, other than itself, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance;
    ties go to the smaller ``vec_id``. Vectors that are null, empty, zero, or hold a null or non-finite component take no
    part, nor do those whose length is not the most common one, or rows without an id. Of repeated ids with different
    vectors each is searched for. Equal vectors are indexed once, with their ``k + 1`` smallest ids, as no query needs more.
    """
    spark = vectors.sparkSession
    value = F.col("embedding")

    def sound(rows: DataFrame) -> DataFrame:
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding")).where(
            value.isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(value, lambda x: x != 0)).distinct()

    rows = sound(vectors)
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], schema)
    rows, asked = (x.where(F.size("embedding") == size["size"]) for x in (rows, sound(queries)))
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = stage(rows.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    drawn = points.select("embedding").orderBy(F.xxhash64("embedding")).limit(PIVOT_SAMPLE).collect()
    pivots = choose_pivots(np.array([r["embedding"] for r in drawn]))
    asked = stage(asked.withColumn("part", F.xxhash64("vec_id")), "queries")
    blocks = -(-asked.count() // QUERIES)
    parts = []
    for b in range(blocks):
        block = asked.where(F.pmod("part", F.lit(blocks)) == b).collect()
        sent = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in block]), np.array([r["embedding"] for r in block])))

        def read(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, wanted = sent.value
            for whole in _blocks(batches):
                own = _matrix(whole.column("embedding").combine_chunks())
                names = whole.column("ids").combine_chunks()
                for query, (near, apart) in zip(ids.tolist(), search_block(own, wanted, pivots, k + 1), strict=True):
                    yield pa.RecordBatch.from_arrays([pa.array([query] * len(near), pa.int64()), names.take(pa.array(near)), pa.array(apart)],
                                                     ["query_id", "ids", "score"])

        parts.append(map_batches(points, read, "query_id long, ids array<long>, score double"))
    if not parts:
        return spark.createDataFrame([], schema)
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
