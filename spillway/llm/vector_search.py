"""Exact search for the vectors with the largest inner products.

Every vector gets one more component that makes all of them equally long.  The
larger an inner product with a query, the smaller is then the distance to it,
so distances to a few pivots bound inner products.  The index keeps each vector
under its nearest pivot, ordered by distance, which makes every stretch of it a
ring (annulus) around that pivot.  By the triangle inequality a ring
holds nothing better than what a query already has, if the query lies too far inside or
outside; only the other rings are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import read_table, run_dir

PIVOTS = 32
SAMPLE = 2048  # vectors that give the pivots and each query's first bound
GROUP = 4096  # index vectors, and queries, that one task compares
RING = 512


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def whole_vectors(table: DataFrame, scale: int = 64, kept: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, the columns in ``kept``, and the components of ``embedding`` times ``scale``, rounded down, as ``vector``.

    Left out are vectors that are null or empty, or hold a null or a non-finite component, and rows with a null
    among the other columns.  Of rows with the same id, one counts: the smallest by the columns in that order.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound).select(
        "vec_id", *kept, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    return (vectors.dropna(subset=["vec_id", *kept]).groupBy("vec_id").agg(F.min(F.struct(*kept, "vector")).alias("row"))
            .select("vec_id", "row.*"))


class Pivots:
    """Pivots and a sample of the vectors, all lengthened to the longest vector's length."""

    def __init__(self, ids: list[int], vectors: list[list[int]], width: int, longest: float):
        self.ids, self.width, self.longest = np.array(ids, np.int64), width, longest
        self.sample = np.array(vectors, np.float64).reshape(-1, width)
        self.points = self.lengthened(self.sample[:PIVOTS])

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest - (vectors ** 2).sum(1), 0)
        return np.hstack((vectors, np.sqrt(rest)[:, None]))

    def distances(self, points: np.ndarray) -> np.ndarray:
        square = (points ** 2).sum(1)[:, None] + (self.points ** 2).sum(1) - 2 * points @ self.points.T
        return np.sqrt(np.maximum(square, 0))

    def first_bounds(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """A score that each query's ``k`` best surely reach, from the sample."""
        if len(self.ids) <= k:
            return np.full(len(ids), -np.inf)
        scores = queries @ self.sample.T
        scores[ids[:, None] == self.ids] = -np.inf
        return np.partition(scores, -k, axis=1)[:, -k]


def search_group(ids, vectors, cells, distances, query_ids, queries, pivots: Pivots, k: int, ring: int):
    """The ``k`` best of some index vectors for each query: ids and scores, -inf where there are fewer.

    Ties go to the smaller id.
    """
    order = np.lexsort((distances, cells))
    ids, vectors, cells, distances = ids[order], vectors[order], cells[order], distances[order]
    from_pivots = pivots.distances(np.hstack((queries, np.zeros((len(queries), 1)))))
    lengths = (queries ** 2).sum(1)
    bounds = pivots.first_bounds(query_ids, queries, k)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    edges = np.flatnonzero(np.diff(cells)) + 1
    rings = [(a + i, min(a + i + ring, b)) for a, b in zip(np.append(0, edges), np.append(edges, len(ids)))
             for i in range(0, b - a, ring)]
    for first, last in rings:
        away = from_pivots[:, cells[first]]
        gap = np.maximum(np.maximum(away - distances[last - 1], distances[first] - away) - 1e-6 * (1 + away), 0)
        some = np.flatnonzero((lengths + pivots.longest - gap ** 2) / 2 + 0.5 >= bounds)
        if not len(some):
            continue
        own = np.argsort(ids[first:last], kind="stable")
        own_ids = ids[first:last][own]
        scores = queries[some] @ vectors[first:last][own].T
        scores[query_ids[some][:, None] == own_ids] = -np.inf
        scores = np.hstack((best[some], scores))
        both = np.hstack((best_ids[some], np.broadcast_to(own_ids, (len(some), len(own_ids)))))
        least = np.partition(scores, -k, axis=1)[:, -k]
        for row, (s, i, low) in enumerate(zip(scores, both, least)):
            near = np.flatnonzero(s >= low)
            near = near[np.lexsort((i[near], -s[near]))[:k]]
            best[some[row]], best_ids[some[row]] = s[near], i[near]
        bounds[some] = np.maximum(bounds[some], best[some, -1])
    return best_ids, best


def build_index(vectors: DataFrame, folder: str) -> tuple[DataFrame, Pivots | None]:
    """Write the index of ``vectors(vec_id, vector)`` below ``folder``: every vector with its pivot and distance.

    Vectors are dealt out by pivot, distance and id, so that even many equal vectors spread over all groups.
    Shorter vectors count as if zeros followed.
    """
    spark = vectors.sparkSession
    facts = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("longest")).first()
    if not facts.n:
        return vectors, None
    vectors = vectors.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), facts.width - F.size("vector")))
                             .alias("vector"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    pivots = Pivots([r.vec_id for r in sample], [r.vector for r in sample], facts.width, facts.longest)

    def locate(batches):
        for batch in batches:
            away = pivots.distances(pivots.lengthened(_matrix(batch.column(1), pivots.width)))
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell])],
                names=["vec_id", "vector", "cell", "distance"])

    (vectors.mapInArrow(locate, "vec_id long, vector array<long>, cell int, distance double")
     .repartitionByRange(-(-facts.n // GROUP), "cell", "distance", "vec_id")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index"), pivots


def nearest(index: DataFrame, pivots: Pivots | None, queries: DataFrame, k: int,
            ring: int = RING) -> DataFrame:
    """For each of ``queries``, a part of the index by ``vec_id``, the ``k`` vectors with the largest inner products.

    Returns ``query_id, rank, vec_id, score``; a query is not its own result, and
    ties go to the smaller id.  Queries and index meet in groups of bounded size;
    ``ring`` is the most vectors that are compared at once.
    """
    schema = "query_id long, vec_id long, score long"
    if pivots is None:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    parts = index.agg(F.max("part")).first()[0] + 1
    blocks = 1 + queries.count() // GROUP

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query_ids = right["vec_id"].to_numpy()
        found, scores = search_group(
            left["vec_id"].to_numpy(), _matrix(left["vector"], pivots.width), left["cell"].to_numpy(), left["distance"].to_numpy(),
            query_ids, _matrix(right["vector"], pivots.width), pivots, k, ring)
        some = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(query_ids, k)[some.ravel()], "vec_id": found[some],
                         "score": scores[some].astype(np.int64)})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = index.select("vec_id", "vector", "cell", "distance", "part", every(blocks).alias("block"))
    asking = (queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
              .select("*", every(parts).alias("part")))
    found = asked.groupBy("part", "block").cogroup(asking.groupBy("part", "block")).applyInArrow(search, schema)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner products."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    index, pivots = build_index(vectors, run_dir(spark, "vector_search"))
    return nearest(index, pivots, index.filter("vec_id % 20 = 0"), 20)
