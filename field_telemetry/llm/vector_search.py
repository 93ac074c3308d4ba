"""Exact search for the largest inner products by distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry.llm.tables import staged, table

# Blocks of the index; their rings, a few numbers each, are sent to every task.
MAX_BLOCKS = 16_384
BLOCK_ROWS = 4_096
# Rows of a block that share one ring, the unit of pruning.
RING_ROWS = 512
# Queries that search a block together.
QUERY_ROWS = 16_384


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Pivots:
    """Distances in a space where the largest inner product is the smallest distance.

    Each vector gets one more coordinate that lifts all to the same length
    ``limit``; a query gets 0 there. Then distance² = limit² + |query|² - 2 * product,
    and the triangle inequality through a pivot bounds the product.
    """

    def __init__(self, vectors: np.ndarray, limit: float) -> None:
        self.vectors, self.limit = vectors, limit
        self.lift = np.sqrt(np.maximum(limit - (vectors**2).sum(1), 0))

    def rows(self, x: np.ndarray) -> np.ndarray:
        lift = np.sqrt(np.maximum(self.limit - (x**2).sum(1), 0))
        return np.sqrt(np.maximum(2 * self.limit - 2 * (x @ self.vectors.T + np.outer(lift, self.lift)), 0))

    def queries(self, q: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.limit + (q**2).sum(1)[:, None] - 2 * q @ self.vectors.T, 0))

    def bound(self, q: np.ndarray, distance: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest product that a query can have in a ring from ``low`` to ``high`` around a pivot."""
        apart = np.maximum(np.maximum(low - distance, distance - high), 0)
        square = self.limit + (q**2).sum(1)
        square = square[:, None] if apart.ndim == 2 else square
        return (square - apart**2) / 2 + 1e-6 * (1 + square)  # room for rounding


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    of = query[order]
    rank = np.arange(len(of)) - np.searchsorted(of, of)
    return order[rank < k]


def _key(pivots: Pivots, width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = pivots.rows(_matrix(batch.column(1), width))
                nearest = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(away)), nearest])],
                    names=["vec_id", "vector", "pivot", "distance"])
    return read


def _choose(pivots: Pivots, width: int, rings: np.ndarray, first: bool):
    """The blocks that a query has to search: the most promising one first, then all that can still matter."""
    block, pivot, low, high = rings[:, 0].astype(int), rings[:, 1].astype(int), rings[:, 2], rings[:, 3]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                q = _matrix(some.column(1), width)
                bound = pivots.bound(q, pivots.queries(q)[:, pivot], low, high)
                if first:
                    row, to = np.arange(len(q)), block[bound.argmax(1)]
                else:
                    least, home = (np.asarray(some.column(i).to_numpy(zero_copy_only=False)) for i in (2, 3))
                    row, ring = np.nonzero((bound >= least[:, None]) & (block[None, :] != home[:, None]))
                    row, to = np.unique(np.stack([row, block[ring]]), axis=1)
                taken = some.take(pa.array(row))
                least = taken.column(2) if not first else pa.array(np.full(len(row), -np.inf))
                yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), least, pa.array(to, pa.int32())],
                                                 names=["query_id", "query", "least", "block"])
    return read


def _search(pivots: Pivots, k: int):
    """Searches one block for its queries, ring by ring, leaving out rings that cannot beat what was found."""
    def read(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros(0, int), np.zeros(0, "i8"), np.zeros(0)]
        if len(rows) and len(asked):
            rows = rows.sort_values(["pivot", "distance", "vec_id"])
            x, ids = np.stack(rows["vector"].to_numpy()), rows["vec_id"].to_numpy()
            pivot, distance = rows["pivot"].to_numpy(), rows["distance"].to_numpy()
            q, own, least = np.stack(asked["query"].to_numpy()), asked["query_id"].to_numpy(), asked["least"].to_numpy().copy()
            away = pivots.queries(q)
            edges = np.unique(np.concatenate([np.arange(0, len(x), RING_ROWS), np.nonzero(np.diff(pivot))[0] + 1, [len(x)]]))
            for a, b in zip(edges, edges[1:]):
                able = np.nonzero(pivots.bound(q, away[:, pivot[a]], distance[a], distance[b - 1]) >= least)[0]
                scores = q[able] @ x[a:b].T
                row, column = np.nonzero((scores >= least[able][:, None]) & (own[able][:, None] != ids[a:b]))
                found = [np.concatenate(pair) for pair in zip(found, (able[row], ids[a:b][column], scores[row, column]))]
                best = _best(*found, k)
                found = [part[best] for part in found]
                full = np.bincount(found[0], minlength=len(q)) == k
                lowest = np.full(len(q), np.inf)
                np.minimum.at(lowest, found[0], found[2])
                least = np.where(full, np.maximum(least, lowest), least)
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[found[0]], "vec_id": found[1], "score": found[2]})
    return read


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = 32) -> DataFrame:
    """Each query's ``k`` largest inner products among ``vectors``, its own id left out.

    Both have ``vec_id`` (long) and ``vector`` (array<double> without nulls).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query has fewer rows if there are fewer vectors.
    Shorter vectors are filled up with zeros.

    The index sorts vectors by nearest pivot and distance to it, in blocks of
    even size, so that no pivot's share matters. A query searches its most
    promising block first; then every block whose rings can, by the triangle
    inequality, hold a larger product than its ``k``-th so far. Products are
    exact as long as they stay below 2^53.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x)
    n, width, limit = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    width = max(width or 0, 1)
    fill = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width).alias("vector")
    rows = vectors.select("vec_id", fill).filter("vec_id is not null")
    middle = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toArrow()["vector"].combine_chunks()
    pivots = Pivots(_matrix(middle, width), limit or 0.0)

    blocks = min(-(-n // BLOCK_ROWS) or 1, MAX_BLOCKS)
    index = staged(rows.mapInArrow(_key(pivots, width), "vec_id long, vector array<double>, pivot int, distance double")
                   .repartitionByRange(blocks, "pivot", "distance", "vec_id")
                   .withColumn("block", F.spark_partition_id()), "vector-index")
    rings = np.array(index.groupBy("block", "pivot").agg(F.min("distance"), F.max("distance")).collect(), float).reshape(-1, 4)

    asked = queries.select(F.col("vec_id").alias("query_id"), fill.alias("query")).dropna().dropDuplicates(["query_id"])
    parts = -(-asked.count() // QUERY_ROWS) or 1
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")

    def search(chosen: DataFrame) -> DataFrame:
        chosen = chosen.withColumn("part", part)
        stored = index.join(chosen.select("block", "part").distinct().toDF("block", "part"), "block")  # blocks go only where they are asked for
        return (stored.groupBy("block", "part").cogroup(chosen.groupBy("block", "part"))
                .applyInPandas(_search(pivots, k), "query_id long, vec_id long, score double"))

    columns = "query_id long, query array<double>, least double, block int"
    home = staged(asked.mapInArrow(_choose(pivots, width, rings, True), columns), "vector-queries")
    found = staged(search(home), "vector-found")
    least = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("lowest"))
    open_ = home.join(least, "query_id", "left").select(
        "query_id", "query", F.coalesce("lowest", F.lit(float("-inf"))).alias("least"), "block")
    others = search(staged(open_.mapInArrow(_choose(pivots, width, rings, False), columns), "vector-queries"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.unionByName(others).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer products of every fiftieth embedding with all others.

    Components x count as floor(256 * x). Embeddings that are null or hold a
    null, infinite or undefined component take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").filter(usable).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    found = largest_products(vectors, vectors.filter("vec_id % 50 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))
