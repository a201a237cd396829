"""Exact search for the vectors of highest inner product, block by block.

Each component counts as a term, its rounded value as the term's weight. Vectors are put in an order
in which similar ones follow each other, and cut into ranges: the blocks. A query's weights times the
greatest and least weight that a block has of each term bound every score within the block. A query
takes the blocks by that bound, highest first, scores all vectors of a block at once, and stops when
the bound falls below its kth score. Vectors without any structure leave the bounds wide: then every
block is scored, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from ..operators.ordering import top_n
from .tasks import stored

#: Parts of one that a component is rounded down to.
STEPS = 64
NEIGHBOURS = 20
#: Vectors of a block, and blocks that a task holds at a time.
BLOCK = 256
BLOCKS_AT_ONCE = 64
#: Components of the queries that are sent to every task at a time.
QUERY_COMPONENTS = 1 << 20
#: The least number of vectors worth a task of their own.
TASK_VECTORS = 4096


def _whole_vectors(vectors: DataFrame, name: str, values: str) -> DataFrame:
    """(id, weights): one vector of whole numbers for each id, vectors with gaps left out."""
    finite = f"forall({values}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    whole = vectors.filter(f"{name} is not null and {values} is not null and {finite}").select(
        F.col(name).cast("long").alias("id"), F.expr(f"transform({values}, x -> floor({STEPS}D * x))").alias("weights")
    )
    return whole.groupBy("id").agg(F.max("weights").alias("weights"))


def _matrix(column: pa.Array, dims: int, exact: bool) -> np.ndarray:
    """The weights as rows; shorter vectors end in zeros. Too large products need Python's numbers."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return out.astype(np.float64 if exact else object)


def _products(queries: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Inner products, those beyond a long as the nearest long."""
    products = queries @ weights.T
    return products if products.dtype == np.float64 else np.clip(products, -(2**63), 2**63 - 1)


class _Best:
    """The k highest scores of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, k: int):
        self.queries, self.weights = ids, weights
        self.scores = np.full((len(ids), k), -np.inf, weights.dtype)
        self.ids = np.zeros((len(ids), k), np.int64)

    def add(self, rows: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> None:
        """Scores a block for the queries in `rows`."""
        scores = _products(self.weights[rows], weights)
        scores[self.queries[rows][:, None] == ids] = -np.inf
        better = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[better], np.hstack((self.scores[rows[better]], scores[better]))
        names = np.hstack((self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))))
        first = np.lexsort((names, -scores))[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, first, 1)
        self.ids[rows] = np.take_along_axis(names, first, 1)

    def search(self, ids: np.ndarray, weights: np.ndarray) -> None:
        """Takes in a run of blocks, each query in the order of its bounds."""
        starts = np.arange(0, len(ids), BLOCK)
        high, low = np.maximum.reduceat(weights, starts), np.minimum.reduceat(weights, starts)
        positive, negative = np.maximum(self.weights, 0), np.minimum(self.weights, 0)
        bounds = _products(np.hstack((positive, negative)), np.hstack((high, low)))
        order = np.argsort(-bounds, axis=1, kind="stable")
        for turn in range(len(starts)):
            block = order[:, turn]
            going = np.flatnonzero(bounds[np.arange(len(block)), block] >= self.scores[:, -1])
            if not len(going):
                return
            for one in np.unique(block[going]):
                at = slice(starts[one], starts[one] + BLOCK)
                self.add(going[block[going] == one], ids[at], weights[at])


def _top_of_tasks(vectors: DataFrame, queries: pa.Table, dims: int, exact: bool, k: int) -> DataFrame:
    """(query_id, vec_id, score): each task's k best vectors of each query."""
    sent = vectors.sparkSession.sparkContext.broadcast((queries["id"].to_numpy(), queries["weights"].combine_chunks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = sent.value
        best = _Best(names, _matrix(weights, dims, exact), k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK * BLOCKS_AT_ONCE):
                part = batch.slice(at, BLOCK * BLOCKS_AT_ONCE)
                best.search(part["id"].to_numpy(), _matrix(part["weights"], dims, exact))
        query, place = np.nonzero(best.scores > -np.inf)
        columns = [names[query], best.ids[query, place], best.scores[query, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, name: str = "vec_id", values: str = "embedding"
) -> DataFrame:
    """For each query the k other vectors of highest inner product: (query_id, rank, vec_id, score).

    Queries are the vectors whose id, as column `id`, meets `is_query`; ranks start at 1, and ties go
    to the smaller id. Components are rounded down to 1/64 and counted in that unit. Vectors take no
    part if they or their id are null or a component is null or not finite; shorter vectors end in
    zeros, also empty ones. Of several vectors with one id the greatest counts. A score that a long
    cannot hold becomes the nearest long. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = stored(_whole_vectors(vectors, name, values))
    sizes = whole.agg(
        F.count("*").alias("n"), F.count_if(is_query).alias("queries"), F.max(F.size("weights")).alias("dims"),
        F.max(F.expr("aggregate(weights, 0D, (most, x) -> greatest(most, abs(double(x))))")).alias("most"),
    ).first()
    if not sizes.queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims = max(sizes.dims, 1)
    exact = dims * sizes.most**2 < 2**53
    tasks = min(-(-sizes.n // TASK_VECTORS), spark.sparkContext.defaultParallelism)
    similar = [F.expr("array_position(weights, array_max(weights))"), F.expr("array_position(weights, array_min(weights))")]
    ordered = stored(whole.repartitionByRange(tasks, *similar, "weights", "id").sortWithinPartitions(*similar, "weights", "id"))

    parts = -(-sizes.queries * dims // QUERY_COMPONENTS)
    found = None
    for part in range(parts):
        queries = whole.filter(is_query & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).toArrow()
        if queries.num_rows:
            best = top_n(
                _top_of_tasks(ordered, queries, dims, exact, k), ["query_id"], [F.desc("score"), F.asc("vec_id")], k
            ).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
            best = stored(best) if parts > 1 else best
            found = best if found is None else found.unionByName(best)
    return found


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("id") % 20 == 0)
