"""Exact top-k search by inner product: tiled matrix products and merged top lists.

Queries and rows are packed into tiles. Each pair of a query tile and a row tile
is one matrix product, of which only the best k rows per query go on. A task
merges the lists of its tiles, and a last step merges those of the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from schedule_analytics.session import ship_package

TILE_ROWS = 2048
TILES_PER_TASK = 8
SCALE = 256


def _usable(vector: str) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _tiles(rows: DataFrame, n_tiles: Column) -> DataFrame:
    """Pack (id, vector) into tiles: (dim, tile, ids, vectors), the components end to end."""
    placed = rows.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), n_tiles).alias("tile"), "id", "vector")
    packed = placed.groupBy("dim", "tile").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("rows"))
    return packed.select("dim", "tile", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors"))


def _matrix(values: pa.ListScalar, count: int) -> np.ndarray:
    """floor(SCALE * x) of the tile's components, a row for each of ``count`` vectors."""
    numbers = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(numbers * SCALE).reshape(count, len(numbers) // count)


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; float products are exact while every sum stays below 2**53."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of each line's k highest scores; of equal scores, the smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        line, place = np.nonzero(scores >= least[:, None])
    else:
        line, place = np.nonzero(np.ones_like(scores, dtype=bool))
    order = np.lexsort((ids[place], -scores[line, place], line))
    line, place = line[order], place[order]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    return line[rank < k], place[rank < k]


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """The k rows with the highest inner product for each query: (query_id, rank, id_col, score).

    Components count as floor(256 * x). Ties go to the smaller id. A query is
    not compared with rows of its own id, nor with vectors of another length;
    vectors that are null or hold null, NaN or infinite components take no part.
    ``queries`` has distinct ids; a repeated row of ``rows`` can appear twice.
    """
    ship_package(rows.sparkSession)
    pick = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    usable = _usable(vector_col) & F.col(id_col).isNotNull()
    rows, queries = rows.where(usable).select(*pick), queries.where(usable).select(*pick)
    row_tiles = -(-rows.count() // tile_rows) or 1
    query_tiles = -(-queries.count() // tile_rows) or 1
    # Row tiles are dealt over the groups; every query tile meets each group once.
    groups = -(-row_tiles // TILES_PER_TASK)
    right = _tiles(rows, F.lit(row_tiles)).select(
        "dim", F.pmod("tile", F.lit(groups)).alias("part"), "ids", "vectors",
        F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))).alias("query_tile"),
    )
    left = _tiles(queries, F.lit(query_tiles)).select(
        "dim", F.col("tile").cast("int").alias("query_tile"), F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
    )
    pairs = right.join(left, ["dim", "query_tile", "part"]).select("query_ids", "query_vectors", "ids", "vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[int, int]]] = {}
        for batch in batches:
            for query_ids, query_vectors, ids, vectors in zip(*batch.columns):
                mine, theirs = (np.array(x.values.to_numpy()) for x in (query_ids, ids))
                scores = _products(_matrix(query_vectors, len(mine)), _matrix(vectors, len(theirs)))
                # One more than k, since the query itself may be among them.
                line, place = _best(scores, theirs, k + np.bincount(np.searchsorted(theirs, theirs)).max())
                apart = mine[line] != theirs[place]
                line, place = line[apart], place[apart]
                for q, s, i in zip(mine[line].tolist(), scores[line, place].tolist(), theirs[place].tolist()):
                    found.setdefault(q, []).append((-s, i))
            found = {q: sorted(best)[:k] for q, best in found.items()}
        lists = [(q, i, -s) for q, best in found.items() for s, i in best]
        if lists:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*lists)], names=["q", "id", "s"])

    merged = pairs.mapInArrow(run, "q long, id long, s long")
    rank = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("s"), "id")).alias("rank")
    return (
        merged.select("q", rank, "id", "s")
        .where(F.col("rank") <= k)
        .select(F.col("q").alias("query_id"), "rank", F.col("id").alias(id_col), F.col("s").alias("score"))
    )
