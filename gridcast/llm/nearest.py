"""Exact top-k search by inner product: tiles of queries times tiles of vectors.

Queries are broadcast in blocks of bounded size. Each task multiplies its vectors with them tile
by tile and keeps the best of each query; the lists of all tasks are then merged in two steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Components of all queries broadcast at once (8 bytes each).
BLOCK_COMPONENTS = 4_000_000
TILE_VECTORS, TILE_QUERIES = 4096, 512
#: Stands for the score of a query with itself, which is left out in the end.
LOWEST = -2.0**49
#: Lists that meet in one task in the first merging step.
FAN_IN = 32


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows, filled with zeros to ``width`` or cut there, where products end."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(sizes), width).astype(np.float64)
    out = np.zeros((len(sizes), width))
    for row, part in zip(out, np.split(flat, np.cumsum(sizes)[:-1])):
        row[:len(part)] = part[:width]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _select(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for a whole tile, whose columns stand in the order of their ``ids``."""
    if scores.shape[1] > k and np.abs(scores).max() < 2**50:
        keys = scores.astype(np.int64) * scores.shape[1] - np.arange(scores.shape[1])
        top = np.argpartition(keys, -k, axis=1)[:, -k:]
        return np.take_along_axis(scores, top, 1), ids[top]
    return _best(scores, np.broadcast_to(ids, scores.shape), k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``vectors`` with the highest inner product
    for each of ``queries``, ties to the smaller id; a query never finds its own id.

    Both have id long and vector array<double> of integral values without nulls. Of two vectors
    of unlike length the common part counts. Fewer than k others: all are returned.
    """
    queries = cut_lineage(queries)
    size = queries.agg(F.sum(F.size("vector")).alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = max(1, -(-(size.n or 0) // BLOCK_COMPONENTS))
    lists = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = rows.column("id").to_numpy()
        matrix = _matrix(rows.column("vector").combine_chunks(), size.width or 0) if len(ids) else np.zeros((0, 0))
        shared = queries.sparkSession.sparkContext.broadcast((ids, matrix))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, matrix = shared.value
            kept: list = [None] * -(-len(own) // TILE_QUERIES)
            for batch in batches:
                for lo in range(0, batch.num_rows, TILE_VECTORS):
                    tile = batch.slice(lo, TILE_VECTORS)
                    tile = tile.take(pc.sort_indices(tile.column("id")))
                    ids, part = tile.column("id").to_numpy(), _matrix(tile.column("vector"), matrix.shape[1])
                    for t in range(len(kept)):
                        asked = slice(t * TILE_QUERIES, (t + 1) * TILE_QUERIES)
                        scores = matrix[asked] @ part.T
                        scores[own[asked, None] == ids] = LOWEST
                        found = _select(scores, ids, k)
                        kept[t] = _best(*map(np.hstack, zip(kept[t], found)), k) if kept[t] else found
            for t, best in enumerate(kept):
                if best:
                    asked = np.repeat(own[t * TILE_QUERIES:(t + 1) * TILE_QUERIES], best[0].shape[1])
                    scores, found = best[0].ravel(), best[1].ravel()
                    real = asked != found
                    yield pa.RecordBatch.from_arrays([pa.array(x[real]) for x in (asked, found, scores.astype(np.int64))], ["query_id", "id", "score"])

        lists.append(vectors.mapInArrow(scan, "query_id long, id long, score long"))
    merged = reduce(DataFrame.union, lists).withColumn("part", F.floor(F.spark_partition_id() / FAN_IN))
    best = [F.desc("score"), F.asc("id")]
    for keys in (["query_id", "part"], ["query_id"]):
        merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, on components in steps of 1/64."""
    prepare(spark)
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    found = top_k(vectors.where("id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
