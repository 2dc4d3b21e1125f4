"""Exact nearest neighbours by a block matrix join.

Vectors are quantised to int8, each with its own scale, and what the rounding
loses is kept as one length per vector.  The product of a tile of queries with
a tile of vectors then bounds every distance from both sides (triangle
inequality).  Only pairs whose lower bound is within a query's worst distance
so far are computed again from the original vectors.  A task keeps one heap
per query over all its tiles, and the heaps of all tasks are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: One task joins a block of queries with a share of the vectors, in tiles.
QUERY_BLOCK = 4096
VECTOR_SHARE = 32_768
TILE = 1024


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each vector, and the length of what rounding loses."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    return codes, scale, np.sqrt(((vectors - codes * scale) ** 2).sum(axis=1))


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> list[tuple[int, int, float]]:
    """The ``count`` vectors nearest to each query: (query id, id, Euclidean distance), in no order.

    ``ids`` ascend; of several vectors with one id the nearest counts.
    """
    leading = np.diff(ids, prepend=ids[:1] - 1) != 0
    q_codes, q_scale, q_lost = _quantised(queries)
    q_squares = ((q_codes * q_scale) ** 2).sum(axis=1)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    worst = np.full(len(query_ids), np.inf)
    for i in range(0, len(ids), TILE):
        own_ids, tile = ids[i : i + TILE], vectors[i : i + TILE]
        codes, scale, lost = _quantised(tile)
        squares = ((codes * scale) ** 2).sum(axis=1)
        # float32 holds sums of int8 products exactly up to 1,040 dimensions.
        products = q_codes.astype(np.float32) @ codes.astype(np.float32).T
        total = q_squares[:, None] + squares
        about = np.sqrt(np.maximum(total - 2 * products * (q_scale * scale.T), 0))
        slack = q_lost[:, None] + lost + 1e-5 * np.sqrt(total)
        other = query_ids[:, None] != own_ids
        if len(own_ids) >= count and np.isinf(worst).any():
            # `count` different ids lie no farther than this.
            farthest = np.where(other & leading[i : i + TILE], about + slack, np.inf)
            worst = np.minimum(worst, np.partition(farthest, count - 1, axis=1)[:, count - 1])
        rows, columns = np.nonzero((about - slack <= worst[:, None]) & other)
        for j in range(0, len(rows), TILE * 16):
            q, v = rows[j : j + TILE * 16], columns[j : j + TILE * 16]
            exact = np.sqrt(((tile[v] - queries[q]) ** 2).sum(axis=1))
            for row, entry in zip(q.tolist(), zip((-exact).tolist(), (-own_ids[v]).tolist())):
                heap = heaps[row]
                if len(heap) == count and entry <= heap[0]:
                    continue
                same = next((k for k, held in enumerate(heap) if held[1] == entry[1]), None)
                if same is not None:
                    heap[same] = max(heap[same], entry)
                    heapq.heapify(heap)
                elif len(heap) < count:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heapreplace(heap, entry)
        worst = np.array([min(w, -heap[0][0]) if len(heap) == count else w for w, heap in zip(worst.tolist(), heaps)])
    return [(q, -v, -d) for q, heap in zip(query_ids.tolist(), heaps) for d, v in heap]


def _join_block(count: int) -> Callable[[pa.Table], pa.Table]:
    def side(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("embedding").combine_chunks()
        values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
        return table.column("vec_id").to_numpy(), values.flatten().to_numpy().reshape(len(table), -1)

    def run(table: pa.Table) -> pa.Table:
        asked, offered = table.filter(table.column("asks")), table.filter(pc.invert(table.column("asks"))).sort_by("vec_id")
        rows = nearest(*side(asked), *side(offered), count) if len(asked) and len(offered) else []
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()), "vec_id": pa.array([r[1] for r in rows], pa.int64()),
                         "score": pa.array([r[2] for r in rows], pa.float64())})

    return run


def _merged(count: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(found: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(count, zip(found["score"].tolist(), found["vec_id"].tolist()))
        return pd.DataFrame({"query_id": found["query_id"].iloc[0], "rank": range(1, len(best) + 1), "vec_id": [v for _, v in best], "score": [s for s, _ in best]})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest other vectors of every row that ``is_query`` selects: query_id, rank, vec_id, score.

    ``vectors`` needs vec_id and embedding.  The score is the Euclidean
    distance in double precision; ties go to the smaller vec_id.  Rows take
    no part if vec_id is null, or if the vector is null, empty, zero or holds a
    null or non-finite number.  Vectors of another length, and rows with the
    query's own vec_id, are no neighbours.  A query that has no neighbour has
    no row.  Repeated rows count once; if rows with one vec_id differ, the
    smallest vector asks, and the nearest one is found.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("dimensions"), is_query.alias("asks")).distinct()
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, shares = max(1, -(-asked // QUERY_BLOCK)), max(1, -(-total // VECTOR_SHARE))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asking = usable.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select("vec_id", "embedding", F.size("embedding").alias("dimensions"), F.lit(True).alias("asks"))
    queries = asking.withColumn("block", place(blocks)).withColumn("share", every(shares))
    offered = usable.withColumn("asks", F.lit(False)).withColumn("share", place(shares)).withColumn("block", every(blocks))
    found = queries.unionByName(offered).groupBy("dimensions", "block", "share").applyInArrow(_join_block(count), "query_id long, vec_id long, score double")
    return found.groupBy("query_id").applyInPandas(_merged(count), "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
