"""Exact top-k search by inner product with MaxScore.

Vectors are quantised to integers. Their dimensions are the terms of a query: an upper bound of what each can add to a
score is known per shard. Terms are ordered by that bound; those at the end whose bounds together can't lift a vector
past the k-th best score so far are non-essential. The others, the essential terms, are traversed for every vector of
the shard; the rest are probed one group at a time, only for the vectors that can still compete. Query blocks meet every
shard once, and the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import read_table

SCALE = 64
TOP = 20
QUERY_EVERY = 20
SHARD_ROWS = 8192
QUERY_ROWS = 1024
# Terms probed between two looks at which vectors still compete.
_PROBE = 8


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ``top`` highest scores of a shard, its own id left out; ties go to smaller ids.

    Rows of ``queries`` and ``vectors`` are integer vectors in float64, which holds their products exactly; ``ids`` rise.
    Yields query id, vector ids and scores.
    """
    terms = np.ascontiguousarray(vectors.T)
    high, low = terms.max(axis=1), terms.min(axis=1)
    probe = min(len(ids), 4 * top + 1)
    for query, own in zip(queries, query_ids):
        bounds = np.maximum(query * high, query * low)
        # Terms whose contributions vary most come first; the rest have to lift a vector by at most ``left``.
        order = np.argsort(np.minimum(query * high, query * low) - bounds, kind="stable")
        left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)
        sample = np.sort((vectors[:probe] @ query)[ids[:probe] != own])
        floor = sample[-top] if len(sample) >= top else -np.inf
        essential = min(int(np.searchsorted(-left, -floor, side="right")), len(order))
        scores = query[order[:essential]] @ terms[order[:essential]]
        rows = np.arange(len(ids))
        for at in range(essential, len(order), _PROBE):
            alive = scores + left[at] >= floor
            if not alive.all():
                rows, scores = rows[alive], scores[alive]
            part = order[at : at + _PROBE]
            scores = scores + query[part] @ (terms[part][:, rows] if len(rows) < len(ids) else terms[part])
        other = ids[rows] != own
        rows, scores = rows[other], scores[other]
        if len(rows) > top:
            least = np.partition(scores, len(scores) - top)[len(scores) - top]
            rows, scores = rows[scores >= least], scores[scores >= least]
        best = np.lexsort((ids[rows], -scores))[:top]
        yield own, ids[rows[best]], scores[best]


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows of float64, shorter ones filled with zeros."""
    column = rows.column("vector").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(top: int):
    schema = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        width = max(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max() for t in (queries, vectors))
        found = list(best_of_shard(_matrix(queries, width), queries.column("vec_id").to_numpy(), _matrix(vectors, width), vectors.column("vec_id").to_numpy(), top))
        query_ids = np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])
        columns = query_ids.astype(np.int64), np.concatenate([i for _, i, _ in found]), np.concatenate([s for _, _, s in found]).astype(np.int64)
        return pa.table(dict(zip(schema.names, columns)), schema=schema)

    return search


def quantised(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with components floor(64 x); vectors that are NULL or hold a NULL or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", vector.alias("vector"))


def nearest(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query, both given as (vec_id, vector).

    Returns query_id, rank from 1, vec_id and score; a query's own id is no candidate, and a query with fewer candidates
    returns them all. Vectors of unequal length are compared as if the shorter one went on with zeros. Rows that repeat
    an id with the same vector count once, as queries and as candidates; an id with different vectors is ranked over all.
    """
    queries, vectors = queries.distinct(), vectors.distinct()
    shards, blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))
    shard, block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (shards, blocks))
    asked = queries.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    held = vectors.select("*", shard.alias("shard"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(_search(top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
