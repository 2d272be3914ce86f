"""Exact top-k search by inner product over norm buckets.

Candidates are grouped by length. A query's k-th best score so far, over its
own length and the longest vector of a bucket, is the least cosine that can
still matter there. Where no cosine can, the bucket is left out; where only
high ones can, the query's largest coordinate narrows the candidates; else
their lengths do. What remains is verified with full products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import saved

BUCKETS = 32
#: Candidates and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 1024, 4096
#: From this local cosine on, a coordinate prunes more than lengths do.
COORDINATE_COSINE = 0.5

_HITS = "query_id bigint, vec_id bigint, score bigint"


def quantized(vector, scale: int = 1024):
    """Each component x as floor(scale * x); null for a vector that is null or
    holds a null or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _products(rows: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; those beyond a long end at its limits."""
    if largest < 2.0**52:
        return (rows.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    exact = rows.astype(object) @ query.astype(object)
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _best(k: int):
    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(queries) and len(rows):
            q, p = _matrix(queries["vector"]), _matrix(rows["vector"])
            width = min(q.shape[1], p.shape[1])
            q, p = q[:, :width], p[:, :width]
            q_long, p_long = queries["norm"].to_numpy(), rows["norm"].to_numpy()
            unit = p / np.maximum(p_long, 1e-300)[:, None]
            ids, floors = rows["id"].to_numpy(), queries["floor"].to_numpy()
            for i, query_id in enumerate(queries["id"].to_numpy()):
                may = ids != query_id
                if np.isfinite(floors[i]) and q_long[i] > 0 and width:
                    cosine = floors[i] / (q_long[i] * max(p_long.max(), 1e-300))
                    if cosine > 1 + 1e-9:
                        continue
                    if cosine >= COORDINATE_COSINE:
                        c = int(np.argmax(np.abs(q[i])))
                        angle, wide = np.arccos(np.clip(q[i, c] / q_long[i], -1, 1)), np.arccos(min(1.0, cosine))
                        may &= (unit[:, c] >= np.cos(min(np.pi, angle + wide)) - 1e-9) & (unit[:, c] <= np.cos(max(0.0, angle - wide)) + 1e-9)
                    elif cosine > 0:
                        may &= p_long * q_long[i] >= floors[i] * (1 - 1e-9)
                may = np.flatnonzero(may)
                scores = _products(p[may], q[i], q_long[i] * p_long.max())
                good = np.flatnonzero(scores >= floors[i])
                if len(good) > k:
                    good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
                good = good[np.lexsort((ids[may[good]], -scores[good]))[:k]]
                out.append((np.full(len(good), query_id), ids[may[good]], scores[good]))
        return pa.table({n: np.concatenate(x) for n, x in zip(("query_id", "vec_id", "score"), zip(*out))})

    return best


def top_products(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """For each query, the ``k`` other rows with the highest inner product.

    ``vectors``: ``id`` (bigint) and ``vector`` (array of bigint); ``is_query``
    is a condition on them. Returns query_id, rank (from 1), vec_id, score; ties
    go to the smaller id, and a query has fewer rows where there are fewer
    candidates. Rows with a null id or vector take no part, shorter vectors
    count as ending in zeros, and a row doesn't meet rows of its own id. Of
    queries with the same id, the least vector counts; each repeated candidate
    row is a candidate. An empty table has no result rows."""
    rows = saved(vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).select(
        "id", "vector", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("norm")), "vectors")
    queries = saved(rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"), F.min_by("norm", "vector").alias("norm")), "queries")
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    seen = rows.agg(F.percentile_approx("norm", shares, 10_000).alias("cuts")).first()
    cuts = sorted(set(seen.cuts or []))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts or [0.0])), lambda c: c > F.col("norm")))
    # One row per bucket, longest vectors first.
    buckets = rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"), F.max("norm").alias("longest")).orderBy("bucket").collect()
    first, bounds = 0, []
    for b in buckets:
        n = -(-b.n // BLOCK_ROWS)
        bounds.append(F.struct(F.lit(b.bucket).alias("bucket"), F.lit(b.longest).alias("longest"), F.lit(first).alias("first"), F.lit(n).alias("n")))
        first += n
    if not bounds:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    own = F.element_at(F.filter(F.array(*bounds), lambda b: b.bucket == bucket), 1)
    parts = -(-queries.count() // BLOCK_QUERIES)
    placed = rows.withColumn("b", own).select("id", "vector", "norm", (F.col("b.first") + F.pmod(F.xxhash64("id"), F.col("b.n"))).alias("block"))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(1, parts))))

    def meet(asked: DataFrame, placed: DataFrame) -> DataFrame:
        placed = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(1, parts) - 1).cast("bigint"))))
        return asked.groupBy("block", "part").cogroup(placed.groupBy("block", "part")).applyInArrow(_best(k), _HITS)

    # The first block holds the longest vectors; its k-th score is where a query's search starts.
    start = saved(meet(asked.withColumn("floor", F.lit(float("-inf"))).withColumn("block", F.lit(0).cast("bigint")), placed.where("block = 0")), "first-scores")
    floors = start.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    asked = asked.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    worth = F.filter(F.array(*bounds), lambda b: F.col("floor") <= F.col("norm") * b.longest * (1 + 1e-9))
    wanted = asked.withColumn("b", F.explode(worth)).withColumn("block", F.explode(F.sequence("b.first", F.expr("b.first + b.n - 1")))).where("block > 0").withColumn("block", F.col("block").cast("bigint")).drop("b")
    found = start.unionByName(meet(wanted, placed.where("block > 0")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
