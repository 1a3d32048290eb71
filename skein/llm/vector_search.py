"""Exact top-k search by inner product over sharded vectors, with MaxScore pruning.

Each dimension is a term with a posting for every vector. The terms that can add
most to a score are essential: their postings are traversed for all vectors of a
shard. The rest is looked up only for vectors that could still reach the k best, by
a bound on what the other terms can add. Every shard answers every query, and the
shards' answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.config import load
from skein.llm.workspace import Workspace

SHARD_ROWS, QUERY_ROWS = 8192, 4096
# Share of the possible score range that the essential terms cover.
ESSENTIAL_SHARE = 0.75


def quantized(vector: str | Column, scale: int = 64) -> Column:
    """Components as integers ``floor(scale * x)``; null for a vector that is null or holds a null or non-finite value."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)) & ~F.isnan(x)
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_in_shard(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best vectors of a shard for each query: query ids, vector ids and scores.

    A vector with the query's own id is no candidate; ties go to the smaller id.
    """
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64  # exact in each
    reach = (rows.max(axis=0) - rows.min(axis=0)) * np.abs(queries).mean(axis=0)
    order = np.argsort(-reach, kind="stable")
    essential = 1 + int(np.searchsorted(np.cumsum(reach[order]), ESSENTIAL_SHARE * reach.sum()))
    rows, queries = rows[:, order].astype(kind), queries[:, order].astype(kind)
    postings = np.ascontiguousarray(rows[:, :essential].T)
    others, asked = np.ascontiguousarray(rows[:, essential:]), queries[:, essential:]
    rest, asked_rest = (np.sqrt((x.astype(float) ** 2).sum(axis=1)) * (1 + 1e-6) for x in (others, asked))
    found = []
    for at in range(0, len(queries), 256):
        partial = queries[at : at + 256, :essential] @ postings
        for scores, query, own, tail in zip(partial, asked[at : at + 256], query_ids[at : at + 256], asked_rest[at : at + 256]):
            seeds = np.argpartition(-scores, k)[: k + 1] if len(scores) > k + 1 else np.arange(len(scores))
            seeds = seeds[ids[seeds] != own]
            sure = np.sort(scores[seeds] + others[seeds] @ query)[::-1]
            least = sure[k - 1] if len(sure) >= k else -np.inf
            competitive = np.flatnonzero((scores + rest * tail + 1 >= least) & (ids != own))
            full = scores[competitive] + others[competitive] @ query
            high = full >= least
            competitive, full = competitive[high], full[high].astype(np.int64)
            best = np.lexsort((ids[competitive], -full))[:k]
            found.append((np.full(len(best), own), ids[competitive[best]], full[best]))
    return tuple(np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(3))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest inner products.

    Both inputs have ``vec_id`` (whole numbers) and ``vector`` (arrays of whole
    numbers). Rows with a null in either take no part. A shorter vector counts as zero
    beyond its end. Rows that repeat an id count once each; a query's own id is never
    its answer. All candidates are returned if there are fewer than ``k``. Empty tables
    give an empty result.
    """
    work = Workspace(vectors.sparkSession, "top-k")
    rows = work.store("vectors", vectors.select("vec_id", "vector").dropna())
    asked = work.store("queries", queries.select("vec_id", "vector").dropna())
    shards, blocks = max(1, -(-rows.count() // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = rows.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", own(blocks)).withColumn("shard", every(shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(1, left["vector"].map(len).max(), right["vector"].map(len).max())
        found = best_in_shard(left["vec_id"].to_numpy(), _matrix(left["vector"], width), right["vec_id"].to_numpy(), _matrix(right["vector"], width), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    cells = rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    answers = cells.applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best vectors of ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = load(spark, folder, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
