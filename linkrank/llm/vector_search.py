"""Exact top-k search by inner product, as tiled matrix products.

Candidates are dealt into shards and queries into tiles by a hash of their id.
Each (tile, shard) pair is one bounded group: one matrix product gives all its
scores, and only the k best per query leave the task.  The partial lists are
then merged in a tree with a fixed fan-in, so no task ever holds all lists of a
query that met many shards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
TILE_ROWS = 4_096
MERGE_FAN_IN = 64

_PARTIAL = "query_id long, vec_id long, score long, branch long"


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` (array of longs): floor(scale * component) of every usable row.

    Rows whose id or vector is null, and rows with a null or non-finite
    component, are left out.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"),
        F.transform(x, lambda c: F.floor(F.lit(scale) * c.cast("double")).cast("long")).alias("vector"),
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are padded with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point while every sum is exactly representable."""
    largest = max(int(np.abs(a).max(initial=0)), 1) * max(int(np.abs(b).max(initial=0)), 1) * max(a.shape[1], 1)
    if largest < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _tile_top_k(k: int):
    def best(key: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "branch": []}, dtype="int64")
        shard = shard.sort_values("vec_id", kind="stable")
        ids = shard["vec_id"].to_numpy()
        width = max(queries["vector"].map(len).max(), shard["vector"].map(len).max())
        columns = _matrix(shard["vector"], width)
        out = []
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            scores = _scores(_matrix(part["vector"], width), columns)
            for query_id, row in zip(part["query_id"], scores):
                usable = np.flatnonzero(ids != query_id)
                row = row[usable]
                if len(row) > k:
                    # Everything at or above the k-th score, so that ties go to the smaller id.
                    floor = np.partition(row, len(row) - k)[len(row) - k]
                    kept = np.flatnonzero(row >= floor)
                else:
                    kept = np.arange(len(row))
                kept = kept[np.argsort(-row[kept].astype(object), kind="stable")[:k]] if len(kept) else kept
                out.append(
                    pd.DataFrame({"query_id": query_id, "vec_id": ids[usable[kept]], "score": row[kept], "branch": key[1]})
                )
        return pd.concat(out, ignore_index=True).astype("int64")

    return best


def _best(partial: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``vector`` (array of longs).  A query never
    meets candidates with its own id.  Ties go to the smaller ``vec_id``.  Of
    several queries with one id, the smallest vector counts.  Repeated
    candidates each take a place.  With fewer than ``k`` candidates all are
    returned; with none the result is empty.
    """
    shards = max(1, math.ceil(candidates.count() / SHARD_ROWS))
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    tiles = max(1, math.ceil(queries.count() / TILE_ROWS))
    left = queries.select(
        F.pmod(F.xxhash64("query_id"), F.lit(tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("branch"),
        "query_id",
        "vector",
    )
    right = candidates.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("branch"),
        "vec_id",
        "vector",
    )
    partial = (
        left.groupBy("tile", "branch").cogroup(right.groupBy("tile", "branch")).applyInPandas(_tile_top_k(k), _PARTIAL)
    )
    while shards > MERGE_FAN_IN:
        shards = math.ceil(shards / MERGE_FAN_IN)
        partial = partial.withColumn("branch", F.floor(F.col("branch") / MERGE_FAN_IN))
        partial = _best(partial, k, "query_id", "branch").drop("rank")
    return _best(partial, k, "query_id").select("query_id", "rank", "vec_id", "score")
