"""Exact search for the vectors with the highest inner products.

Queries and candidates are dealt into blocks. Each pair of a query block and a
candidate shard is one tile: a matrix product, of which only every query's
best scores are kept. The short lists of all shards are then merged level by
level, a fixed number at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lists merged into one at each level of the tree.
FAN_IN = 16


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the narrowest type that holds them; beyond 64 bits they are cut off."""
    bound = math.prod(float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (left, right)) * max(left.shape[1], 1)
    if bound < 2 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def best_of_tile(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one shard for every query of a block; ties go to the smaller id."""
    if queries.empty or shard.empty:
        return pd.DataFrame({name: np.zeros(0, np.int64) for name in ("query_no", "query_id", "id", "score")})
    shard = shard.sort_values("id", kind="stable")
    scores = _products(np.stack(queries["vector"]), np.stack(shard["vector"]))
    ids, own = shard["id"].to_numpy(), queries["id"].to_numpy()
    allowed = ids[None, :] != own[:, None]
    take = min(k + int((~allowed).sum(axis=1).max(initial=0)), scores.shape[1])
    least = np.partition(scores, -take, axis=1)[:, -take] if take else np.zeros(len(own), np.int64)
    row, column = np.nonzero((scores >= least[:, None]) & allowed)
    found = scores[row, column]
    order = np.lexsort((column, -found.astype(np.float64) if np.abs(found).max(initial=0) < 2 ** 53 else ~found, row))
    row, column, found = row[order], column[order], found[order]
    near = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pd.DataFrame({"query_no": queries["query_no"].to_numpy()[row[near]], "query_id": own[row[near]],
                         "id": ids[column[near]], "score": found[near]})


def top_k(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096, shard_rows: int = 16384) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both frames have ``id`` (long) and ``vector`` (array of long); further
    columns are ignored. Rows without an id or a vector, or with a null
    component, take no part, and vectors of different lengths are not
    compared. Candidates with the query's own id are left out. Repeated query
    rows are answered once; repeated candidates count one by one.

    Returns query_id, rank (from 1), id and score; a query with fewer
    candidates has fewer rows, one without any has none.
    """
    # The aliases keep the columns of both sides apart where they come from one frame.
    whole = lambda df: df.select(F.col("id").alias("id"), F.col("vector").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    queries = whole(queries).distinct().withColumn("query_no", F.xxhash64("id", "vector"))
    candidates = whole(candidates)
    blocks = queries.count() // block_rows + 1
    shards = candidates.count() // shard_rows + 1
    spread = lambda n, *c: F.pmod(F.xxhash64(F.lit(3), *c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (queries.withColumn("block", spread(blocks, "id")).withColumn("shard", every(shards))
            .withColumn("length", F.size("vector")))
    right = (candidates.withColumn("shard", spread(shards, F.col("id"))).withColumn("block", every(blocks))
             .withColumn("length", F.size("vector")))
    tile = ["block", "shard", "length"]

    def search(key: tuple, some: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        return best_of_tile(some, shard, k).assign(shard=key[1])

    lists = left.groupBy(tile).cogroup(right.groupBy(tile)).applyInPandas(
        search, "query_no long, query_id long, id long, score long, shard int")

    def merged(level: Column) -> DataFrame:
        """The best k of each query's lists that share a place in the next level."""
        best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score").cast("decimal(20,0)")).alias("order"), "id"))), 1, k)
        return (lists.groupBy("query_no", "query_id", level.alias("shard")).agg(best.alias("best"))
                .select("query_no", "query_id", "shard", F.posexplode("best").alias("place", "b"))
                .select("query_no", "query_id", "shard", F.col("b.id").alias("id"),
                        (-F.col("b.order")).cast("long").alias("score"), (F.col("place") + 1).alias("rank")))

    while True:
        lists = merged(F.floor(F.col("shard") / FAN_IN).cast("int"))
        shards = -(-shards // FAN_IN)
        if shards <= 1:
            return lists.select("query_id", "rank", "id", "score")


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Components as floor(scale * x); null for a null vector and for one with a null or non-finite component."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings, by inner product, of every embedding whose id is divisible by 50."""
    vectors = (spark.read.parquet(f"{tables_dir}/embeddings.parquet")
               .select(F.col("vec_id").alias("id"), whole_components(F.col("embedding")).alias("vector")))
    return top_k(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed("id", "vec_id")
