"""Repeatable random samples and injected repeats.

A row's draw is a 64-bit hash of its identity and the seed, so the same
table, size and seed give the same rows whatever the partitioning, and every
row is equally likely to be among the ``n`` smallest draws. Taking them is a
distributed top-``n`` (each task keeps ``n`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw(id_cols: list[str], seed: int):
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in id_cols])


def sample_rows(df: DataFrame, n: int, seed: int, id_cols: list[str]) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by seeded hash of ``id_cols``."""
    return (
        df.withColumn("_draw", draw(id_cols, seed))
        .orderBy("_draw", *id_cols)
        .limit(int(n))
        .drop("_draw")
    )


def inject_duplicates(df: DataFrame, n: int, seed: int, order_col: str) -> DataFrame:
    """The table plus copies of ``n`` sampled rows, numbered after the largest ``order_col`` in draw order."""
    top = df.agg(F.coalesce(F.max(order_col), F.lit(-1)).alias("_top")).first()["_top"]
    picked = df.withColumn("_draw", draw([order_col], seed)).orderBy("_draw", order_col).limit(int(n))
    w = Window.orderBy("_draw", order_col)
    copies = picked.withColumn(order_col, F.lit(top).cast("bigint") + F.row_number().over(w)).drop("_draw")
    return df.unionByName(copies.select(*df.columns))
