"""Approximate aggregates for very large tables: bounded-memory sketches instead of exact buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import month_start, nan_to_null
from tallyframe.operators.profile import normalized_values


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Per-column median from a quantile sketch: rank error at most rows/accuracy."""
    if not cols:
        return {}
    r = df.agg(*[F.percentile_approx(nan_to_null(F.col(c).cast("double")), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: r[c] for c in cols}


def row_fingerprint(df: DataFrame, cols: list[str]):
    """64-bit hash of a row's values with a null flag per column, NaN counted as null."""
    parts = []
    for e, c in zip(normalized_values(df, cols), cols):
        parts += [e, e.isNull()]
    return F.xxhash64(*parts)


def approx_distinct_rows(df: DataFrame, cols: list[str], rsd: float = 0.005) -> DataFrame:
    """Exact row count, approximate distinct rows (HyperLogLog++) and the implied repeats."""
    fp = row_fingerprint(df, cols)
    out = df.agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(fp, rsd).alias("approx_distinct"))
    return out.select(
        F.col("n_rows").cast("bigint"),
        F.col("approx_distinct").cast("bigint"),
        (F.col("n_rows") - F.col("approx_distinct")).cast("bigint").alias("approx_duplicates"),
    )


def approx_distinct_descriptions_by_month(expenses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct descriptions per month."""
    return (
        expenses.where(F.col("date").isNotNull())
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.approx_count_distinct("description", rsd).cast("bigint").alias("approx_distinct"),
        )
    )


def approx_median_amount_by_category(expenses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact count of amounts and an amount near the middle rank (sketch-based)."""
    return (
        expenses.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_amounts"),
            F.percentile_approx("amount", 0.5, accuracy).cast("decimal(18,2)").alias("approx_median"),
        )
    )
