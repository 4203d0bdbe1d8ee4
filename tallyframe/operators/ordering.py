"""Order statistics and numbering that stay distributed.

* :func:`consecutive_index` numbers rows 0, 1, 2, ... in a given order
  without funnelling them through one task: rows are range-partitioned on the
  order, each partition numbers its own rows, and a per-partition offset
  (one small row per partition) is added.
* :func:`running_total` adds up a column in a given order in the same way.
* :func:`exact_medians` finds exact medians of several columns by counting
  values in a fixed number of parts of the range that holds the middle, and
  then of the part where it lies, until one value is left.
* :func:`most_frequent` picks each column's most frequent value with two
  partial aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import nan_to_null
from tallyframe.session import cut_lineage


def consecutive_index(df: DataFrame, order_cols: list[str], name: str = "index", start: int = 0) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_cols`` (which must be unique per row).

    Range partitioning samples the order keys, so a key range that holds
    many rows is split across partitions like any other.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # Written once: the rows and the partition sizes must come from one and the same shuffle.
    tagged = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    ))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the sizes before each partition.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    numbered = tagged.join(F.broadcast(offsets), on="_pid", how="inner").withColumn(
        name,
        F.lit(start).cast("bigint")
        + F.col("_off")
        + (F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)),
    )
    return numbered.drop("_pid", "_pos", "_off", "_n")


def running_total(df: DataFrame, order_cols: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows up to and including this one by ``order_cols`` (unique per row)."""
    # Written once: the rows and the partition sums must come from one and the same shuffle.
    tagged = cut_lineage(df.repartitionByRange(*order_cols).withColumn("_pid", F.spark_partition_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid").agg(F.sum(value).alias("_sum")).select(
        "_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col(name) + F.col("_off")).drop("_pid", "_off"))


def _stacked(df: DataFrame, cols: list[str]) -> DataFrame:
    """(c, v) pairs, one per cell of ``cols``, NaN as null, values as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select("_p.c", "_p.v")


def _case(col_name: Column, mapping: dict[str, float | None]) -> Column:
    expr = None
    for k, v in mapping.items():
        lit = F.lit(v).cast("double")
        expr = F.when(col_name == F.lit(k), lit) if expr is None else expr.when(col_name == F.lit(k), lit)
    return expr if expr is not None else F.lit(None).cast("double")


def exact_medians(df: DataFrame, cols: list[str], bins: int = 4096) -> dict[str, float | None]:
    """Exact median of each column's present values (NaN is missing); None for an all-missing column.

    With an even count the median is the mean of the two middle values. Each
    pass divides the range that still holds the middle into ``bins`` parts and
    counts them, so no task or driver holds more than ``bins`` rows a column.
    A part whose smallest and largest value are the same settles the column.
    """
    if not cols:
        return {}
    values = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    ends = df.agg(*[f(v).alias(f"{name}{k}") for k, v in enumerate(values.values())
                    for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    result: dict[str, float | None] = {}
    # Per open column: the range that holds the middle, and the places of the two middle values in it, from 0.
    ranges = {c: (ends[f"lo{k}"], ends[f"hi{k}"], (ends[f"n{k}"] - 1) // 2, ends[f"n{k}"] // 2) for k, c in enumerate(cols)}
    stacked = _stacked(df, cols)
    while True:
        for c, (low, high, first, _) in list(ranges.items()):
            if low is None or low == high:
                result[c] = low
                del ranges[c]
        if not ranges:
            return {c: result[c] for c in cols}
        low, high = (_case(F.col("c"), {c: r[k] for c, r in ranges.items()}) for k in (0, 1))
        counts: dict[str, list] = {c: [] for c in ranges}
        inside = stacked.where(F.col("c").isin(*ranges) & F.col("v").between(low, high))
        for r in inside.groupBy("c", _bin(F.col("v"), low, high, bins).alias("bin")).agg(
                F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect():
            counts[r["c"]].append((r["lo"], r["hi"], r["n"]))
        for c, (_, _, first, second) in list(ranges.items()):
            before = 0
            parts = sorted(counts[c])
            for k, (lo, hi, n) in enumerate(parts):
                if second < before + n:  # both middle values lie here
                    ranges[c] = (lo, hi, first - before, second - before)
                    break
                if first < before + n:  # they are the last value here and the first of the next part
                    result[c] = _mean(hi, parts[k + 1][0])
                    del ranges[c]
                    break
                before += n


def _mean(a: float, b: float) -> float:
    """The mean of two values, also where their sum is no longer finite."""
    return (a + b) / 2.0 if math.isfinite(a + b) or math.isinf(a) or math.isinf(b) else a / 2.0 + b / 2.0


def _bin(v: Column, low: Column, high: Column, bins: int) -> Column:
    """The part of the range that a value lies in; the ends always lie in different parts. Infinite ends have parts of their own."""
    most = 1.7976931348623157e308
    finite = lambda x: F.greatest(F.least(x, F.lit(most)), F.lit(-most)) / 4
    place = (finite(v) - finite(low)) / (finite(high) - finite(low)) * F.lit(bins)
    return F.when(v == low, -2).when(v == high, bins).when(finite(high) == finite(low), 0).otherwise(F.least(F.floor(place), F.lit(bins - 1)).cast("int"))


def most_frequent(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each text column, ties to the smallest in binary order.

    Counts per (column, value) are a partial aggregation; the winner per
    column is a second one over those counts, so no column's values meet in
    a single task or buffer.
    """
    if not cols:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    counts = (
        df.select(F.explode(pairs).alias("_p"))
        .select("_p.c", "_p.v")
        .where(F.col("v").isNotNull())
        .groupBy("c", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("c").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("b"))
    found = {r["c"]: r["b"]["v"] for r in best.collect()}
    return {c: found.get(c) for c in cols}
