"""Preparation fitted on one table, stored, and applied to rows that come later.

A model trained on a prepared table needs its later input prepared the same
way: gaps filled with the same values, text turned into the same codes, and
numbers scaled by the same ranges. All of that is fitted once here and kept in
a folder, so a row's result never depends on the rows it arrives with.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import prepare, profile

_COLUMNS_SCHEMA = ("position int, column string, role string, fill_number double, fill_text string,"
                   " n bigint, low double, high double")


@dataclasses.dataclass
class Preparation:
    """Fitted fill values and ranges by column, and the table of text codes (column, value, code)."""

    fills: dict[str, object]
    text: list[str]
    ranges: dict[str, dict]
    codes: DataFrame
    folder: str

    def apply(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the fitted columns filled, encoded and scaled; other columns pass through.

        Text that the fitted table lacks gets the code -1. Results of values
        outside the fitted range lie outside 0 to 1. A column that had a single
        value is 0.0 throughout, one that had none is null throughout.
        """
        filled = prepare.impute(prepare.nan_as_null(rows, list(self.fills)), self.fills)
        encoded = prepare.apply_labels(filled, self.codes, self.text)
        return prepare.scale(encoded, list(self.ranges), "minmax", self.ranges)


def fit(df: DataFrame, order_cols: list[str], folder: str) -> Preparation:
    """Fit fill values (median and mode), codes by first appearance and ranges on ``df``, and store them in ``folder``.

    Ranges and codes are those of the table without repeated rows. Repeats
    needn't be removed for that: they move neither a minimum nor a maximum, and
    the first row that holds a value is never a repeat of an earlier one.
    """
    spark = df.sparkSession
    data = profile.data_columns(df, order_cols)
    numeric = profile.columns_with_role(df, "numeric", order_cols)
    text = profile.columns_with_role(df, "categorical", order_cols)
    base = prepare.nan_as_null(df, data)
    fills = prepare.fill_values(base, numeric, text, "auto")
    filled = prepare.impute(base, fills)
    ranges = prepare.scale_statistics(filled, numeric)
    if text:
        codes = prepare.label_dictionary(filled, text, order_cols).select("column", "value", "code")
    else:
        codes = spark.createDataFrame([], "column string, value string, code bigint")
    codes.write.mode("errorifexists").parquet(f"{folder}/codes")
    sizes = {r["column"]: r["n"] for r in spark.read.parquet(f"{folder}/codes")
             .groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}

    rows = []
    for position, c in enumerate(c for c in data if c in numeric or c in text):
        if c in numeric:
            s = ranges[c]
            rows.append((position, c, "numeric", fills[c], None, s["n"], s["min"], s["max"]))
        else:
            n = sizes.get(c, 0)
            rows.append((position, c, "categorical", None, fills[c], n, 0.0 if n else None, n - 1.0 if n else None))
    (spark.createDataFrame(rows, _COLUMNS_SCHEMA).coalesce(1)
     .write.mode("errorifexists").parquet(f"{folder}/columns"))
    return load(spark, folder)


def load(spark: SparkSession, folder: str) -> Preparation:
    """The preparation that :func:`fit` stored in ``folder``."""
    columns = spark.read.parquet(f"{folder}/columns").orderBy("position").collect()
    return Preparation(
        fills={r["column"]: r["fill_number"] if r["role"] == "numeric" else r["fill_text"] for r in columns},
        text=[r["column"] for r in columns if r["role"] == "categorical"],
        ranges={r["column"]: {"n": r["n"], "min": r["low"], "max": r["high"]} for r in columns},
        codes=spark.read.parquet(f"{folder}/codes"),
        folder=folder,
    )


def assign_splits(rows: DataFrame, data_cols: list[str], shares: dict[str, int], seed: int) -> DataFrame:
    """``rows`` with a column ``split`` drawn from ``shares`` (name: parts of the whole).

    The draw is a hash of the row's values and the seed, so other rows never
    move a row from one split to another, and equal rows stay together.
    """
    values = [F.col(c) for c in data_cols]
    # Hashing skips nulls; the flags keep rows apart that differ only in where their gaps are.
    draw = F.pmod(F.xxhash64(F.lit(seed), *values, *[v.isNull() for v in values]), F.lit(sum(shares.values())))
    split, upto = F.lit(None).cast("string"), 0
    for name, parts in shares.items():
        split = F.coalesce(split, F.when(draw < upto + parts, F.lit(name)))
        upto += parts
    return rows.withColumn("split", split)
