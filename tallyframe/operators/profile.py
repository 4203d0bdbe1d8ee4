"""Data quality profile: column roles, missing cells, repeated rows, table summary.

All counts for a table come from one aggregate over it (plus one grouped
aggregate for repeats), never from a pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import round_half_even


def role_of(data_type: T.DataType) -> str:
    """'numeric' for integer and floating types, 'categorical' for text, 'other' otherwise."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                              T.FloatType, T.DoubleType, T.DecimalType)):
        return "numeric"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    return "other"


def data_columns(df: DataFrame, exclude=()) -> list[str]:
    """Columns in table order, without the ordering/identity columns in ``exclude``."""
    return [f.name for f in df.schema.fields if f.name not in set(exclude)]


def roles(df: DataFrame, exclude=()) -> list[tuple[int, str, str]]:
    """(position, column, role) for each data column, positions from 1."""
    fields = [f for f in df.schema.fields if f.name not in set(exclude)]
    return [(i + 1, f.name, role_of(f.dataType)) for i, f in enumerate(fields)]


def columns_with_role(df: DataFrame, role: str, exclude=()) -> list[str]:
    return [c for _, c, r in roles(df, exclude) if r == role]


def column_roles(df: DataFrame, exclude=()) -> DataFrame:
    """Data columns split into numeric, categorical and other, as a small table."""
    return df.sparkSession.createDataFrame(
        roles(df, exclude), "position int, column string, role string"
    )


def is_missing(df: DataFrame, c: str):
    """Null, or NaN in a floating column."""
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def quality_counts(df: DataFrame, cols: list[str]) -> dict:
    """Rows, missing cells per column and repeated rows, from one grouped aggregate.

    Groups are the distinct rows over ``cols`` (NaN made null); rows are the
    sum of group sizes, repeats the sum of size - 1, and a column's missing
    cells the sizes of the groups where it is null.
    """
    groups = df.select(*normalized_values(df, cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    r = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_dups"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias(f"m{i}") for i, c in enumerate(cols)],
    ).first()
    return {"rows": r["_rows"], "duplicates": r["_dups"], **{c: r[f"m{i}"] for i, c in enumerate(cols)}}


def missing_counts(df: DataFrame, cols: list[str]) -> dict:
    """Row count and missing count per column from one aggregate."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(c) for c in cols],
    ).first()
    return {"rows": row["_rows"], **{c: row[c] for c in cols}}


def missing_profile(df: DataFrame, exclude=()) -> DataFrame:
    """Missing count and percentage (half to even, 2 places) for each data column, in table order."""
    cols = data_columns(df, exclude)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    entries = ", ".join(f"{i + 1}, '{c}', m{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("_rows", f"stack({len(cols)}, {entries}) AS (position, column, missing)")
    pct = F.when(F.col("_rows") > 0, round_half_even(F.col("missing") / F.col("_rows") * 100, 2))
    return long.select(
        F.col("position").cast("int"),
        F.col("column"),
        F.col("missing").cast("bigint"),
        (F.coalesce(pct, F.lit(0.0)) + F.lit(0.0)).alias("missing_pct"),
    )


def normalized_values(df: DataFrame, cols: list[str]) -> list:
    """The data columns with NaN turned into null, so that NaN and null compare equal."""
    out = []
    for c in cols:
        dt = df.schema[c].dataType
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            out.append(F.when(~F.isnan(F.col(c)), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def duplicate_count(df: DataFrame, exclude=()) -> DataFrame:
    """Rows that repeat an earlier row over the data columns: rows minus distinct rows."""
    cols = data_columns(df, exclude)
    groups = df.select(*normalized_values(df, cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def inspect_table(df: DataFrame, exclude=()) -> DataFrame:
    """One-row quality report: shape, cells, missing cells, repeated rows and column roles.

    One grouped aggregate over the data columns gives everything: the row
    count is the sum of group sizes, repeats are size - 1 per group, and
    missing cells are the null keys of a group times its size (NaN was made
    null before grouping).
    """
    cols = data_columns(df, exclude)
    r = roles(df, exclude)
    numeric = ",".join(c for _, c, role in r if role == "numeric")
    categorical = ",".join(c for _, c, role in r if role == "categorical")
    groups = df.select(*normalized_values(df, cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    nulls_in_key = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.col("_n") * nulls_in_key), F.lit(0)).alias("missing_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicates"),
    )
    return totals.select(
        F.col("n_rows").cast("bigint"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
        (F.col("n_rows") * len(cols)).cast("bigint").alias("n_cells"),
        F.col("missing_cells").cast("bigint"),
        F.col("duplicates").cast("bigint"),
        F.lit(numeric).alias("numeric_columns"),
        F.lit(categorical).alias("categorical_columns"),
    )
