"""How far the values of groups of rows are from those of a table they should resemble.

Values are counted before anything is compared, so a group or a value that
holds much of a table is a few rows from then on. Shares of smaller values come
from running totals that stay distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordering import running_total
from tallyframe.operators.profile import is_missing
from tallyframe.session import cut_lineage


def _counts(df: DataFrame, cols: list[str], value_type: str, keys: list[str], name: str) -> DataFrame:
    """(keys, column, value, count) of the present cells of ``cols``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.when(~is_missing(df, c), F.col(c)).cast(value_type).alias("value"))
                      for c in cols])
    return (df.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.*").where("value is not null")
            .groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias(name)))


def _shape(df: DataFrame, cols: list[str], keys: list[str], prefix: str = "") -> DataFrame:
    """(keys, column, rows, present) with one row per group and column."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                   *[F.count_if(~is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col("rows").alias(f"{prefix}rows"),
                               F.col(f"n{i}").alias(f"{prefix}present")) for i, c in enumerate(cols)])
    return counts.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.*")


def _numeric_distances(groups: DataFrame, table: DataFrame, key: str, shape: DataFrame) -> DataFrame:
    """Largest difference between the shares of values up to a point.

    Between two values of a group its own share is constant and the table's
    only grows, so the largest difference lies at a value of the group: there,
    or just before.
    """
    every = groups.select("column", "value", F.lit(0).cast("bigint").alias("n_table")).unionByName(table)
    upto = running_total(every.groupBy("column", "value").agg(F.sum("n_table").alias("n_table")),
                         ["column", "value"], "n_table", "table_upto")
    own = running_total(groups, [key, "column", "value"], "n", "upto")
    # Totals run over all groups and columns; what came before a group's first value isn't its own.
    table_base = upto.groupBy("column").agg(F.min(F.col("table_upto") - F.col("n_table")).alias("table_before"))
    base = own.groupBy(key, "column").agg(F.min(F.col("upto") - F.col("n")).alias("before"))
    both = (own.join(upto, ["column", "value"]).join(F.broadcast(table_base), "column")
            .join(base, [key, "column"]).join(shape, [key, "column"]))
    at = (F.col("upto") - F.col("before"), F.col("table_upto") - F.col("table_before"))
    apart = [F.abs((at[0] - less) / F.col("present") - F.try_divide(at[1] - table_less, F.col("table_present")))
             for less, table_less in ((F.lit(0), F.lit(0)), (F.col("n"), F.col("n_table")))]
    return both.groupBy(key, "column").agg(F.max(F.greatest(*apart)).alias("distance"))


def _text_distances(groups: DataFrame, table: DataFrame, key: str, shape: DataFrame) -> DataFrame:
    """Half the sum of the differences between the shares of each value; values that a group lacks count in one sum."""
    both = groups.join(table, ["column", "value"], "left").join(shape, [key, "column"])
    share = F.col("n") / F.col("present")
    table_share = F.try_divide(F.coalesce("n_table", F.lit(0)), F.col("table_present"))
    return both.groupBy(key, "column").agg(
        ((F.sum(F.abs(share - table_share) - table_share) + 1) / 2).alias("distance"))


def distances(rows: DataFrame, table: DataFrame, key: str, numeric: list[str], text: list[str]) -> DataFrame:
    """One row per group of ``rows`` (by ``key``) and column: how its values differ from those of ``table``.

    Returns key, column, n_present, missing_share, table_missing_share and
    distance, which is 0 for equal distributions and 1 for separate ones: the
    Kolmogorov-Smirnov distance of numbers and the total variation distance of
    texts. It is null where either side has no present cell, and
    table_missing_share is null for an empty table. Null and NaN are missing.
    """
    cols = numeric + text
    shape = cut_lineage(_shape(rows, cols, [key]).join(F.broadcast(_shape(table, cols, [], "table_")), "column"))
    found = []
    for names, value_type, compare in ((numeric, "double", _numeric_distances), (text, "string", _text_distances)):
        if names:
            found.append(compare(cut_lineage(_counts(rows, names, value_type, [key], "n")),
                                 _counts(table, names, value_type, [], "n_table"), key, shape))
    apart = reduce(DataFrame.unionByName, found)
    return (shape.join(apart, [key, "column"], "left")
            .select(key, "column", F.col("present").alias("n_present"),
                    (1 - F.col("present") / F.col("rows")).alias("missing_share"),
                    (1 - F.try_divide("table_present", "table_rows")).alias("table_missing_share"),
                    F.when((F.col("present") > 0) & (F.col("table_present") > 0), F.col("distance")).alias("distance")))
