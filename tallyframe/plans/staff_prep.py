"""Profiling and preparation jobs over the stored staff table.

``row_no`` orders the rows and identifies them; the six other columns are
data. Numeric columns are age, salary, score and experience; text columns
are department and education. NaN in a floating column means missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import approx, prepare, profile, sampling
from tallyframe.operators.ordering import exact_medians
from tallyframe.sources.tables import read_table

ORDER = ["row_no"]


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_records")


def _split(df: DataFrame) -> tuple[list[str], list[str], list[str]]:
    data = profile.data_columns(df, ORDER)
    numeric = profile.columns_with_role(df, "numeric", ORDER)
    text = profile.columns_with_role(df, "categorical", ORDER)
    return data, numeric, text


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric, categorical or other, for each data column in table order."""
    return profile.column_roles(staff(spark, tables_dir), ORDER)


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percentage per data column."""
    return profile.missing_profile(staff(spark, tables_dir), ORDER)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier row over the data columns."""
    return profile.duplicate_count(staff(spark, tables_dir), ORDER)


def inspect_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-level quality report."""
    return profile.inspect_table(staff(spark, tables_dir), ORDER)


def remove_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row of each group of equal rows, unchanged."""
    df = staff(spark, tables_dir)
    data, _, _ = _split(df)
    return prepare.remove_duplicates(df, data, ORDER)


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no missing data cell."""
    df = staff(spark, tables_dir)
    data, _, _ = _split(df)
    return prepare.drop_missing(df, data)


def _impute_numeric(df: DataFrame, strategy: str) -> DataFrame:
    _, numeric, _ = _split(df)
    fills = prepare.fill_values(df, numeric, [], strategy)
    return prepare.impute(df.select(*ORDER, *numeric), fills)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with the exact median, rounded to 4 places."""
    return _impute_numeric(staff(spark, tables_dir), "auto")


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with the mean, rounded to 4 places."""
    return _impute_numeric(staff(spark, tables_dir), "mean")


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text gaps filled with the most frequent value."""
    df = staff(spark, tables_dir)
    _, _, text = _split(df)
    fills = prepare.fill_values(df, [], text, "auto")
    return prepare.impute(df.select(*ORDER, *text), fills)


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every text value by first appearance, with its first row and row count."""
    df = staff(spark, tables_dir)
    _, _, text = _split(df)
    return prepare.label_dictionary(df, text, ORDER).select(
        "column", "value", "code", F.col("first").cast("bigint").alias("first_row_no"), "n_rows"
    )


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text value replaced by its first-appearance code (-1 for null)."""
    df = staff(spark, tables_dir)
    _, _, text = _split(df)
    dictionary = prepare.label_dictionary(df, text, ORDER)
    return prepare.apply_labels(df.select(*ORDER, *text), dictionary, text, suffix="_code")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text column replaced by one boolean column per sorted level."""
    df = staff(spark, tables_dir)
    _, _, text = _split(df)
    out, _ = prepare.one_hot_encode(df, text)
    return out


def _scaled(df: DataFrame, method: str) -> DataFrame:
    _, numeric, _ = _split(df)
    return prepare.scale(df.select(*ORDER, *numeric), numeric, method)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns scaled to [0, 1] over all rows."""
    return _scaled(staff(spark, tables_dir), "minmax")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns standardised with the sample deviation over all rows."""
    return _scaled(staff(spark, tables_dir), "standard")


def fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and missing counts, exact median, mean, sample deviation, min and max per numeric column."""
    df = staff(spark, tables_dir)
    _, numeric, _ = _split(df)
    stats = prepare.scale_statistics(df, numeric)
    rows = df.count()
    medians = exact_medians(df, numeric)
    data = [
        (c, int(stats[c]["n"]), int(rows - stats[c]["n"]), medians[c], stats[c]["mean"], stats[c]["std"],
         stats[c]["min"], stats[c]["max"])
        for c in numeric
    ]
    return spark.createDataFrame(
        data,
        "column string, n_present bigint, n_missing bigint, median double, mean double, std double,"
        " min double, max double",
    )


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 1) -> DataFrame:
    """Exactly min(n, rows) rows, repeatable by seed."""
    return sampling.sample_rows(staff(spark, tables_dir), n, seed, ORDER)


def inject_duplicates(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 1) -> DataFrame:
    """The table plus copies of n sampled rows with new row numbers."""
    return sampling.inject_duplicates(staff(spark, tables_dir), n, seed, "row_no")


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with a sketch median, for tables too large for an exact one."""
    df = staff(spark, tables_dir)
    _, numeric, _ = _split(df)
    fills = approx.approx_medians(df, numeric)
    return prepare.impute(df.select(*ORDER, *numeric), fills)


def approx_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows, approximate distinct rows and repeats."""
    df = staff(spark, tables_dir)
    data, _, _ = _split(df)
    return approx.approx_distinct_rows(df, data)
