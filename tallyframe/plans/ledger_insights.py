"""Insight jobs over the stored ledger: frequent descriptions, outliers, repeats, sketches, category model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import approx, classify, insights, profile
from tallyframe.sources import tables


def description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent descriptions."""
    return insights.description_counts(tables.expenses(spark, tables_dir))


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses more than three deviations above their category's mean."""
    return insights.amount_outliers(tables.expenses(spark, tables_dir))


def possible_double_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows recording the same expense more than once."""
    return insights.possible_double_entries(tables.expenses(spark, tables_dir))


def ledger_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percentage per ledger column."""
    return profile.missing_profile(tables.expenses(spark, tables_dir))


def dedupe_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without exact repeated rows."""
    return insights.dedupe_ledger(tables.expenses(spark, tables_dir))


def approx_distinct_descriptions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct descriptions per month."""
    return approx.approx_distinct_descriptions_by_month(tables.expenses(spark, tables_dir))


def approx_median_amount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median amount per category."""
    return approx.approx_median_amount_by_category(tables.expenses(spark, tables_dir))


def approx_top_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions held by at least 1% of rows, with their counts."""
    return insights.approx_top_descriptions(tables.expenses(spark, tables_dir))


def category_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category for rows whose category is missing or not listed."""
    return classify.category_from_description(tables.expenses(spark, tables_dir))


def recurring_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and description pairs that recur in most months of the ledger."""
    return insights.recurring_expenses(tables.expenses(spark, tables_dir))


def recurring_amount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing charges whose amount changed from one month to the next."""
    return insights.recurring_amount_changes(tables.read_table(spark, tables_dir, "standing_expenses"))
