"""Stored tables: names, schemas and loading from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ledger's category list, in menu order; entries choose a category by its
# 1-based position in this list.
CATEGORIES = (
    "Food",
    "Transport",
    "Books",
    "Entertainment",
    "Clothing",
    "Health",
    "Utilities",
    "Other",
)

MONEY = T.DecimalType(18, 2)

EXPENSES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", MONEY),
    ]
)

BUDGETS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("monthly_limit", MONEY),
    ]
)

EXPENSE_COLUMNS = [f.name for f in EXPENSES_SCHEMA.fields]

# The staff table the cleaner works on: row_no orders rows, the rest is data.
STAFF_DATA_COLUMNS = ("age", "salary", "department", "education", "score", "experience")
STAFF_HEADER = ",".join(STAFF_DATA_COLUMNS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``tables_dir`` (one Parquet dataset per table)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expenses").select(*EXPENSE_COLUMNS)


def budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "budgets").select("category", "monthly_limit")
