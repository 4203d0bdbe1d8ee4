"""Ledger insights: frequent descriptions, outliers, likely double entries, and heavy hitters.

All of them aggregate first (per description, category or expense
signature) and only then filter, rank or join, so the shuffles carry one
partial row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.sources.tables import EXPENSE_COLUMNS, MONEY


def description_counts(expenses: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent descriptions with their row count and total, ranked."""
    counts = (
        expenses.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total"),
        )
    )
    order = [F.desc("n_rows"), F.asc("description")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "description",
                      "n_rows", "total")


def amount_outliers(expenses: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose amount is above their category's mean plus ``k`` sample deviations.

    Category statistics are one row per category; the join back to the
    ledger is broadcast by adaptive execution when that table is small.
    """
    rows = expenses.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
    stats = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("_n"),
        # Exact decimal sum over the count; avg of a decimal would round to 6 places first.
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("category_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("category_std"),
    ).where((F.col("_n") >= 2) & (F.col("category_std") > 0))
    joined = rows.join(stats, on="category", how="inner")
    x = F.col("amount").cast("double")
    return joined.where(x > F.col("category_mean") + F.lit(k) * F.col("category_std")).select(
        "id",
        "category",
        "amount",
        "category_mean",
        "category_std",
        ((x - F.col("category_mean")) / F.col("category_std")).alias("z"),
    )


def possible_double_entries(expenses: DataFrame) -> DataFrame:
    """Groups of two or more rows with the same date, category, description and amount."""
    return (
        expenses.groupBy("date", "category", "description", "amount")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_distinct("id").cast("bigint").alias("n_ids"))
        .where(F.col("n_rows") >= 2)
    )


def dedupe_ledger(expenses: DataFrame) -> DataFrame:
    """One row per distinct ledger row over all columns (nulls equal)."""
    return expenses.select(*EXPENSE_COLUMNS).dropDuplicates()


def approx_top_descriptions(
    expenses: DataFrame, min_share: float = 0.01, max_share_left_out: float = 0.005
) -> DataFrame:
    """Descriptions held by at least ``min_share`` of rows (none below ``max_share_left_out``), with counts.

    Every row is counted; each task adds up its own rows first, so a frequent
    description is one row a task in the shuffle.
    """
    described = expenses.where(F.col("description").isNotNull())
    threshold = (min_share + max_share_left_out) / 2.0 * described.count()
    return (
        described.groupBy("description")
        .agg(F.count(F.lit(1)).cast("bigint").alias("approx_count"))
        .where(F.col("approx_count") >= F.lit(threshold))
    )


def recurring_expenses(expenses: DataFrame, min_share_of_months: float = 0.75) -> DataFrame:
    """(category, description) pairs present in at least ``min_share_of_months`` of the ledger's months.

    Rows need a date, a category and a description that is not blank or
    N/A. months_present counts distinct calendar months with the pair;
    n_rows and avg_amount (exact sum over the rows with an amount) describe
    it. The ledger's month count is one scalar aggregate.
    """
    from tallyframe.functions import month_start

    months = expenses.where(F.col("date").isNotNull()).select(month_start("date").alias("m")).distinct().count()
    d = F.trim(F.col("description"))
    rows = expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull() & F.col("description").isNotNull()
                          & (d != "") & (d != "N/A"))
    per_month = rows.groupBy("category", "description", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"), F.count("amount").alias("_k"))
    pairs = per_month.groupBy("category", "description").agg(
        F.count(F.lit(1)).cast("bigint").alias("months_present"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        (F.sum("_s").cast("double") / F.sum("_k")).alias("avg_amount"),
    )
    return pairs.where(F.col("months_present") >= F.lit(min_share_of_months * months))


def recurring_amount_changes(expenses: DataFrame, min_share_of_months: float = 0.75) -> DataFrame:
    """Recurring expenses whose amount differs from that of the latest earlier month with one, such as price rises.

    An expense is a (category, description) pair. Rows need a date and an
    amount above zero; repeated rows change nothing. An expense has an amount
    in a month if all its rows there agree on it, and it is recurring if it has
    one in at least ``min_share_of_months`` of the ledger's months.
    """
    from tallyframe.functions import month_start
    from tallyframe.session import cut_lineage

    rows = expenses.where("date is not null and category is not null and description is not null and amount > 0")
    # One row per expense and month, written once: the number of months and the changes both come from it.
    monthly = cut_lineage(rows.groupBy("category", "description", month_start("date").alias("month"))
                          .agg(F.min("amount").alias("amount"), F.max("amount").alias("most")))
    needed = min_share_of_months * monthly.select("month").distinct().count()
    # These windows hold one row per calendar month.
    expense = Window.partitionBy("category", "description")
    earlier = expense.orderBy("month")
    return (monthly.where("amount = most")
            .withColumn("months", F.count(F.lit(1)).over(expense))
            .withColumn("previous_month", F.lag("month").over(earlier))
            .withColumn("previous_amount", F.lag("amount").over(earlier))
            .where((F.col("months") >= F.lit(needed)) & (F.col("amount") != F.col("previous_amount")))
            .select("category", "description", "month", "previous_month", "previous_amount", "amount",
                    (F.col("amount") - F.col("previous_amount")).cast(MONEY).alias("change")))
