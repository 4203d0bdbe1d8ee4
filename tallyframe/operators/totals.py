"""Stored monthly totals, kept current by what changed instead of a new sum over the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import month_start
from tallyframe.sources.tables import MONEY

TOTAL_COLUMNS = ["month", "category", "opening", "added", "removed", "closing", "n_rows"]
_MONTH = ["month", "category"]


def _money(total: Column) -> Column:
    return total.cast(MONEY)


def opening_totals(expenses: DataFrame) -> DataFrame:
    """Totals of a ledger (closing, n_rows) per month and category, for later changes to start from.

    Rows with a null date or category are left out; a null amount counts as 0.00.
    """
    return _signed(expenses, "amount", 1).groupBy(*_MONTH).agg(_money(F.sum("amount")).alias("closing"), F.sum("n_rows").alias("n_rows"))


def _signed(rows: DataFrame, name: str, n: int) -> DataFrame:
    return rows.where("date IS NOT NULL AND category IS NOT NULL").select(
        month_start("date").alias("month"), "category", F.coalesce("amount", F.lit(0)).cast(MONEY).alias(name), F.lit(n).cast("long").alias("n_rows"))


def roll_forward(stored: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``stored`` totals (month, category, closing, n_rows) after ledger rows were ``added`` and ``removed``.

    A row that was added and removed again belongs to both. Months and
    categories stay listed when their last row goes. The result has the stored
    total as opening, what was added and removed, the new closing total and the
    rows left, and can be given to the next call.
    """
    parts = [stored.select(*_MONTH, F.col("closing").alias("opening"), "n_rows"), _signed(added, "added", 1), _signed(removed, "removed", -1)]
    changes = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = changes.groupBy(*_MONTH).agg(
        *[_money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("opening", "added", "removed")], F.sum("n_rows").alias("n_rows"))
    return sums.withColumn("closing", _money(F.col("opening") + F.col("added") - F.col("removed"))).select(*TOTAL_COLUMNS)
