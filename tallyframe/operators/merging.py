"""Merging a second ledger into the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordering import consecutive_index
from tallyframe.operators.reports import next_expense_id
from tallyframe.session import cut_lineage
from tallyframe.sources.tables import EXPENSE_COLUMNS

EXPENSE = ["date", "category", "description", "amount"]


def new_expenses(stored: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of ``second`` that ``stored`` lacks, under the next free ids in the order of their old ones.

    Expenses are the same if all but their ids are equal, null equal to null.
    Of those that the stored ledger holds under k ids, the k rows with the
    smallest old ids are left out, so merging the same ledger again adds
    nothing. Repeated rows of ``second`` count once.

    Places among equal expenses come from one numbering of all rows, so an
    expense that makes up much of a ledger doesn't meet in one task.
    """
    numbered = consecutive_index(second.select(*EXPENSE_COLUMNS).distinct(), [*EXPENSE, "id"], "_place")
    first = cut_lineage(numbered.groupBy(*EXPENSE).agg(F.min("_place").alias("_first")))
    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in EXPENSE]
    # Only expenses that both ledgers hold can lose rows, so the stored rows are matched first and only those found are counted.
    found = stored.alias("s").join(first.alias("f"), same("s", "f")).select("f.*", "s.id")
    known = cut_lineage(found.distinct().groupBy(*EXPENSE, "_first").agg(F.count("id").alias("_held")))
    added = (numbered.alias("n").join(known.alias("k"), same("n", "k"), "left")
             .where("_held is null or _place - _first >= _held").select("n.*").drop("_place"))
    start = next_expense_id(stored).first()[0]
    return (consecutive_index(added, ["id", *EXPENSE], "_new", start)
            .select(F.col("_new").alias("id"), *EXPENSE))
