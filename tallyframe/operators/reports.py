"""Ledger reports: monthly and yearly sums, budget checks, top expenses and display forms.

Every report aggregates before it joins or ranks, so shuffles carry partial
sums rather than ledger rows. Month filters are written as date ranges so
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import money_text, month_start
from tallyframe.session import cut_lineage
from tallyframe.sources.tables import CATEGORIES, MONEY


def _money_sum(c: str = "amount") -> Column:
    """Exact sum of a money column, 0.00 when every value is missing."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _as_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    if as_of is None:
        return _dt.date.today()
    return _dt.date.fromisoformat(str(as_of))


def month_bounds(as_of) -> tuple[_dt.date, _dt.date]:
    """First day of ``as_of``'s month and first day of the next month."""
    day = _as_date(as_of)
    start = day.replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start, nxt


def total_spend(expenses: DataFrame) -> DataFrame:
    """Sum of every non-null amount in the ledger (one row, 0.00 if none)."""
    return expenses.agg(_money_sum().alias("total"))


def next_expense_id(expenses: DataFrame) -> DataFrame:
    """The id the next appended expense gets: largest id plus one, or 1 for an empty ledger."""
    return expenses.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint").alias("next_id"))


def filter_month(expenses: DataFrame, as_of) -> DataFrame:
    """Rows dated in ``as_of``'s calendar month, later days included, as a pushable range."""
    start, nxt = month_bounds(as_of)
    return expenses.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(nxt)))


def month_spend(expenses: DataFrame, as_of) -> DataFrame:
    """Spend per category in ``as_of``'s month; null categories left out."""
    return (
        filter_month(expenses, as_of)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(_money_sum().alias("spent"))
    )


def _check_status(limit: Column, spent: Column) -> list[Column]:
    remaining = (limit - spent).cast(MONEY)
    return [
        limit.cast(MONEY).alias("monthly_limit"),
        spent.cast(MONEY).alias("spent"),
        remaining.alias("remaining"),
        F.when(remaining >= 0, F.lit("ok")).otherwise(F.lit("over")).alias("status"),
    ]


def budget_check(expenses: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """Each budget row against its category's spend in ``as_of``'s month.

    Spend is aggregated first (one row per category), then joined to the
    budgets, so the join never sees ledger rows. Unbudgeted spend is left out;
    a missing limit counts as 0.00.
    """
    spend = month_spend(expenses, as_of)
    joined = budgets.join(spend, on="category", how="left")
    limit = F.coalesce(F.col("monthly_limit"), F.lit(0).cast(MONEY))
    spent = F.coalesce(F.col("spent"), F.lit(0).cast(MONEY))
    return joined.select("category", *_check_status(limit, spent))


def monthly_summary(expenses: DataFrame) -> DataFrame:
    """Spend per (month, category); rows with a null date or category are left out."""
    return (
        expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy(month_start("date").alias("month"), "category")
        .agg(_money_sum().alias("total"))
    )


def monthly_totals(expenses: DataFrame) -> DataFrame:
    """Spend and row count per month over all categories (null date or category left out)."""
    return (
        expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy(month_start("date").alias("month"))
        .agg(_money_sum().alias("total"), F.count(F.lit(1)).alias("n_rows"))
    )


def monthly_summary_report(expenses: DataFrame) -> DataFrame:
    """Monthly summary with each category's rank in its month and a total line per month.

    The month lines are summed from the (month, category) aggregate, never
    from ledger rows. Rank 1 is the largest total; ties go to the category
    first in binary order. Total lines have a null category and rank.
    """
    detail = monthly_summary(expenses)
    by_month = Window.partitionBy("month").orderBy(F.desc("total"), F.asc("category"))
    ranked = detail.withColumn("rank", F.row_number().over(by_month).cast("int"))
    totals = detail.groupBy("month").agg(
        F.lit(None).cast("string").alias("category"),
        F.sum("total").cast(MONEY).alias("total"),
        F.lit(None).cast("int").alias("rank"),
    )
    return ranked.unionByName(totals)


def budget_status_by_month(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """The budget check for every month that holds a dated ledger row, for every budget row.

    The month list is bounded by the calendar (twelve per year) and is
    attached to each budget row as a literal array, so no ledger-sized
    product is formed; spend is aggregated per (month, category) before the
    join.
    """
    months = [
        r["month"]
        for r in expenses.where(F.col("date").isNotNull())
        .select(month_start("date").alias("month"))
        .distinct()
        .collect()
    ]
    spend = (
        expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy(month_start("date").alias("month"), "category")
        .agg(F.sum("amount").alias("spent"))
    )
    grid = budgets.select(
        F.explode(F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")).alias("month"),
        "category",
        "monthly_limit",
    )
    joined = grid.join(spend, on=["month", "category"], how="left")
    limit = F.coalesce(F.col("monthly_limit"), F.lit(0).cast(MONEY))
    spent = F.coalesce(F.col("spent"), F.lit(0).cast(MONEY))
    return joined.select("month", "category", *_check_status(limit, spent))


def unbudgeted_spend(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Monthly spend in categories with no budget row, which the budget check leaves out."""
    rows = expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull())
    outside = rows.join(budgets.select("category"), on="category", how="left_anti")
    return outside.groupBy(month_start("date").alias("month"), "category").agg(
        _money_sum().alias("spent"), F.count(F.lit(1)).alias("n_rows")
    )


def _top_order(kind: str) -> list[Column]:
    """Tie-broken ordering for the top-expense reports."""
    rest = {
        "top": ["date", "category", "description"],
        "month": ["category", "description"],
        "category": ["date", "description"],
    }[kind]
    return [F.desc("amount"), F.asc("id")] + [F.asc_nulls_first(c) for c in rest]


def top_expenses(expenses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest amounts, formatted for display, with their rank.

    Ordered by amount, then id, date, category and description so that ties
    are stable. The limit runs as a distributed top-k (each partition keeps
    ``n`` rows) and formatting happens after it.
    """
    top = expenses.where(F.col("amount").isNotNull()).orderBy(*_top_order("top")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_top_order("top"))).cast("int"))
    return ranked.select(
        "rank",
        "id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "category",
        "description",
        money_text("amount").alias("amount"),
    )


def _top_per_group(rows: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    # rank <= n over a window lets Spark insert a partial per-group limit
    # before the shuffle, so a large month or category ships n rows per task.
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_expenses_per_month(expenses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest expenses of each calendar month, ranked."""
    rows = expenses.where(F.col("date").isNotNull() & F.col("amount").isNotNull()).withColumn(
        "month", month_start("date")
    )
    out = _top_per_group(rows, "month", _top_order("month"), n)
    return out.select("month", "rank", "id", "date", "category", "description", "amount")


def top_expenses_per_category(expenses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest expenses of each category (exact text), ranked."""
    rows = expenses.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
    out = _top_per_group(rows, "category", _top_order("category"), n)
    return out.select("category", "rank", "id", "date", "description", "amount")


def list_expenses(expenses: DataFrame, ordered: bool = True) -> DataFrame:
    """Every ledger row with the date as yyyy-MM-dd and the amount as money text, by id."""
    out = expenses.select(
        "id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "category",
        "description",
        money_text("amount").alias("amount"),
    )
    return out.orderBy("id") if ordered else out


def spend_pivot(expenses: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Monthly spend with one column per listed category and one for everything else.

    Written as conditional sums in one aggregate instead of ``pivot``, which
    would need a second aggregation pass.
    """
    rows = expenses.where(F.col("date").isNotNull())
    listed = F.col("category").isin(*categories)
    sums = [
        F.coalesce(F.sum(F.when(F.col("category") == F.lit(cat), F.col("amount"))), F.lit(0))
        .cast(MONEY)
        .alias(cat.lower())
        for cat in categories
    ]
    other = (
        F.coalesce(F.sum(F.when(F.col("category").isNull() | ~listed, F.col("amount"))), F.lit(0))
        .cast(MONEY)
        .alias("unlisted")
    )
    return rows.groupBy(month_start("date").alias("month")).agg(*sums, other)


def yearly_summary(expenses: DataFrame) -> DataFrame:
    """Spend per (year, category), per year and overall, marked by ``level``.

    Year and grand totals are summed from the (year, category) aggregate.
    """
    detail = (
        expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy(F.year("date").cast("int").alias("year"), "category")
        .agg(_money_sum().alias("total"))
    )
    per_year = detail.groupBy("year").agg(F.sum("total").alias("total"))
    overall = detail.agg(F.sum("total").alias("total"))
    return (
        detail.select("year", "category", F.lit("category").alias("level"), "total")
        .unionByName(
            per_year.select("year", F.lit(None).cast("string").alias("category"),
                            F.lit("year").alias("level"), F.col("total").cast(MONEY).alias("total"))
        )
        .unionByName(
            overall.select(
                F.lit(None).cast("int").alias("year"), F.lit(None).cast("string").alias("category"),
                F.lit("all").alias("level"), F.coalesce("total", F.lit(0)).cast(MONEY).alias("total"))
        )
    )


def limit_history(budgets: DataFrame, edits: DataFrame) -> DataFrame:
    """The limit in force at each month's end: category, monthly_limit, since (month), until (month, exclusive; null for the latest).

    ``budgets`` holds before any edit, its null limits count as 0.00. ``edits``
    has change_id, changed_at, category and monthly_limit, valid ones only; the
    last edit of a month decides, by time and then change_id.
    """
    last = edits.groupBy("category", month_start(F.to_date("changed_at")).alias("since")).agg(
        F.max_by("monthly_limit", F.struct("changed_at", "change_id")).alias("monthly_limit"))
    # Budgets sort before every month: null comes first.
    stored = budgets.select("category", F.lit(None).cast("date").alias("since"), F.coalesce("monthly_limit", F.lit(0)).cast(MONEY).alias("monthly_limit"))
    by_month = Window.partitionBy("category").orderBy("since")
    return stored.unionByName(last).withColumn("until", F.lead("since").over(by_month))


def historic_budget_check(expenses: DataFrame, budgets: DataFrame, edits: DataFrame) -> DataFrame:
    """Every month's spend against the limit in force at its end; later edits never change a month.

    One row per month with any expense and category with a limit then.
    """
    dated = expenses.where(F.col("date").isNotNull()).groupBy(month_start("date").alias("month"), "category").agg(_money_sum().alias("spent"))
    dated = cut_lineage(dated)
    months = dated.select("month").distinct()
    ends = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if ends["first"] is None:
        months_of = F.array().cast("array<date>")
    else:
        since = F.greatest(F.coalesce("since", F.lit(ends["first"])), F.lit(ends["first"]))
        until = F.least(F.coalesce(F.add_months("until", -1), F.lit(ends["last"])), F.lit(ends["last"]))
        months_of = F.when(since <= until, F.sequence(since, until, F.expr("interval 1 month")))
    limits = limit_history(budgets, edits).select("category", "monthly_limit", F.explode(months_of).alias("month"))
    checked = limits.join(months, "month", "left_semi").join(dated, ["month", "category"], "left")
    spent = F.coalesce("spent", F.lit(0)).cast(MONEY)
    remaining = (F.col("monthly_limit") - spent).cast(MONEY)
    return checked.select("month", "category", "monthly_limit", spent.alias("spent"), remaining.alias("remaining"),
                          F.when(remaining >= 0, "ok").otherwise("over").alias("status"))
