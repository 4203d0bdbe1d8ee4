"""Report jobs over the stored ledger and budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import ledger, reports, trends
from tallyframe.sources import tables
from tallyframe.sources.tables import read_table


def latest_ledger_day(expenses: DataFrame):
    """The ledger's last dated day: the default 'today' for month-of reports over stored data."""
    return expenses.agg(F.max("date").alias("d")).first()["d"]


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per calendar month and category."""
    return reports.monthly_summary(tables.expenses(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and row count per calendar month."""
    return reports.monthly_totals(tables.expenses(spark, tables_dir))


def monthly_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary with ranks and a total line per month."""
    return reports.monthly_summary_report(tables.expenses(spark, tables_dir))


def total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all ledger amounts."""
    return reports.total_spend(tables.expenses(spark, tables_dir))


def next_expense_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id the next appended expense would get."""
    return reports.next_expense_id(tables.expenses(spark, tables_dir))


def filter_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Ledger rows in the month of ``as_of`` (default: the ledger's last dated day)."""
    exp = tables.expenses(spark, tables_dir)
    return reports.filter_month(exp, as_of or latest_ledger_day(exp))


def month_spend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Spend per category in the month of ``as_of`` (default: the ledger's last dated day)."""
    exp = tables.expenses(spark, tables_dir)
    return reports.month_spend(exp, as_of or latest_ledger_day(exp))


def budget_check_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Budget check for the month of ``as_of`` (default: the ledger's last dated day)."""
    exp = tables.expenses(spark, tables_dir)
    return reports.budget_check(exp, tables.budgets(spark, tables_dir), as_of or latest_ledger_day(exp))


def budget_status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget check for every month of the ledger."""
    return reports.budget_status_by_month(tables.expenses(spark, tables_dir), tables.budgets(spark, tables_dir))


def unbudgeted_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend in categories without a budget."""
    return reports.unbudgeted_spend(tables.expenses(spark, tables_dir), tables.budgets(spark, tables_dir))


def top_expenses(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The largest expenses, formatted for display."""
    return reports.top_expenses(tables.expenses(spark, tables_dir), n)


def top_expenses_per_month(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The largest expenses of each month."""
    return reports.top_expenses_per_month(tables.expenses(spark, tables_dir), n)


def top_expenses_per_category(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The largest expenses of each category."""
    return reports.top_expenses_per_category(tables.expenses(spark, tables_dir), n)


def list_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row in display form (a display sorts it by id; the order is not part of the result)."""
    return reports.list_expenses(tables.expenses(spark, tables_dir), ordered=False)


def spend_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend with a column per listed category."""
    return reports.spend_pivot(tables.expenses(spark, tables_dir))


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per year and category with year and grand totals."""
    return reports.yearly_summary(tables.expenses(spark, tables_dir))


def category_share_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its month's spend."""
    return trends.category_share_of_month(tables.expenses(spark, tables_dir))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each category's spend against the month before."""
    return trends.month_over_month_change(tables.expenses(spark, tables_dir))


def rolling_three_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's spend over three calendar months."""
    return trends.rolling_three_month_spend(tables.expenses(spark, tables_dir))


def month_to_date_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend per category and its month-to-date total."""
    return trends.month_to_date_spend(tables.expenses(spark, tables_dir))


def first_over_budget_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each month a budgeted category goes over its limit."""
    return trends.first_over_budget_day(tables.expenses(spark, tables_dir), tables.budgets(spark, tables_dir))


def daily_spend_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend for every day of the ledger's date range."""
    return trends.daily_spend_calendar(tables.expenses(spark, tables_dir))


def spend_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's spend per listed category from a twelve-month trend."""
    return trends.spend_trend_forecast(tables.expenses(spark, tables_dir))


def budget_pace_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Budget rows against month-to-date spend and its month-end pace (default day: the ledger's last)."""
    exp = tables.expenses(spark, tables_dir)
    return trends.budget_pace_forecast(exp, tables.budgets(spark, tables_dir), as_of or latest_ledger_day(exp))


def category_spend_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per category and day of the week."""
    return trends.category_spend_by_weekday(tables.expenses(spark, tables_dir))


def historic_budget_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past month's spend against the limit that was in force at its end."""
    edits = ledger.budget_edits(read_table(spark, tables_dir, "budget_changes")).where("reason IS NULL")
    return reports.historic_budget_check(tables.expenses(spark, tables_dir), tables.budgets(spark, tables_dir), edits)
