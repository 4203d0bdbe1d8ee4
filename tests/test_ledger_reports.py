"""Ledger report jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tallyframe.plans import ledger_reports, reference_sql
from tests.oracle import assert_same_rows

REPORTS = [
    "monthly_summary",
    "monthly_totals",
    "monthly_summary_report",
    "total_spend",
    "next_expense_id",
    "filter_month",
    "month_spend",
    "budget_check_report",
    "budget_status_by_month",
    "unbudgeted_spend",
    "top_expenses",
    "top_expenses_per_month",
    "top_expenses_per_category",
    "list_expenses",
    "spend_pivot",
    "yearly_summary",
    "category_share_of_month",
    "month_over_month_change",
    "rolling_three_month_spend",
    "month_to_date_spend",
    "first_over_budget_day",
    "daily_spend_calendar",
    "spend_trend_forecast",
    "budget_pace_forecast",
    "category_spend_by_weekday",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(ledger_reports, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, reference_sql()[name])
