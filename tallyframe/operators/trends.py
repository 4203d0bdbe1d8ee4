"""Spend over time: shares, month-on-month change, rolling sums, month-to-date, calendars, forecasts.

Each starts from an aggregate (per month or per day and category), so the
windows below run over at most one row per calendar period and category,
never over ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import month_start
from tallyframe.operators.reports import monthly_summary
from tallyframe.sources.tables import CATEGORIES, MONEY


def _month_index(c: str = "month"):
    return F.year(c) * 12 + F.month(c) - 1


def category_share_of_month(expenses: DataFrame) -> DataFrame:
    """Each category's total, its month's total and its share of it (null when the month sums to 0)."""
    totals = monthly_summary(expenses)
    # Month totals are one row per month, joined back (broadcast when small) rather than a window
    # that would hold every category of a month in one task.
    per_month = totals.groupBy("month").agg(F.sum("total").cast(MONEY).alias("month_total"))
    return totals.join(per_month, on="month").withColumn(
        "share",
        F.when(F.col("month_total") != 0,
               F.col("total").cast("double") / F.col("month_total").cast("double")),
    )


def month_over_month_change(expenses: DataFrame) -> DataFrame:
    """Change of each category's total against the calendar month just before.

    A gap month is not skipped: the previous total is null unless the row
    before in the category is exactly one month earlier.
    """
    totals = monthly_summary(expenses)
    w = Window.partitionBy("category").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total").over(w)
    out = totals.withColumn(
        "prev_total",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_total).cast(MONEY),
    )
    change = (F.col("total") - F.col("prev_total")).cast(MONEY)
    return out.select(
        "month",
        "category",
        "total",
        "prev_total",
        change.alias("change"),
        F.when(F.col("prev_total") != 0,
               change.cast("double") / F.col("prev_total").cast("double")).alias("pct_change"),
    )


def rolling_three_month_spend(expenses: DataFrame) -> DataFrame:
    """Each category's spend over its month and the two calendar months before it."""
    totals = monthly_summary(expenses).withColumn("_m", _month_index())
    w = Window.partitionBy("category").orderBy("_m").rangeBetween(-2, 0)
    return totals.select(
        "month",
        "category",
        F.sum("total").over(w).cast(MONEY).alias("rolling_total"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def daily_category_spend(expenses: DataFrame) -> DataFrame:
    """Spend per (date, category) over rows with both set."""
    return (
        expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy("date", "category")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("day_total"))
    )


def month_to_date_spend(expenses: DataFrame) -> DataFrame:
    """Daily spend per category and its running total from the first of the month."""
    daily = daily_category_spend(expenses)
    w = (
        Window.partitionBy("category", month_start("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("day_total").over(w).cast(MONEY))


def first_over_budget_day(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """First day of each month on which a budgeted category's month-to-date spend exceeds its limit."""
    mtd = month_to_date_spend(expenses)
    limits = budgets.where(F.col("monthly_limit").isNotNull()).select("category", "monthly_limit")
    over = mtd.join(limits, on="category", how="inner").where(
        F.col("month_to_date") > F.col("monthly_limit")
    )
    first = over.groupBy(month_start("date").alias("month"), "category").agg(
        F.min_by(F.struct("date", "month_to_date", "monthly_limit"), F.col("date")).alias("_f")
    )
    return first.select(
        "month",
        "category",
        F.col("_f.date").alias("first_day"),
        F.col("_f.month_to_date").alias("month_to_date"),
        F.col("_f.monthly_limit").alias("monthly_limit"),
    )


def daily_spend_calendar(expenses: DataFrame) -> DataFrame:
    """Spend and row count for every day from the first to the last ledger date, empty days as 0.

    The calendar is generated from the date range (one row per day, bounded
    by the span of the ledger) and left-joined to the daily aggregate.
    """
    dated = expenses.where(F.col("date").isNotNull())
    daily = dated.groupBy("date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    days = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.join(daily, on="date", how="left").select(
        "date",
        F.coalesce("total", F.lit(0).cast(MONEY)).alias("total"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def spend_trend_forecast(expenses: DataFrame, categories=CATEGORIES, months: int = 12) -> DataFrame:
    """Next month's spend per listed category from a least-squares line over the last ``months`` months.

    Months without spend count as 0, so only months with spend contribute to
    the sums: with x = 0..months-1 the normal equations need just n, sum(y)
    and sum(x*y), all from one aggregate over the monthly totals. The latest
    month is one scalar aggregate; the month range then reaches the scan as a
    pushed date filter.
    """
    spark = expenses.sparkSession
    last_day = expenses.agg(F.max("date").alias("d")).first()["d"]
    listed = spark.createDataFrame([(c,) for c in categories], "category string")
    if last_day is None:
        return listed.where(F.lit(False)).select(
            "category",
            F.lit(None).cast("date").alias("forecast_month"),
            F.lit(None).cast("double").alias("forecast"),
            F.lit(None).cast("double").alias("slope"),
        )
    last = last_day.replace(day=1)
    first_index = last.year * 12 + last.month - 1 - (months - 1)
    first = last.replace(year=first_index // 12, month=first_index % 12 + 1)
    recent = expenses.where((F.col("date") >= F.lit(first)) & F.col("category").isin(*categories))
    totals = monthly_summary(recent).withColumn("_x", _month_index() - F.lit(first_index))
    x = F.col("_x").cast("double")
    y = F.col("total").cast("double")
    sums = totals.groupBy("category").agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    n = float(months)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    fitted = listed.join(sums, on="category", how="left").select(
        "category",
        F.coalesce("sy", F.lit(0.0)).alias("sy"),
        F.coalesce("sxy", F.lit(0.0)).alias("sxy"),
    )
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    return fitted.select(
        "category",
        F.add_months(F.lit(last), 1).alias("forecast_month"),
        (intercept + slope * F.lit(n)).alias("forecast"),
        slope.alias("slope"),
    )


def budget_pace_forecast(expenses: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """Each budget row against its category's spend so far in ``as_of``'s month and the month-end pace.

    Spend counts rows dated from the first of the month up to and including
    ``as_of``. The projection scales it to the whole month
    (spent x days in month / day of month). Status is ``over`` when spend
    already exceeds the limit, ``on_pace_to_exceed`` when only the
    projection does, else ``ok``. A missing limit counts as 0.00.
    """
    from tallyframe.operators.reports import _as_date, month_bounds

    day = _as_date(as_of)
    start, nxt = month_bounds(day)
    days_in_month = (nxt - start).days
    spend = (
        expenses.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(day)) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("amount").alias("_spent"))
    )
    limit = F.coalesce(F.col("monthly_limit"), F.lit(0)).cast(MONEY)
    spent = F.coalesce(F.col("_spent"), F.lit(0)).cast(MONEY)
    projected = spent.cast("double") * F.lit(float(days_in_month)) / F.lit(float(day.day))
    return budgets.join(spend, on="category", how="left").select(
        "category",
        limit.alias("monthly_limit"),
        spent.alias("spent_to_date"),
        projected.alias("projected"),
        F.when(spent > limit, F.lit("over")).when(projected > limit.cast("double"), F.lit("on_pace_to_exceed"))
        .otherwise(F.lit("ok")).alias("status"),
    )


def category_spend_by_weekday(expenses: DataFrame) -> DataFrame:
    """Spend and row count per category and ISO weekday (1 = Monday ... 7 = Sunday)."""
    return (
        expenses.where(F.col("date").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", (F.weekday("date") + 1).cast("int").alias("weekday"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total"),
             F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )
