"""Changing the ledger in bulk: validating entries, appending, deleting, editing budgets.

The interactive rules for one record become column expressions over a
table of submitted records, so a batch of any size is checked in one pass.
Redelivered records (equal entry or request ids) count once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import month_start, parse_amount, parse_ymd, strip_edges
from tallyframe.functions.text import (
    is_whole_number,
    normalized_number_text,
    whole_number_decimal,
    whole_number_long,
    whole_number_status,
)
from tallyframe.operators.ordering import consecutive_index
from tallyframe.session import broadcast_if_small, cut_lineage
from tallyframe.sources.tables import CATEGORIES, EXPENSE_COLUMNS, MONEY

ENTRY_RESULT_COLUMNS = ["entry_id", "status", "reason", "category", "description", "amount", "date"]


def category_at(position_text: Column, categories=CATEGORIES) -> Column:
    """Category named by 1-based position text (edges stripped, any Unicode digits); null if not 1..n."""
    t = normalized_number_text(position_text)
    pos = whole_number_decimal(t)
    ok = is_whole_number(t) & pos.between(1, len(categories))
    return F.when(ok, F.element_at(F.array(*[F.lit(c) for c in categories]), pos.cast("int")))


def entry_checks(entries: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Entries with their first failing check (or none) and the ledger fields they would form.

    Checks in order: category number 1..n; amount a finite decimal that is
    above 0.00 after rounding half up to cents; date a real year-month-day
    (blank means the submission day). A null field reads as empty.
    """
    category = category_at(F.col("category_no"), categories)
    amount = parse_amount(F.col("amount"))
    date_text = strip_edges(F.coalesce(F.col("date"), F.lit("")))
    date = F.when(date_text == "", F.to_date(F.col("submitted_at"))).otherwise(parse_ymd(date_text))
    description = strip_edges(F.coalesce(F.col("description"), F.lit("")))
    reason = (
        F.when(category.isNull(), F.lit("category"))
        .when(amount.isNull() | (amount <= 0), F.lit("amount"))
        .when(date.isNull(), F.lit("date"))
    )
    return entries.select(
        "entry_id",
        "submitted_at",
        reason.alias("reason"),
        category.alias("_category"),
        F.when(description == "", F.lit("N/A")).otherwise(description).alias("_description"),
        amount.cast(MONEY).alias("_amount"),
        date.alias("_date"),
    )


def validate_entries(entries: DataFrame, categories=CATEGORIES) -> DataFrame:
    """One row per distinct entry_id: status, reason and, when accepted, the formed ledger fields."""
    checked = entry_checks(entries.dropDuplicates(["entry_id"]), categories)
    ok = F.col("reason").isNull()
    return checked.select(
        "entry_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in ["category", "description", "amount", "date"]],
        "submitted_at",
    )


def append_entries(expenses: DataFrame, validated: DataFrame, start_after: int | None = None) -> DataFrame:
    """Accepted entries as ledger rows with ids M+1, M+2, ... in entry_id order.

    ``M`` is the ledger's largest id (0 if empty) unless ``start_after`` is
    given. Numbering is distributed (range partitions plus offsets).
    """
    if start_after is None:
        start_after = expenses.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    accepted = validated.where(F.col("status") == "accepted")
    numbered = consecutive_index(accepted, ["entry_id"], name="id", start=int(start_after) + 1)
    return numbered.select(*EXPENSE_COLUMNS)


def add_expenses(expenses: DataFrame, entries: DataFrame, categories=CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """(new ledger, rejected entries): the stored rows unchanged plus every accepted entry."""
    validated = validate_entries(entries, categories)
    new_rows = append_entries(expenses, validated)
    rejected = validated.where(F.col("status") == "rejected").select("entry_id", "submitted_at", "reason")
    return expenses.select(*EXPENSE_COLUMNS).unionByName(new_rows), rejected


def parsed_delete_requests(requests: DataFrame) -> DataFrame:
    """Requests with the id they name (or null) and a status: ok, not_a_number or out_of_range."""
    t = normalized_number_text(F.col("expense_id"))
    return requests.select(
        "request_id",
        "requested_at",
        "expense_id",
        whole_number_long(t).alias("id"),
        whole_number_status(t).alias("status"),
    )


def delete_expenses(expenses: DataFrame, requests: DataFrame) -> DataFrame:
    """The ledger without every row whose id a request names; repeated requests act once."""
    ids = parsed_delete_requests(requests).where(F.col("id").isNotNull()).select("id").distinct()
    # The ledger is only scanned: the named ids are broadcast when the size check allows.
    return expenses.join(broadcast_if_small(ids), on="id", how="left_anti").select(*EXPENSE_COLUMNS)


def unmatched_deletes(expenses: DataFrame, requests: DataFrame) -> DataFrame:
    """Each distinct request text that removes nothing, with its problem and how many requests carry it."""
    return unmatched_requests(expenses, parsed_delete_requests(requests))


def unmatched_requests(expenses: DataFrame, parsed: DataFrame) -> DataFrame:
    """The same for requests that :func:`parsed_delete_requests` has read."""
    numbers = parsed.where(F.col("status") == "ok")
    # Look the requested ids up in the ledger, not the other way round: the ledger is scanned once,
    # never shuffled, and the requested ids are broadcast when the size check allows.
    asked = broadcast_if_small(numbers.select("id").distinct())
    existing = expenses.select("id").join(asked, on="id", how="left_semi").distinct()
    found = numbers.join(existing, on="id", how="left_semi").select("expense_id").distinct()
    problems = parsed.join(found, on="expense_id", how="left_anti").select(
        "expense_id",
        "request_id",
        F.when(F.col("status") == "ok", F.lit("not_found")).otherwise(F.col("status")).alias("problem"),
    )
    return problems.groupBy("expense_id", "problem").agg(
        F.count_distinct("request_id").cast("bigint").alias("n_requests")
    )


def budget_edits(changes: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Budget edits with their category and limit when valid, and a reason when not."""
    category = category_at(F.col("category_no"), categories)
    limit = parse_amount(F.col("monthly_limit"))
    reason = F.when(category.isNull(), F.lit("category")).when(limit.isNull(), F.lit("monthly_limit"))
    return changes.select(
        "change_id",
        "changed_at",
        category.alias("category"),
        limit.cast(MONEY).alias("monthly_limit"),
        reason.alias("reason"),
    )


def set_budgets(budgets: DataFrame, changes: DataFrame, categories=CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """(new budgets, invalid edits): each category's latest valid edit wins, by (changed_at, change_id)."""
    edits = budget_edits(changes, categories)
    valid = edits.where(F.col("reason").isNull())
    latest = valid.groupBy("category").agg(
        F.max_by("monthly_limit", F.struct("changed_at", "change_id")).alias("monthly_limit")
    )
    kept = budgets.join(latest.select("category"), on="category", how="left_anti")
    invalid = edits.where(F.col("reason").isNotNull()).select("change_id", "changed_at", "reason")
    return kept.select("category", "monthly_limit").unionByName(latest), invalid


def invalid_ledger_rows(expenses: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Stored rows breaking an entry rule, with the first rule broken."""
    reason = (
        F.when(F.col("category").isNull() | ~F.col("category").isin(*categories), F.lit("category"))
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("amount"))
        .when(F.col("date").isNull(), F.lit("date"))
        .when(F.col("description").isNull(), F.lit("description"))
    )
    return expenses.select(*EXPENSE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def rejected_entries_summary(entries: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Rejections per (submission month, reason) and their share of that month's distinct entries."""
    validated = validate_entries(entries, categories).withColumn("month", month_start(F.to_date("submitted_at")))
    per_reason = (
        validated.where(F.col("status") == "rejected")
        .groupBy("month", "reason")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )
    per_month = validated.groupBy("month").agg(F.count(F.lit(1)).alias("_all"))
    return per_reason.join(per_month, on="month").select(
        "month",
        "reason",
        F.col("n_rejected").cast("bigint"),
        (F.col("n_rejected") / F.col("_all")).cast("double").alias("share"),
    )


def repair_rows(expenses: DataFrame, categories=CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """(repaired ledger, rows left out with their reason): every row meets the entry rules and every id names one expense.

    A category is matched apart from edge spaces and the case of A-Z; a blank
    description becomes ``N/A``. Rows without a listed category, an amount above
    0.00 or a date are left out, and equal rows count once. Of different rows
    with one id the first by date, category, description and amount keeps it;
    the others get new ids after the largest one stored, in order of their old
    id and those columns. Repairing the result again changes nothing.
    """
    lower = lambda c: F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    typed = lower(strip_edges("category"))
    names = F.create_map(*[x for c in categories for x in (F.lit(c.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))), F.lit(c))])
    description = strip_edges(F.coalesce("description", F.lit("")))
    checked = expenses.select(
        *EXPENSE_COLUMNS, names[typed].alias("_category"), F.when(description == "", "N/A").otherwise(description).alias("_description"))
    reason = (F.when(F.col("_category").isNull(), "category").when(F.col("amount").isNull() | (F.col("amount") <= 0), "amount")
              .when(F.col("date").isNull(), "date").when(F.col("id").isNull(), "id"))
    checked = checked.withColumn("reason", reason)
    left_out = checked.where("reason IS NOT NULL").select(*EXPENSE_COLUMNS, "reason")
    valid = cut_lineage(checked.where("reason IS NULL").select(
        "id", "date", F.col("_category").alias("category"), F.col("_description").alias("description"), "amount"))
    # Most ids name one row, which stays as it is: to find the others only the ids are shuffled, and only their rows are compared.
    repeated = broadcast_if_small(cut_lineage(valid.groupBy("id").count().where("count > 1").select("id")), 10_000_000)
    alone = valid.join(repeated, "id", "left_anti")
    rows = cut_lineage(valid.join(repeated, "id", "left_semi").distinct())
    # The first row of an id is found by partial minima, and the others by all five columns, which no two rows share:
    # an id that a third of all rows carry is never in one task.
    fields = ["date", "category", "description", "amount"]
    first = rows.groupBy("id").agg(F.min(F.struct(*fields)).alias("r")).select("id", "r.*")
    others = rows.join(first, EXPENSE_COLUMNS, "left_anti").withColumnRenamed("id", "old_id")
    largest = expenses.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    renamed = consecutive_index(others, ["old_id", *fields], name="id", start=largest + 1)
    return alone.select(*EXPENSE_COLUMNS).unionByName(first).unionByName(renamed.select(*EXPENSE_COLUMNS)), left_out
