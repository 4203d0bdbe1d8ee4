"""Jobs that change the stored ledger or budgets, and checks on what is stored.

A changed ledger or budget table is written as a new Parquet snapshot under
the session's shared folder and read back from there; the snapshot being
read is never written over. Records that fail a check go to a quarantine
table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import month_start
from tallyframe.operators import ledger, merging
from tallyframe.session import cut_lineage, new_folder
from tallyframe.sources import csv_files, ledger_files, tables
from tallyframe.sources.tables import read_table


def write_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new Parquet table (never over an existing one) and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def validate_expenses(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status, reason and formed fields of every distinct submitted entry; rejections quarantined."""
    entries = read_table(spark, tables_dir, "expense_entries")
    checked = write_snapshot(ledger.validate_entries(entries), new_folder(spark, "validated_entries"))
    rejected = checked.where(F.col("status") == "rejected").select("entry_id", "submitted_at", "reason")
    rejected.write.mode("errorifexists").parquet(quarantine_dir or new_folder(spark, "quarantine/entries"))
    return checked.select(*ledger.ENTRY_RESULT_COLUMNS)


def add_expenses(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None,
                 quarantine_dir: str | None = None) -> DataFrame:
    """The ledger with every accepted entry appended under the next ids, as a new snapshot."""
    expenses = tables.expenses(spark, tables_dir)
    entries = read_table(spark, tables_dir, "expense_entries")
    # Validated once into the shared folder; numbering and quarantine read the written rows.
    checked = cut_lineage(ledger.validate_entries(entries))
    checked.where(F.col("status") == "rejected").select("entry_id", "submitted_at", "reason").write.mode(
        "errorifexists").parquet(quarantine_dir or new_folder(spark, "quarantine/entries"))
    new_rows = ledger.append_entries(expenses, checked)
    return write_snapshot(expenses.unionByName(new_rows), snapshot_dir or new_folder(spark, "ledger"))


def delete_expenses(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None,
                    report_dir: str | None = None) -> DataFrame:
    """The ledger without the rows named by delete requests, as a new snapshot; misses reported.

    The snapshot names the stored files that hold no such row and has new ones for the others.
    """
    # Read once and written: the deletion and the report both use the parsed requests.
    requests = cut_lineage(ledger.parsed_delete_requests(read_table(spark, tables_dir, "delete_requests")))
    left, removed = ledger_files.delete_ids(spark, f"{tables_dir.rstrip('/')}/expenses.parquet", requests,
                                            snapshot_dir or new_folder(spark, "ledger"))
    ledger.unmatched_requests(removed, requests).write.mode("errorifexists").parquet(
        report_dir or new_folder(spark, "quarantine/deletes"))
    return left


def set_budgets(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None,
                quarantine_dir: str | None = None) -> DataFrame:
    """Budgets after applying every valid edit (latest wins), as a new snapshot; invalid edits reported."""
    budgets = tables.budgets(spark, tables_dir)
    changes = read_table(spark, tables_dir, "budget_changes")
    new_budgets, invalid = ledger.set_budgets(budgets, changes)
    invalid.write.mode("errorifexists").parquet(quarantine_dir or new_folder(spark, "quarantine/budget_changes"))
    return write_snapshot(new_budgets, snapshot_dir or new_folder(spark, "budgets"))


def unmatched_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete request texts that would remove nothing, with the reason."""
    return ledger.unmatched_deletes(tables.expenses(spark, tables_dir), read_table(spark, tables_dir, "delete_requests"))


def rejected_entries_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected entries per submission month and reason, with their share."""
    return ledger.rejected_entries_summary(read_table(spark, tables_dir, "expense_entries"))


def invalid_ledger_rows(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Stored ledger rows that break an entry rule, written to a quarantine table."""
    bad = ledger.invalid_ledger_rows(tables.expenses(spark, tables_dir))
    return write_snapshot(bad, quarantine_dir or new_folder(spark, "quarantine/ledger_rows"))


def repair_ledger(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """The stored ledger with every row made valid and every id unique, as a new snapshot; rows left out are quarantined."""
    repaired, left_out = ledger.repair_rows(tables.expenses(spark, tables_dir))
    left_out.write.mode("errorifexists").parquet(quarantine_dir or new_folder(spark, "quarantine/ledger_repair"))
    return write_snapshot(repaired, snapshot_dir or new_folder(spark, "ledger"))


def merge_ledgers(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The stored ledger with the standing charges that it lacks, as a new snapshot."""
    expenses = tables.expenses(spark, tables_dir)
    added = merging.new_expenses(expenses, read_table(spark, tables_dir, "standing_expenses"))
    return write_snapshot(expenses.unionByName(added), snapshot_dir or new_folder(spark, "ledger"))


def ledger_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The ledger written as a headed CSV snapshot and read back with the ledger schema."""
    folder = folder or new_folder(spark, "ledger_csv")
    csv_files.write_expenses(tables.expenses(spark, tables_dir), folder)
    return csv_files.read_expenses(spark, folder)


def budgets_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The budgets written as a headed CSV snapshot and read back with the budget schema."""
    folder = folder or new_folder(spark, "budgets_csv")
    csv_files.write_budgets(tables.budgets(spark, tables_dir), folder)
    return csv_files.read_budgets(spark, folder)


def write_ledger_by_month(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The ledger stored partitioned by month (null dates in their own part) and read back.

    Monthly reports over the result prune to the month folders they need.
    """
    folder = folder or new_folder(spark, "ledger_by_month")
    exp = tables.expenses(spark, tables_dir).withColumn("month", month_start("date"))
    # Range partitions on (month, id) are balanced even when one month is large, and each task
    # holds one or two months, so each writes few files instead of one per month it meets.
    exp.repartitionByRange("month", "id").write.mode("errorifexists").partitionBy("month").parquet(folder)
    back = spark.read.parquet(folder)
    return back.select(*tables.EXPENSE_COLUMNS, F.col("month").cast("date").alias("month"))
