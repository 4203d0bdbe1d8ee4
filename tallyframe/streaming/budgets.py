"""Budget edits and budget alerts as streams.

Budget edits merge into a small versioned budgets table: each category
keeps the edit with the latest (changed_at, change_id), so an edit that
arrives after a later one loses to it. Alerts track running spend per
(month, category) in a versioned state table and emit an alert once, at the
entry that first takes spend above the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import month_start
from tallyframe.operators import ledger
from tallyframe.session import new_folder
from tallyframe.sources import tables
from tallyframe.streaming.common import (
    parquet_stream,
    read_batches,
    read_version_before,
    run_available,
    write_batch,
    write_version,
)

BUDGET_STATE = "category string, monthly_limit decimal(18,2), changed_at timestamp_ntz, change_id bigint"
SPEND_STATE = "month date, category string, spent decimal(18,2), alerted boolean"
ALERTS = "month date, category string, entry_id bigint, spent_after decimal(18,2), monthly_limit decimal(18,2)"
MONTHLY = "month date, category string, total decimal(18,2), n_entries bigint"


def stream_budget_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Budgets kept current from a stream of edits; invalid edits quarantined."""
    work = work_dir or new_folder(spark, "streams/budget_changes")
    root = f"{work}/budgets"
    base = tables.budgets(spark, tables_dir).select(
        "category", "monthly_limit", F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"))
    src = parquet_stream(spark, source or f"{tables_dir.rstrip('/')}/budget_changes.parquet", max_files_per_trigger)
    edits = ledger.budget_edits(src)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/staged", batch_id)
        staged = spark.read.parquet(f"{work}/staged/batch={batch_id}")
        write_batch(staged.where(F.col("reason").isNotNull()).select("change_id", "changed_at", "reason"),
                    f"{work}/quarantine", batch_id)
        winners = staged.where(F.col("reason").isNull()).groupBy("category").agg(
            F.max(F.struct("changed_at", "change_id", "monthly_limit")).alias("_w"))
        current = read_version_before(spark, root, batch_id, base)
        merged = current.join(winners, on="category", how="full_outer")
        newer = F.col("_w").isNotNull() & (
            F.col("changed_at").isNull()
            | (F.struct(F.col("_w.changed_at"), F.col("_w.change_id")) > F.struct("changed_at", "change_id")))
        write_version(merged.select(
            "category",
            F.when(newer, F.col("_w.monthly_limit")).otherwise(F.col("monthly_limit")).alias("monthly_limit"),
            F.when(newer, F.col("_w.changed_at")).otherwise(F.col("changed_at")).alias("changed_at"),
            F.when(newer, F.col("_w.change_id")).otherwise(F.col("change_id")).alias("change_id"),
        ), root, batch_id)

    run_available(edits.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(each))
    return read_version_before(spark, root, None, base).select("category", "monthly_limit")


def _accepted_stream(spark, tables_dir, source, max_files_per_trigger):
    src = parquet_stream(spark, source or f"{tables_dir.rstrip('/')}/expense_entries.parquet", max_files_per_trigger)
    checked = ledger.validate_entries(src)
    return checked.where(F.col("status") == "accepted").select(
        "entry_id", month_start("date").alias("month"), "category", "amount")


def stream_monthly_spend(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly spend per category from accepted entries, upserted into a result table as it changes.

    The running sums live in Spark's state store (one row per month and
    category, no watermark, so late entries still update their month);
    each batch's changed groups replace their rows in the result table.
    """
    work = work_dir or new_folder(spark, "streams/monthly_spend")
    root = f"{work}/result"
    sums = _accepted_stream(spark, tables_dir, source, max_files_per_trigger).groupBy("month", "category").agg(
        F.sum("amount").cast(tables.MONEY).alias("total"), F.count(F.lit(1)).cast("bigint").alias("n_entries"))
    empty = spark.createDataFrame([], MONTHLY)

    def each(changed: DataFrame, batch_id: int) -> None:
        current = read_version_before(spark, root, batch_id, empty)
        kept = current.join(changed.select("month", "category"), on=["month", "category"], how="left_anti")
        write_version(kept.unionByName(changed.select("month", "category", "total", "n_entries")), root, batch_id)

    run_available(sums.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
                  .foreachBatch(each))
    return read_version_before(spark, root, None, empty)


def first_crossings(entries: DataFrame, state: DataFrame, chunk: int = 4096) -> DataFrame:
    """Per (month, category): the first entry (by entry_id) whose running spend passes the limit.

    ``entries`` has entry_id, month, category, amount (positive) and
    monthly_limit; ``state`` has the spend and alert flag before them.
    Running sums are split in two levels so no window holds more than
    ``chunk`` entries or one row per chunk: sums within entry_id chunks, and
    a prefix over the chunk totals of each key.
    """
    key = ["month", "category"]
    x = entries.withColumn("_chunk", F.floor(F.col("entry_id") / F.lit(chunk)))
    chunks = x.groupBy(*key, "_chunk").agg(F.sum("amount").alias("_ct"))
    before = chunks.withColumn(
        "_before",
        F.coalesce(F.sum("_ct").over(Window.partitionBy(*key).orderBy("_chunk")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_ct")
    run = F.sum("amount").over(Window.partitionBy(*key, "_chunk").orderBy("entry_id")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = x.withColumn("_run", run).join(before, on=[*key, "_chunk"])
    joined = within.join(state, on=key, how="left").withColumn(
        "spent_after",
        (F.coalesce(F.col("spent"), F.lit(0)) + F.col("_before") + F.col("_run")).cast(tables.MONEY))
    over = joined.where((F.col("spent_after") > F.col("monthly_limit")) & ~F.coalesce(F.col("alerted"), F.lit(False)))
    first = over.groupBy(*key).agg(F.min_by(F.struct("entry_id", "spent_after", "monthly_limit"), "entry_id").alias("_f"))
    return first.select(*key, "_f.entry_id", "_f.spent_after", "_f.monthly_limit")


def stream_budget_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per (month, category) when accepted entries first take spend above the budget."""
    work = work_dir or new_folder(spark, "streams/budget_alerts")
    root = f"{work}/state"
    limits = tables.budgets(spark, tables_dir).where(F.col("monthly_limit").isNotNull())
    accepted = _accepted_stream(spark, tables_dir, source, max_files_per_trigger)
    empty = spark.createDataFrame([], SPEND_STATE)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.join(limits, on="category", how="inner"), f"{work}/staged", batch_id)
        staged = spark.read.parquet(f"{work}/staged/batch={batch_id}")
        state = read_version_before(spark, root, batch_id, empty)
        alerts = first_crossings(staged, state)
        write_batch(alerts, f"{work}/alerts", batch_id)
        written = spark.read.parquet(f"{work}/alerts/batch={batch_id}")
        sums = staged.groupBy("month", "category").agg(F.sum("amount").alias("_add"))
        new_state = (
            state.join(sums, on=["month", "category"], how="full_outer")
            .join(written.select("month", "category", F.lit(True).alias("_now")), on=["month", "category"], how="left")
            .select(
                "month", "category",
                (F.coalesce(F.col("spent"), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0))).cast(tables.MONEY).alias("spent"),
                (F.coalesce(F.col("alerted"), F.lit(False)) | F.coalesce(F.col("_now"), F.lit(False))).alias("alerted"),
            )
        )
        write_version(new_state, root, batch_id)

    run_available(accepted.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(each))
    return read_batches(spark, f"{work}/alerts", ALERTS).select("month", "category", "entry_id", "spent_after", "monthly_limit")
