"""A ledger table changed in place by streams: the stored ledger, row folders per batch, delete tombstones.

Batch 0 is the stored ledger itself, referenced by path (``base`` holds it)
rather than copied. Rows appended later live under ``rows/batch=<k>`` and
deletes under ``deletes/batch=<k>`` (the ids a batch deleted). A delete in batch k removes every row with that
id written in batch k or before; rows written later with a reused id stay.
Reading applies the tombstones with one join on id, after reducing the
tombstones to the latest delete per id, so a hot id is one row on that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators import ledger
from tallyframe.session import broadcast_if_small, new_folder, read_text, write_text
from tallyframe.sources import tables
from tallyframe.streaming.common import parquet_stream, read_batches, run_available, write_batch

UNMATCHED_SCHEMA = "request_id bigint, requested_at timestamp_ntz, expense_id string, problem string"


ROW_SCHEMA = T.StructType(list(tables.EXPENSES_SCHEMA.fields) + [T.StructField("batch", T.IntegerType())])


def start_ledger(spark: SparkSession, root: str, base_path: str) -> None:
    """Create the ledger table at ``root`` over the stored ledger at ``base_path`` (once)."""
    if read_text(spark, f"{root}/base") is None:
        write_text(spark, f"{root}/base", base_path)


def ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row ever written to the ledger table, with the batch that wrote it (0 for stored rows)."""
    base = spark.read.parquet(read_text(spark, f"{root}/base")).select(
        *tables.EXPENSE_COLUMNS, F.lit(0).cast("int").alias("batch"))
    appended = read_batches(spark, f"{root}/rows", ROW_SCHEMA)
    return base.unionByName(appended.select(*tables.EXPENSE_COLUMNS, F.col("batch").cast("int")))


def read_ledger(spark: SparkSession, root: str, as_of_batch: int | None = None) -> DataFrame:
    """Rows of the ledger table at ``root`` after batch ``as_of_batch`` (default: all), with their batch."""
    rows = ledger_rows(spark, root)
    deletes = read_batches(spark, f"{root}/deletes", "id bigint, batch int")
    if as_of_batch is not None:
        rows = rows.where(F.col("batch") <= as_of_batch)
        deletes = deletes.where(F.col("batch") <= as_of_batch)
    last = deletes.groupBy("id").agg(F.max("batch").alias("_deleted_in"))
    kept = rows.join(last, on="id", how="left").where(
        F.col("_deleted_in").isNull() | (F.col("_deleted_in") < F.col("batch")))
    return kept.drop("_deleted_in")


def present_ids(spark: SparkSession, root: str, ids: DataFrame, as_of_batch: int) -> DataFrame:
    """Those of ``ids`` that name a row of the ledger table after batch ``as_of_batch``.

    Rows and tombstones are first cut down to the asked ids with a semi-join
    (the ids broadcast when the size check allows), so no ledger-sized data
    is shuffled per batch.
    """
    asked = broadcast_if_small(ids.select("id").distinct())
    rows = ledger_rows(spark, root).where(F.col("batch") <= as_of_batch)
    rows = rows.join(asked, on="id", how="left_semi").select("id", "batch")
    deletes = read_batches(spark, f"{root}/deletes", "id bigint, batch int").where(F.col("batch") <= as_of_batch)
    last = deletes.join(asked, on="id", how="left_semi").groupBy("id").agg(F.max("batch").alias("_deleted_in"))
    alive = rows.join(last, on="id", how="left").where(
        F.col("_deleted_in").isNull() | (F.col("_deleted_in") < F.col("batch")))
    return alive.select("id").distinct()


def stream_apply_deletes(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delete requests applied to a ledger table as they arrive; misses reported to a side table."""
    work = work_dir or new_folder(spark, "streams/apply_deletes")
    root = f"{work}/ledger"
    start_ledger(spark, root, f"{tables_dir.rstrip('/')}/expenses.parquet")
    src = parquet_stream(spark, source or f"{tables_dir.rstrip('/')}/delete_requests.parquet", max_files_per_trigger)
    requests = ledger.parsed_delete_requests(src.dropDuplicates(["request_id"]))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/staged", batch_id)
        staged = spark.read.parquet(f"{work}/staged/batch={batch_id}")
        named = staged.where(F.col("id").isNotNull())
        found = named.join(present_ids(spark, root, named, batch_id), on="id", how="left_semi")
        write_batch(found.select("id").distinct(), f"{root}/deletes", batch_id + 1)
        unmatched = staged.join(found.select("request_id"), on="request_id", how="left_anti").select(
            "request_id", "requested_at", "expense_id",
            F.when(F.col("status") == "ok", F.lit("not_found")).otherwise(F.col("status")).alias("problem"),
        )
        write_batch(unmatched, f"{work}/unmatched", batch_id)

    run_available(requests.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(each))
    return read_ledger(spark, root).select(*tables.EXPENSE_COLUMNS)
