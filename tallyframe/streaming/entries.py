"""Submitted entries as a stream: pass each once, validate, append to the ledger with consecutive ids.

Redeliveries are dropped by Spark's streaming deduplication on entry_id.
The promised data bounds no lateness, so no watermark evicts ids: the
state grows with the distinct ids seen and belongs in a disk-backed state
store (RocksDB) on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators import ledger
from tallyframe.session import fs_path, new_folder, path_exists, read_text, write_text
from tallyframe.sources import tables
from tallyframe.streaming.common import parquet_stream, read_batches, run_available, write_batch
from tallyframe.streaming.ledger_table import read_ledger, start_ledger

ENTRY_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", tables.MONEY),
        T.StructField("date", T.DateType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

QUARANTINE_SCHEMA = "entry_id bigint, submitted_at timestamp_ntz, reason string"


def _source(spark, tables_dir, source, max_files_per_trigger):
    return parquet_stream(spark, source or f"{tables_dir.rstrip('/')}/expense_entries.parquet", max_files_per_trigger)


def stream_dedup_entries(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct entry passed on once to a Parquet file sink (exactly once across restarts)."""
    work = work_dir or new_folder(spark, "streams/dedup_entries")
    once = _source(spark, tables_dir, source, max_files_per_trigger).dropDuplicates(["entry_id"])
    run_available(
        once.writeStream.format("parquet")
        .option("path", f"{work}/entries")
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    return spark.read.parquet(f"{work}/entries")


def stream_validate_entries(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct entry validated as it arrives; rejections also go to a quarantine sink."""
    work = work_dir or new_folder(spark, "streams/validate_entries")
    checked = ledger.validate_entries(_source(spark, tables_dir, source, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/results", batch_id)
        written = spark.read.parquet(f"{work}/results/batch={batch_id}")
        write_batch(written.where(F.col("status") == "rejected").select("entry_id", "submitted_at", "reason"),
                    f"{work}/quarantine", batch_id)

    run_available(checked.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(each))
    return read_batches(spark, f"{work}/results", ENTRY_RESULT_SCHEMA).select(*ledger.ENTRY_RESULT_COLUMNS)


def _last_id_before(spark: SparkSession, ids_dir: str, batch_id: int) -> int:
    """Last ledger id handed out by the committed batches before ``batch_id``."""
    fs, p = fs_path(spark, ids_dir)
    best, last = None, None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.isdigit() and int(name) < batch_id and (best is None or int(name) > best):
            best = int(name)
    if best is None:
        last = read_text(spark, f"{ids_dir}/start")
    else:
        last = read_text(spark, f"{ids_dir}/{best}")
    return int(last)


def stream_append_expenses(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted entries appended to a ledger table as they arrive, ids continuing without gaps.

    The ledger table at ``<work>/ledger`` is the stored ledger (referenced,
    not copied) plus one row folder per batch. Each batch
    records the last id it handed out; a replayed batch starts from the
    last id of the batches committed before it, so ids are never reused or
    skipped across restarts.
    """
    work = work_dir or new_folder(spark, "streams/append_expenses")
    root = f"{work}/ledger"
    rows = f"{root}/rows"
    ids_dir = f"{root}/ids"
    start_ledger(spark, root, f"{tables_dir.rstrip('/')}/expenses.parquet")
    if not path_exists(spark, f"{ids_dir}/start"):
        top = tables.expenses(spark, tables_dir).agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
        write_text(spark, f"{ids_dir}/start", str(int(top)))
    checked = ledger.validate_entries(_source(spark, tables_dir, source, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/staged", batch_id)
        staged = spark.read.parquet(f"{work}/staged/batch={batch_id}")
        write_batch(staged.where(F.col("status") == "rejected").select("entry_id", "submitted_at", "reason"),
                    f"{work}/quarantine", batch_id)
        last = _last_id_before(spark, ids_dir, batch_id)
        accepted = staged.where(F.col("status") == "accepted")
        n = accepted.count()
        write_batch(ledger.append_entries(None, accepted, start_after=last), rows, batch_id + 1)
        write_text(spark, f"{ids_dir}/{batch_id}", str(last + n))

    run_available(checked.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(each))
    return read_ledger(spark, root).select(*tables.EXPENSE_COLUMNS)
