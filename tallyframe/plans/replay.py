"""Rebuild the ledger by replaying submitted entries and delete requests in the order they happened.

An accepted entry gets id = largest id present + 1 at its moment, so
deleting the largest id frees it for reuse; that makes the ids depend on
event order. Everything else stays distributed:

1. Events (distinct entries at submitted_at, distinct requests at
   requested_at; entries first at equal times, then by id) are validated
   and numbered once with a distributed consecutive numbering, and written.
2. Events are replayed in batches of ``batch_events``. Only the largest id
   depends on order, and between two deletes it only counts up, so the
   accepted entries between them form a run: one row with their number. An
   id that no later request names stays for good, so the largest such id is a
   floor: of the other ids only those above it can ever be the largest, and
   all of these are named by a later request. One task replays a batch's runs
   over the floor and the ids above it that the batch deletes, and returns the
   first id of each run; an entry's id is that plus its place in the run, by a
   join. The ledger is searched for these ids once, before the first batch;
   each batch stores what the next one needs to know.
3. Each batch writes its appended rows and its tombstones (id, event
   number), then a progress marker. A restarted run skips batches with a
   marker, so no event is applied twice.
4. The final ledger is the stored rows plus the appended rows, minus every
   row whose id was deleted after the row was written, as a new snapshot.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators import ledger, totals
from tallyframe.operators.ordering import consecutive_index
from tallyframe.session import broadcast_if_small, cut_lineage, new_folder, path_exists, read_text, write_text
from tallyframe.sources import ledger_files, tables
from tallyframe.sources.tables import read_table

RUN_STARTS = "run bigint, first_place bigint, first_id bigint"


def replay_events(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per event: seq order key parts, kind (0 entry, 1 delete), accepted flag, ledger fields, delete id."""
    checked = ledger.validate_entries(entries)
    adds = checked.select(
        F.col("submitted_at").alias("at"), F.lit(0).alias("kind"), F.col("entry_id").alias("event_id"),
        (F.col("status") == "accepted").alias("accepted"), F.lit(None).cast("bigint").alias("delete_id"),
        "date", "category", "description", "amount",
    )
    parsed = ledger.parsed_delete_requests(requests.dropDuplicates(["request_id"]))
    dels = parsed.select(
        F.col("requested_at").alias("at"), F.lit(1).alias("kind"), F.col("request_id").alias("event_id"),
        F.lit(False).alias("accepted"), F.col("id").alias("delete_id"),
        F.lit(None).cast("date").alias("date"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast(tables.MONEY).alias("amount"),
    )
    return adds.unionByName(dels)


def with_runs(numbered: DataFrame, chunk_events: int = 100_000) -> DataFrame:
    """Add ``run`` (delete requests up to the event) and ``place`` (accepted entries up to it).

    Running counts are taken within chunks of consecutive events; only the
    chunk totals, one small row per chunk, are summed in a single window.
    """
    chunked = numbered.withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_events)).cast("bigint"))
    counted = {"run": F.col("delete_id").isNotNull(), "place": F.col("accepted")}
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = chunked.groupBy("chunk").agg(*[F.count_if(c).alias(name) for name, c in counted.items()])
    before = totals.select("chunk", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}s_before")
                                      for name in counted])
    so_far = Window.partitionBy("chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    inside = chunked.select("*", *[F.count_if(c).over(so_far).alias(f"{name}s_inside") for name, c in counted.items()])
    return inside.join(before, "chunk").select(
        *numbered.columns, *[(F.col(f"{name}s_before") + F.col(f"{name}s_inside")).alias(name) for name in counted])


def _first_ids(top_ids: list[int], complete: bool):
    """Per-task replay of one batch's runs; yields the first id that each run's entries get.

    Ids are held as blocks of neighbours, largest last, each with the run that
    wrote it. An id is gone if a delete of a later run names it. Rows of run -1
    name further ids that are present at the start, as ``delete_id``.
    ``complete`` says that no other id is present then.
    """

    def replay(frames):
        parts = list(frames)
        if not parts:
            return
        batch = pd.concat(parts).sort_values("run")
        present = batch["run"] < 0
        blocks = [[i, i, -1] for i in sorted({*top_ids, *batch.loc[present, "delete_id"].tolist()})]
        batch = batch[~present]
        deleted: dict[int, int] = {}
        first_ids = []
        for run, deletes, delete_id, entries in zip(*(batch[c].tolist() for c in ("run", "deletes", "delete_id", "entries"))):
            if deletes:
                deleted[delete_id] = run
                while blocks and deleted.get(blocks[-1][1], -1) > blocks[-1][2]:
                    blocks[-1][1] -= 1
                    if blocks[-1][1] < blocks[-1][0]:
                        blocks.pop()
                if not blocks and not complete:
                    raise RuntimeError("an id that no request names was deleted")
            first = blocks[-1][1] + 1 if blocks else 1
            first_ids.append(first)
            if entries:
                blocks.append([first, first + entries - 1, run])
        yield batch[["run", "first_place"]].assign(first_id=first_ids)

    return replay


def _largest_stored_ids(base: DataFrame, named: DataFrame) -> DataFrame:
    """(id, named_later): the largest stored id that no request of ``named`` names, and every stored id above it."""
    asked = broadcast_if_small(named.select("id"))
    floor = base.select("id").join(asked, "id", "left_anti").agg(F.max("id")).first()[0]
    above = base.select("id") if floor is None else base.select("id").where(F.col("id") > floor)
    above = above.distinct().join(asked, "id", "left_semi").withColumn("named_later", F.lit(True))
    return above.unionByName(_floor_row(base.sparkSession, floor))


def _floor_row(spark: SparkSession, floor: int | None) -> DataFrame:
    return spark.createDataFrame([] if floor is None else [(floor, False)], "id bigint, named_later boolean")


def _replay_batch(spark: SparkSession, work: str, b: int, batch: DataFrame, named: DataFrame, next_event: int | None) -> None:
    """Write the rows and tombstones of batch ``b`` and, if another batch follows at ``next_event``, the largest ids it starts from."""
    known = spark.read.parquet(f"{work}/largest/{b}")
    floor = known.where("NOT named_later").agg(F.max("id")).first()[0]
    higher = F.lit(True) if floor is None else F.col("id") > floor
    above = known.where(F.col("named_later") & higher).select("id")
    deletes = batch.where("delete_id IS NOT NULL").select(F.col("delete_id").alias("id"), "seq")
    taken = deletes.groupBy("id").agg(F.max("seq").alias("deleted_at"))
    fates = above.join(taken, "id", "left")
    # Of the ids that this batch leaves alone, only the largest can be the largest of all.
    present = fates.where("deleted_at IS NOT NULL").select("id").unionByName(
        fates.where("deleted_at IS NULL").agg(F.max("id").alias("id")).where("id IS NOT NULL"))
    # One row per run: the delete that starts it, if any, and the entries accepted until the next one.
    runs = batch.where(F.col("accepted") | F.col("delete_id").isNotNull()).groupBy("run").agg(
        F.count("delete_id").alias("deletes"), F.coalesce(F.max("delete_id"), F.lit(0)).alias("delete_id"),
        F.count_if("accepted").alias("entries"),
        F.coalesce(F.min(F.when(F.col("accepted"), F.col("place"))), F.lit(0)).alias("first_place"))
    zero = F.lit(0).cast("bigint")
    runs = runs.unionByName(present.select(F.lit(-1).cast("bigint").alias("run"), zero.alias("deletes"), F.col("id").alias("delete_id"),
                                           zero.alias("entries"), zero.alias("first_place")))
    # Written, so that Spark knows the size of this side of the join.
    starts = cut_lineage(runs.repartition(1).mapInPandas(_first_ids([] if floor is None else [floor], floor is None), RUN_STARTS))
    appended = batch.where("accepted").join(starts, on="run").select(
        "seq", (F.col("first_id") + F.col("place") - F.col("first_place")).alias("id"),
        "date", "category", "description", "amount")
    appended.write.mode("overwrite").parquet(f"{work}/appended/batch={b}")
    deletes.write.mode("overwrite").parquet(f"{work}/tombstones/batch={b}")
    if next_event is not None:
        rows = spark.read.parquet(f"{work}/appended/batch={b}").select("id", "seq").unionByName(above.withColumn("seq", F.lit(-1).cast("bigint")))
        left = rows.groupBy("id").agg(F.max("seq").alias("seq")).join(taken, "id", "left").where("deleted_at IS NULL OR deleted_at < seq")
        later = named.where((F.col("deleted_at") >= next_event) & higher).select("id", F.lit(True).alias("named_later"))
        left.join(later, "id", "left").select("id", F.coalesce("named_later", F.lit(False)).alias("named_later")).unionByName(
            _floor_row(spark, floor)).write.mode("overwrite").parquet(f"{work}/largest/{b + 1}")


def apply_events(spark: SparkSession, tables_dir: str, work: str, batch_events: int = 1_000_000,
                 stop_after: int | None = None) -> bool:
    """Replay the events into ``work`` (appended rows and tombstones per batch); True once all are applied.

    Batches that an earlier call finished are skipped. ``stop_after`` ends the
    call after that many others.
    """
    if not path_exists(spark, f"{work}/events/_SUCCESS"):
        events = replay_events(read_table(spark, tables_dir, "expense_entries"),
                               read_table(spark, tables_dir, "delete_requests"))
        numbered = with_runs(consecutive_index(events, ["at", "kind", "event_id"], name="seq"))
        numbered.withColumn("batch", F.floor(F.col("seq") / F.lit(batch_events)).cast("bigint")) \
            .write.mode("overwrite").partitionBy("batch").parquet(f"{work}/events")
    events = spark.read.parquet(f"{work}/events")
    # The first event of every batch (one row per batch).
    first_events = {r["batch"]: r["seq"] for r in events.groupBy("batch").agg(F.min("seq").alias("seq")).collect()}
    waiting = [b for b in sorted(first_events) if read_text(spark, f"{work}/progress/{b}") is None]
    if not waiting:
        return True
    named = cut_lineage(events.where("delete_id IS NOT NULL").groupBy(F.col("delete_id").alias("id")).agg(F.max("seq").alias("deleted_at")))
    if waiting[0] == 0:
        _largest_stored_ids(tables.expenses(spark, tables_dir), named).write.mode("overwrite").parquet(f"{work}/largest/0")
    for done_now, b in enumerate(waiting):
        if stop_after is not None and done_now >= stop_after:
            return False
        _replay_batch(spark, work, b, events.where(F.col("batch") == b), named, first_events.get(b + 1))
        write_text(spark, f"{work}/progress/{b}", "done")
    return True


def last_deletes(spark: SparkSession, work: str) -> DataFrame:
    """The latest delete of each deleted id: id, deleted_at (event number)."""
    if not path_exists(spark, f"{work}/tombstones"):
        return spark.createDataFrame([], "id bigint, deleted_at bigint")
    return spark.read.parquet(f"{work}/tombstones").groupBy("id").agg(F.max("seq").alias("deleted_at"))


def appended_rows(spark: SparkSession, work: str) -> DataFrame:
    """The rows that replayed entries appended, with their event number."""
    if not path_exists(spark, f"{work}/appended"):
        return spark.createDataFrame([], tables.EXPENSES_SCHEMA).withColumn("seq", F.lit(0).cast("bigint"))
    return spark.read.parquet(f"{work}/appended").select(*tables.EXPENSE_COLUMNS, "seq")


def ledger_replay(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                  batch_events: int = 1_000_000, snapshot_dir: str | None = None,
                  stop_after: int | None = None) -> DataFrame | None:
    """The ledger after replaying every event in order; restartable with the same ``work_dir``.

    ``stop_after`` replays at most that many batches in this call and
    returns None if batches remain; a later call with the same ``work_dir``
    carries on.
    """
    work = work_dir or new_folder(spark, "replay")
    if not apply_events(spark, tables_dir, work, batch_events, stop_after):
        return None
    stored = tables.expenses(spark, tables_dir).withColumn("seq", F.lit(-1).cast("bigint"))
    rows = stored.unionByName(appended_rows(spark, work)).join(last_deletes(spark, work), on="id", how="left")
    final = rows.where(F.col("deleted_at").isNull() | (F.col("deleted_at") < F.col("seq"))).select(*tables.EXPENSE_COLUMNS)
    out = snapshot_dir or new_folder(spark, "ledger")
    final.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def ledger_roll_forward(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        stored_totals: str | None = None, batch_events: int = 1_000_000) -> DataFrame:
    """Monthly spend per category before and after all events, with what they added and removed.

    Starts from ``stored_totals``, if given (the totals of the stored ledger, as
    an earlier run left them), and else sums the ledger once. Of the ledger
    itself only files that can hold deleted ids are read. The new totals are
    stored under ``work_dir``; another run with it counts no event twice.
    """
    work = work_dir or new_folder(spark, "roll_forward")
    done = read_text(spark, f"{work}/totals_at")
    if done is None:
        apply_events(spark, tables_dir, work, batch_events)
        source = f"{tables_dir.rstrip('/')}/expenses.parquet"
        deletes = cut_lineage(last_deletes(spark, work))
        added = appended_rows(spark, work)
        touched = ledger_files.read_files(spark, ledger_files.files_holding(ledger_files.list_files(spark, source), deletes))
        removed = touched.withColumn("seq", F.lit(-1).cast("bigint")).unionByName(added).join(
            broadcast_if_small(deletes), on="id").where(F.col("deleted_at") > F.col("seq"))
        opening = spark.read.parquet(stored_totals) if stored_totals else totals.opening_totals(tables.expenses(spark, tables_dir))
        done = new_folder(spark, "totals", base=work)
        totals.roll_forward(opening, added, removed).write.mode("errorifexists").parquet(done)
        write_text(spark, f"{work}/totals_at", done)
    return spark.read.parquet(done)
