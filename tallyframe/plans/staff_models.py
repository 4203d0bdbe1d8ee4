"""Jobs that prepare staff rows for a model: fit once, store what was fitted, apply it to other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import drift, fitted, prepare, profile
from tallyframe.plans.audit import Audit
from tallyframe.plans.csv_intake import read_staff_csv
from tallyframe.session import cut_lineage, new_folder
from tallyframe.sources import csv_files
from tallyframe.sources.tables import STAFF_DATA_COLUMNS, read_table

ORDER = ["row_no"]
SHARES = {"train": 8, "validation": 1, "test": 1}


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_records").select(*ORDER, *STAFF_DATA_COLUMNS)


def prepare_new_staff_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rows of delivered staff files, prepared with what was fitted on the staff table.

    ``folder`` receives the fitted values (``model``), the rejected lines
    (``quarantine``) and the run's audit (``audit``): rows accepted and lines
    rejected, and for each column the gaps filled and the values below and
    above the fitted range. Text that the staff table lacks counts as below.
    """
    folder = folder or new_folder(spark, "prepared_staff")
    model = fitted.fit(_staff(spark, tables_dir), ORDER, f"{folder}/model")
    rows = read_staff_csv(spark, tables_dir, quarantine_dir=f"{folder}/quarantine")
    outside = Observation("outside the fitted range")
    prepared = cut_lineage(model.apply(rows).observe(
        outside, F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c) < 0).alias(f"below_{c}") for c in STAFF_DATA_COLUMNS],
        *[F.count_if(F.col(c) > 1).alias(f"above_{c}") for c in STAFF_DATA_COLUMNS]))

    audit = Audit()
    audit.add("options", "model", text=model.folder)
    audit.add("load", "rows", outside.get["rows"])
    for r in spark.read.parquet(f"{folder}/quarantine").groupBy("reason").count().collect():
        audit.add("quarantine", r["reason"], r["count"])
    gaps = profile.missing_counts(rows, list(STAFF_DATA_COLUMNS))
    for c in STAFF_DATA_COLUMNS:
        audit.add("fill", "missing_before", gaps[c], column=c)
        audit.add("scale", "below_range", outside.get[f"below_{c}"], column=c)
        audit.add("scale", "above_range", outside.get[f"above_{c}"], column=c)
    audit.store(spark, f"{folder}/audit")
    return prepared


def split_for_training(spark: SparkSession, tables_dir: str, seed: int = 1, folder: str | None = None) -> DataFrame:
    """The staff table in training, validation and test rows, prepared with values fitted on the training rows.

    Repeated rows are removed first, so no row is in two sets. ``folder``
    receives the fitted values (``model``) and a headed CSV folder for each set.
    """
    folder = folder or new_folder(spark, "training_sets")
    data = list(STAFF_DATA_COLUMNS)
    rows = prepare.distinct_first(prepare.nan_as_null(_staff(spark, tables_dir), data), data, ORDER)
    rows = cut_lineage(fitted.assign_splits(rows, data, SHARES, seed))
    model = fitted.fit(rows.where("split = 'train'").drop("split"), ORDER, f"{folder}/model")
    prepared = cut_lineage(model.apply(rows).select("row_no", "split", *data))
    for name in SHARES:
        csv_files.export_clean(prepared.where(F.col("split") == name).drop("split"), ORDER, folder, name)
    return prepared


def staff_file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values of each delivered staff file are from those of the staff table, by column."""
    table = _staff(spark, tables_dir)
    return drift.distances(read_staff_csv(spark, tables_dir), table, "file_no",
                           profile.columns_with_role(table, "numeric", ORDER),
                           profile.columns_with_role(table, "categorical", ORDER))
