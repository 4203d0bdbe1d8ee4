"""Jobs over raw staff CSV lines: parse with quarantine, infer column types, clean and export."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import strip_edges
from tallyframe.operators.prepare import round_half_even_value
from tallyframe.plans.audit import Audit
from tallyframe.plans.cleaning import CleanRun, clean_table
from tallyframe.session import cut_lineage, new_folder, path_exists
from tallyframe.sources import staff_csv
from tallyframe.sources.tables import read_table

ORDER = ["file_no", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{tables_dir.rstrip('/')}/staff_csv.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return read_table(spark, tables_dir, "staff_csv")


def read_staff_csv(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted staff rows parsed from the raw lines; rejected lines and files go to quarantine."""
    # Parsed once into the shared folder; the split and later steps read the written rows.
    checked = cut_lineage(staff_csv.check_lines(_lines(spark, tables_dir)))
    staff_csv.rejected_lines(checked).write.mode("errorifexists").parquet(
        quarantine_dir or new_folder(spark, "quarantine/staff_csv"))
    return staff_csv.accepted_rows(checked)


def infer_csv_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type each CSV column would load as."""
    return staff_csv.infer_types(_lines(spark, tables_dir))


def _clean(rows: DataFrame, export_parent: str | None, run_ts: _dt.datetime | None = None) -> CleanRun:
    return clean_table(rows, ORDER, "auto", "label", "minmax",
                       export_parent=export_parent or new_folder(rows.sparkSession, "exports"),
                       source_stem="staff_csv", run_ts=run_ts)


def clean_staff_csv(spark: SparkSession, tables_dir: str, export_parent: str | None = None,
                    run_ts: _dt.datetime | None = None) -> DataFrame:
    """Parse the raw lines, clean the accepted rows with the default options and export them."""
    return _clean(read_staff_csv(spark, tables_dir), export_parent, run_ts).table


#: Names in the report of a run for the reasons that quarantined lines carry.
REASONS = {"bad_header": "bad_header", "too_many_fields": "too_many_fields", "bad_number": "not_a_number"}


def clean_staff_csv_audit(spark: SparkSession, tables_dir: str, export_parent: str | None = None) -> DataFrame:
    """What cleaning the raw lines did, one row per figure, rejected lines by reason included.

    Headers and blank lines aren't counted, so accepted rows and rejected lines
    add up to all lines with data. The report is stored beside the export.
    """
    quarantine = new_folder(spark, "quarantine/staff_csv")
    run = _clean(read_staff_csv(spark, tables_dir, quarantine), export_parent)
    rejected = dict(spark.read.parquet(quarantine).where((F.col("line_no") != 0) & (strip_edges(F.col("line")) != ""))
                    .groupBy("reason").count().collect())
    report = Audit()
    for reason, name in REASONS.items():
        report.add("quarantine", name, rejected.get(reason, 0))
    figures = run.audit.collect()
    rows = next(r["num_value"] for r in figures if (r["step"], r["metric"]) == ("load", "rows"))
    for step, column, metric, number, text in figures:
        match step, metric:
            case ("options", "missing" | "encode" | "scale") | ("load" | "export", "rows") | ("inspect", "duplicates"):
                report.add(step, metric, number, text)
            case "inspect", "missing":
                report.add(step, metric, number, column=column)
                report.add(step, "missing_pct", round_half_even_value(number / rows * 100, 2) if rows else 0.0, column=column)
            case "missing", "missing_before" | "missing_after":
                report.add("fill", metric, number)
            case "missing", "median" | "mode":
                report.add("fill", "value", number, text, column)
            case "duplicates", _:
                report.add("dedupe", metric, number)
            case "encode", _:
                report.add(step, metric.removeprefix("label_"), text=text, column=column)
            case "scale", _:
                report.add(step, metric, round_half_even_value(number, 2), column=column)
    report.store(spark, f"{run.export_path}_report")
    return spark.read.parquet(f"{run.export_path}_report").select(
        "step", "column", "metric", F.col("num_value").alias("number"), F.col("text_value").alias("text"),
        F.lit(run.export_path).alias("output_path"))
