"""The cleaning run: inspect, handle gaps, remove repeats, encode, scale, export, audit.

Steps run in that fixed order, so fill values are fitted before repeats are
removed (repeats weigh on them), filling can make rows equal that then go
as repeats, label codes are scaled like any number, and one-hot columns,
being booleans, are not. The deduplicated table is written to the shared
checkpoint folder once and every later fit and the export read it from
there, so the dedup shuffle runs once and survives lost executors.

Options: missing 'auto' (median and mode), 'mean' (mean and mode) or
'drop'; encode 'label' or 'onehot'; scale 'minmax' or 'standard'. Any
other value raises ValueError.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import prepare, profile
from tallyframe.plans.audit import Audit
from tallyframe.session import cut_lineage, new_folder
from tallyframe.sources import csv_files
from tallyframe.sources.tables import read_table

MISSING = ("auto", "mean", "drop")
ENCODE = ("label", "onehot")
SCALE = ("minmax", "standard")


@dataclasses.dataclass
class CleanRun:
    """Result of one cleaning run."""

    table: DataFrame
    audit: DataFrame
    export_path: str | None


@dataclasses.dataclass
class _Step:
    """A table on its way through the run, its row count and the figures so far."""

    table: DataFrame
    rows: int
    audit: Audit


def _check_options(missing: str, encode: str, scale_method: str) -> None:
    for name, value, known in (("missing", missing, MISSING), ("encode", encode, ENCODE), ("scale", scale_method, SCALE)):
        if value not in known:
            raise ValueError(f"{name} must be one of {known}, not {value!r}")


def _inspect(df: DataFrame, order_cols: list[str]) -> tuple[_Step, dict]:
    """Load and inspect: shape, gaps and repeats from one grouped aggregate."""
    audit = Audit()
    data_cols = profile.data_columns(df, order_cols)
    base = prepare.nan_as_null(df, data_cols)
    counts = profile.quality_counts(base, data_cols)
    rows = counts["rows"]
    audit.add("load", "rows", rows)
    audit.add("load", "columns", len(data_cols))
    for c in data_cols:
        audit.add("inspect", "missing", counts[c], column=c)
    audit.add("inspect", "cells", rows * len(data_cols))
    audit.add("inspect", "duplicates", counts["duplicates"])
    audit.add("inspect", "numeric_columns", text=",".join(profile.columns_with_role(df, "numeric", order_cols)))
    audit.add("inspect", "categorical_columns", text=",".join(profile.columns_with_role(df, "categorical", order_cols)))
    audit.add("missing", "missing_before", sum(counts[c] for c in data_cols))
    return _Step(base, rows, audit), counts


def _settle_rows(loaded: _Step, counts: dict, order_cols: list[str], missing: str) -> _Step:
    """Fill or drop gaps, then remove repeats; the result is written once and every later step reads it."""
    base, rows, audit = loaded.table, loaded.rows, Audit(loaded.audit.rows)
    data_cols = profile.data_columns(base, order_cols)
    numeric = profile.columns_with_role(base, "numeric", order_cols)
    text = profile.columns_with_role(base, "categorical", order_cols)
    if missing == "drop":
        filled = prepare.drop_missing(base, data_cols)
        after = 0
    else:
        fills = prepare.fill_values(base, [c for c in numeric if counts[c] > 0], [c for c in text if counts[c] > 0],
                                    missing)
        for c, v in fills.items():
            metric = ("median" if missing == "auto" else "mean") if c in numeric else "mode"
            if isinstance(v, str):
                audit.add("missing", metric, text=v, column=c)
            else:
                audit.add("missing", metric, num=v, column=c)
        filled = prepare.impute(base, fills)
        after = sum(rows for c, v in fills.items() if v is None)
    audit.add("missing", "missing_after", after)

    # The row count comes from a metric observed while the table is written, not another job.
    kept = Observation("deduplicated")
    deduped = cut_lineage(prepare.distinct_first(filled, data_cols, order_cols).observe(
        kept, F.count(F.lit(1)).alias("rows")))
    rows_after = int(kept.get["rows"])
    rows_before = rows if missing != "drop" else filled.count()
    audit.add("missing", "rows_dropped", rows - rows_before)
    audit.add("duplicates", "rows_before", rows_before)
    audit.add("duplicates", "rows_after", rows_after)
    audit.add("duplicates", "removed", rows_before - rows_after)
    return _Step(deduped, rows_after, audit)


def _encode_text(settled: _Step, order_cols: list[str], encode: str) -> tuple[_Step, dict]:
    """Text columns as codes or one-hot columns, and the statistics that either way of scaling needs."""
    deduped, audit = settled.table, Audit(settled.audit.rows)
    text = profile.columns_with_role(deduped, "categorical", order_cols)
    if not text:
        encoded = deduped
    elif encode == "label":
        dictionary = prepare.label_dictionary(deduped, text, order_cols)
        for r in dictionary.where(F.col("code") < 5).collect():
            audit.add("encode", f"label_{r['code']}", text=r["value"], column=r["column"])
        encoded = prepare.apply_labels(deduped, dictionary, text)
    else:
        encoded, new_cols = prepare.one_hot_encode(deduped, text)
        for name in new_cols:
            audit.add("encode", "new_column", text=name)
    # Numbers, label codes included; booleans are not numbers here.
    stats = prepare.scale_statistics(encoded, profile.columns_with_role(encoded, "numeric", order_cols))
    return _Step(encoded, settled.rows, audit), stats


def _finish(encoded: _Step, stats: dict, order_cols: list[str], missing: str, encode: str, scale_method: str,
            export_parent: str | None, source_stem: str, run_ts: _dt.datetime, compression: str = "none") -> CleanRun:
    """Scale, export, and store the audit beside the export."""
    spark = encoded.table.sparkSession
    audit = Audit()
    audit.add("options", "missing", text=missing)
    audit.add("options", "encode", text=encode)
    audit.add("options", "scale", text=scale_method)
    audit.add("options", "source", text=source_stem)
    audit.add("options", "run_time", text=run_ts.strftime("%Y-%m-%d %H:%M:%S"))
    audit.rows += encoded.audit.rows
    for c, s in stats.items():
        for metric in ("min", "max") if scale_method == "minmax" else ("mean", "std"):
            audit.add("scale", metric, s[metric], column=c)
    scaled = prepare.scale(encoded.table, list(stats), scale_method, stats)

    path = None
    if export_parent is not None:
        path = csv_files.export_clean(scaled, order_cols, export_parent, source_stem, run_ts, compression)
        audit.add("export", "path", text=path)
    audit.add("export", "rows", encoded.rows)
    audit.add("export", "columns", len(scaled.columns) - len(order_cols))
    if path is not None:
        audit.store(spark, f"{path}_audit")
    return CleanRun(table=scaled, audit=audit.table(spark), export_path=path)


def clean_table(
    df: DataFrame,
    order_cols: list[str],
    missing: str = "auto",
    encode: str = "label",
    scale_method: str = "minmax",
    export_parent: str | None = None,
    source_stem: str = "data",
    run_ts: _dt.datetime | None = None,
) -> CleanRun:
    """Run every cleaning step over ``df``; ``order_cols`` order rows and are kept but not cleaned."""
    _check_options(missing, encode, scale_method)
    loaded, counts = _inspect(df, order_cols)
    encoded, stats = _encode_text(_settle_rows(loaded, counts, order_cols, missing), order_cols, encode)
    return _finish(encoded, stats, order_cols, missing, encode, scale_method, export_parent, source_stem,
                   run_ts or _dt.datetime.now())


def clean_every_way(df: DataFrame, order_cols: list[str], export_parent: str, source_stem: str = "data",
                    run_ts: _dt.datetime | None = None) -> list[CleanRun]:
    """One run for every set of options, each with an export and an audit in a folder of its own.

    Steps that runs have in common are done once: the table is inspected once,
    repeats are removed and rows put in order once per way of handling gaps, and
    text is encoded and measured once for both ways of scaling. As there are
    twelve exports of the whole table, their CSV files are compressed by gzip.
    """
    run_ts = run_ts or _dt.datetime.now()
    runs = []
    loaded, counts = _inspect(df, order_cols)
    for missing in MISSING:
        settled = _settle_rows(loaded, counts, order_cols, missing)
        # Cached in order, so that the four exports only read it.
        ordered = settled.table.orderBy(*order_cols).persist()
        settled = dataclasses.replace(settled, table=ordered)
        for encode in ENCODE:
            encoded, stats = _encode_text(settled, order_cols, encode)
            for scale_method in SCALE:
                runs.append(_finish(encoded, stats, order_cols, missing, encode, scale_method,
                                    f"{export_parent}/{missing}_{encode}_{scale_method}", source_stem, run_ts, "gzip"))
        ordered.unpersist()
    return runs


def compare_audits(spark: SparkSession, folders: list[str]) -> DataFrame:
    """One row per stored audit: its options, what the run removed and filled, and what it exported."""
    def figure(step: str, metric: str, value: str = "num_value"):
        return F.max(F.when((F.col("step") == step) & (F.col("metric") == metric), F.col(value)))

    options = {"missing_strategy": "missing", "encode_method": "encode", "scale_method": "scale"}
    figures = {"rows_loaded": ("load", "rows"), "missing_before": ("missing", "missing_before"),
               "duplicates_before": ("inspect", "duplicates"), "rows_dropped": ("missing", "rows_dropped"),
               "missing_after": ("missing", "missing_after"), "duplicates_removed": ("duplicates", "removed"),
               "rows_exported": ("export", "rows"), "columns_exported": ("export", "columns")}
    # Every audit is a single file.
    stored = spark.read.parquet(*folders).withColumn("audit", F.col("_metadata.file_path"))
    return (stored.where("column is null").groupBy("audit")
            .agg(*[figure("options", metric, "text_value").alias(name) for name, metric in options.items()],
                 *[figure(*where).cast("bigint").alias(name) for name, where in figures.items()],
                 figure("export", "path", "text_value").alias("output_path"))
            .drop("audit"))


# Jobs over the stored staff table.

STAFF_ORDER = ["row_no"]


def _clean_staff(spark: SparkSession, tables_dir: str, missing: str, encode: str, scale: str,
                 export_parent: str | None = None) -> CleanRun:
    df = read_table(spark, tables_dir, "staff_records")
    parent = export_parent or new_folder(spark, "exports")
    return clean_table(df, STAFF_ORDER, missing, encode, scale, export_parent=parent, source_stem="staff_records")


def clean_auto_label_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and mode filling, repeats removed, label codes, min-max scaling; exported and audited."""
    return _clean_staff(spark, tables_dir, "auto", "label", "minmax").table


def clean_auto_label_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and mode filling, repeats removed, label codes, standard scaling."""
    return _clean_staff(spark, tables_dir, "auto", "label", "standard").table


def clean_mean_label_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and mode filling, repeats removed, label codes, min-max scaling."""
    return _clean_staff(spark, tables_dir, "mean", "label", "minmax").table


def clean_drop_label_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete rows dropped, repeats removed, label codes, standard scaling."""
    return _clean_staff(spark, tables_dir, "drop", "label", "standard").table


def clean_auto_onehot_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and mode filling, repeats removed, one-hot text columns, min-max scaling of numbers."""
    return _clean_staff(spark, tables_dir, "auto", "onehot", "minmax").table


def clean_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit table of a default cleaning run of the staff table."""
    return _clean_staff(spark, tables_dir, "auto", "label", "minmax").audit


def cleaning_audit_log(spark: SparkSession, tables_dir: str, export_parent: str | None = None) -> DataFrame:
    """The stored audits of cleaning the staff table with every set of options, side by side."""
    df = read_table(spark, tables_dir, "staff_records")
    runs = clean_every_way(df, STAFF_ORDER, export_parent or new_folder(spark, "exports"), "staff_records")
    return compare_audits(spark, [f"{run.export_path}_audit" for run in runs])


def export_clean(spark: SparkSession, tables_dir: str, stem: str = "staff_records",
                 run_ts: _dt.datetime | None = None) -> DataFrame:
    """Export the staff table as a headed CSV folder in row order, and read it back with its types."""
    df = read_table(spark, tables_dir, "staff_records")
    parent = new_folder(spark, "exports")
    folder = csv_files.export_clean(df, STAFF_ORDER, parent, stem, run_ts)
    schema = df.drop(*STAFF_ORDER).schema
    return csv_files.read_csv_folder(spark, folder, schema, missing_ok=False)
