"""Headed CSV folders: ledger and budget snapshots, and exports of cleaned tables.

Spark writes a folder of part files in parallel. The options below keep
text exact across a round trip: quotes are doubled rather than escaped,
edge spaces are kept, an empty string is written quoted and so stays
distinct from a missing value, and reads parse quoted line breaks.
Existing folders are never overwritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import path_exists
from tallyframe.sources.tables import BUDGETS_SCHEMA, EXPENSES_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv_folder(df: DataFrame, folder: str, compression: str = "none") -> str:
    """Write ``df`` as a new headed CSV folder; refuse if ``folder`` already exists."""
    if path_exists(df.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists; snapshots are never overwritten")
    df.write.mode("errorifexists").options(**CSV_OPTIONS, compression=compression).csv(folder)
    return folder


# A quoted empty field is read as this marker and turned back into '' below,
# because the reader otherwise maps it to null like an unquoted empty field.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType, missing_ok: bool = True) -> DataFrame:
    """Read a headed CSV folder with a fixed schema; a missing folder gives an empty typed table.

    An unquoted empty field is missing (null); a quoted empty field is the
    empty string.
    """
    if not path_exists(spark, folder):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(folder)
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .csv(folder)
    )
    cols = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def write_expenses(expenses: DataFrame, folder: str) -> str:
    """Store the ledger (id, date, category, description, amount) as a new CSV snapshot."""
    return write_csv_folder(expenses.select(*[f.name for f in EXPENSES_SCHEMA.fields]), folder)


def read_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a ledger snapshot; a folder that does not exist reads as an empty ledger."""
    return read_csv_folder(spark, folder, EXPENSES_SCHEMA)


def write_budgets(budgets: DataFrame, folder: str) -> str:
    """Store the budgets (category, monthly_limit) as a new CSV snapshot."""
    return write_csv_folder(budgets.select(*[f.name for f in BUDGETS_SCHEMA.fields]), folder)


def read_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Read a budgets snapshot; a folder that does not exist reads as empty budgets."""
    return read_csv_folder(spark, folder, BUDGETS_SCHEMA)


def export_name(stem: str, run_ts: _dt.datetime) -> str:
    """Folder name of an export: ``<stem>_cleaned_<yyyyMMdd_HHmmss>``."""
    return f"{stem}_cleaned_{run_ts.strftime('%Y%m%d_%H%M%S')}"


def export_clean(
    df: DataFrame, order_cols: list[str], parent: str, stem: str, run_ts: _dt.datetime | None = None,
    compression: str = "none",
) -> str:
    """Write ``df`` without its ordering columns, in their order, as ``parent/<stem>_cleaned_<time>``.

    The sort is a range shuffle, so part files hold consecutive key ranges
    and their names follow the order; a cached table that is in this order
    already is not shuffled again. NaN is written as a missing cell. With
    ``compression`` (such as gzip) the part files are compressed, which CSV
    readers tell by their names. Returns the folder written.
    """
    run_ts = run_ts or _dt.datetime.now()
    folder = f"{parent.rstrip('/')}/{export_name(stem, run_ts)}"
    out_cols = []
    for f in df.schema.fields:
        if f.name in order_cols:
            continue
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out_cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            out_cols.append(F.col(f.name))
    ordered = df.orderBy(*order_cols).select(*out_cols)
    return write_csv_folder(ordered, folder, compression)
