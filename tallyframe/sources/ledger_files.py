"""Ledger snapshots that share files: a list of Parquet files with the range of ids in each.

A change to a few rows writes only the files that can hold them anew. The new
snapshot is a list that names those and, where they lie, all other files of
the table it came from, which must therefore stay in place.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import broadcast_if_small, cut_lineage, path_exists
from tallyframe.sources.tables import EXPENSE_COLUMNS, EXPENSES_SCHEMA

FILES = "path string, least bigint, greatest bigint, n_rows bigint"


def _ranges(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_metadata.file_path").alias("path"), "id").groupBy("path").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest"), F.count("*").alias("n_rows"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a snapshot (path, least, greatest, n_rows), or of any Parquet table; the latter reads its ids once."""
    if path_exists(spark, f"{folder}/files"):
        return spark.read.schema(FILES).parquet(f"{folder}/files")
    return cut_lineage(_ranges(spark.read.parquet(folder)))


def read_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The ledger rows of listed files. The driver holds one path per file, as for any table that Spark reads."""
    paths = [unquote(r["path"]) for r in files.select("path").collect()]
    return spark.read.parquet(*paths).select(*EXPENSE_COLUMNS) if paths else spark.createDataFrame([], EXPENSES_SCHEMA)


def files_holding(files: DataFrame, ids: DataFrame) -> DataFrame:
    """The listed files whose range holds any of ``ids``.

    A file's level is the number of low bits in which its smallest and largest
    id differ. Without these bits all ids of the file are equal, which gives a
    key to join by, for every level that occurs (65 at most).
    """
    def block(value: str) -> Column:
        return F.when(F.col("level") < 64, F.expr(f"shiftright({value}, level)")).otherwise(F.lit(0))

    apart = F.col("least").bitwiseXOR(F.col("greatest"))
    levelled = files.withColumn("level", F.when(apart == 0, 0).otherwise(F.length(F.bin(apart))))
    levels = [r["level"] for r in levelled.select("level").where("level IS NOT NULL").distinct().collect()]
    asked = ids.select("id").distinct().select("id", F.explode(F.lit(levels).cast("array<int>")).alias("level"))
    found = asked.withColumn("block", block("id")).join(levelled.withColumn("block", block("least")), ["level", "block"])
    return files.join(found.where(F.col("id").between(F.col("least"), F.col("greatest"))).select("path").distinct(), "path", "left_semi")


def delete_ids(spark: SparkSession, source: str, ids: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the snapshot ``folder``: ``source`` without the rows of ``ids``. Only files that can hold them are written anew.

    ``source`` is a snapshot or any Parquet table with the ledger's columns and
    is left as it is. Returns the new ledger and the rows that were taken out.
    """
    files = list_files(spark, source)
    ids = broadcast_if_small(ids.select("id").where("id IS NOT NULL").distinct())
    touched = cut_lineage(files_holding(files, ids))
    old = read_files(spark, touched)
    old.join(ids, "id", "left_anti").select(*EXPENSE_COLUMNS).write.mode("errorifexists").parquet(f"{folder}/rows")
    kept = files.join(touched, "path", "left_anti").unionByName(_ranges(spark.read.parquet(f"{folder}/rows")))
    kept.select("path", "least", "greatest", "n_rows").write.mode("errorifexists").parquet(f"{folder}/files")
    return read_files(spark, list_files(spark, folder)), old.join(ids, "id", "left_semi").select(*EXPENSE_COLUMNS)
