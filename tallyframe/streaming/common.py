"""Stream sources, run-to-end triggers and per-batch outputs that are safe to replay."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import fs_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder, or a single Parquet file).

    New files dropped into the folder are picked up as they arrive;
    ``max_files_per_trigger`` bounds how many each micro-batch takes.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_available(writer, timeout_s: float | None = None):
    """Start ``writer`` to process everything available now, wait for it, and raise its error if any."""
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``folder/batch=<id>``, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch` under ``folder`` (empty if none yet)."""
    fs, p = fs_path(spark, folder)
    if not fs.exists(p) or not fs.listStatus(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = fs_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"v=(-?\d+)", st.getPath().getName())
        if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a complete small table as version ``version`` (replacing a partial earlier attempt)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={int(version)}")


def read_version_before(spark: SparkSession, root: str, version: int | None, default: DataFrame) -> DataFrame:
    """The newest complete version older than ``version`` (any version if None), else ``default``."""
    vs = [v for v in _versions(spark, root) if version is None or v < version]
    if not vs:
        return default
    return spark.read.parquet(f"{root.rstrip('/')}/v={vs[-1]}")
