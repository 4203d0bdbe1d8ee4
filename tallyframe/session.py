"""Where jobs keep what they write: snapshots, quarantine tables, progress logs.

Everything goes under one shared folder. It is read from the session's
``spark.checkpoint.dir`` (or a checkpoint folder already set on the context);
only a local-mode session without either gets a fresh scratch folder. On a
cluster, a missing setting is an error rather than a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session, also installed as its checkpoint folder."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        root = configured or current
    elif configured:
        sc.setCheckpointDir(configured)
        root = configured
    elif sc.master.startswith("local"):
        # spark.checkpoint.dir cannot change in a running session; the context's
        # checkpoint folder can, and later calls find it through getCheckpointDir().
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
        root = sc.getCheckpointDir()
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, kind: str, base: str | None = None) -> str:
    """A folder name that no earlier run used, under ``base`` or the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    parent = (base or f"{shared_root(spark)}/tallyframe").rstrip("/")
    return f"{parent}/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (local, HDFS, object stores alike)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on whatever file system it names."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (progress markers); a stop in between leaves the earlier text or the new one."""
    fs, p = fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(text.encode("utf-8"))
    out.close()
    hadoop = jvm.org.apache.hadoop.fs
    rename = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), rename)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None if it does not exist."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is the size check; above it the join is left to a shuffle.
    Meant for frames read from a written table, where counting is cheap.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


_PARQUET_UNSAFE = set(" ,;{}()\n\t=")
#: Folders that cut_lineage wrote since the innermost call of settled began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new Parquet table in the shared folder and continue from it.

    Used where one result feeds several later jobs and must not be
    recomputed, e.g. a deduplicated table or rows numbered by partition
    position. A written table survives lost executors and computes its input
    once. Column names Parquet cannot store fall back to a reliable
    checkpoint in the same folder.
    """
    spark = df.sparkSession
    if any(ch in _PARQUET_UNSAFE for f in df.schema.fields for ch in f.name):
        shared_root(spark)
        return df.checkpoint(eager=True)
    folder = new_folder(spark, "stage")
    df.write.mode("errorifexists").parquet(folder)
    if (passing := _passing.get()) is not None:
        passing.append(folder)
    return spark.read.parquet(folder)


def settled(make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make`` returns, and remove the tables that cut_lineage wrote on the way to it.

    For jobs whose steps write much more than their result. Nothing else that
    ``make`` built may be used afterwards.
    """
    folders: list[str] = []
    outer = _passing.set(folders)
    try:
        frame = make()
    finally:
        _passing.reset(outer)
    result = cut_lineage(frame)
    for folder in folders:
        fs, path = fs_path(frame.sparkSession, folder)
        fs.delete(path, True)
    return result
