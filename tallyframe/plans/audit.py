"""The audit of a run: one row per figure, gathered while the run goes on and stored beside its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIT_SCHEMA = "step string, column string, metric string, num_value double, text_value string"


class Audit:
    """Figures of a run in the order in which they were added."""

    def __init__(self, rows: list[tuple] = ()):
        self.rows = list(rows)

    def add(self, step: str, metric: str, num=None, text: str | None = None, column: str | None = None) -> None:
        self.rows.append((step, column, metric, None if num is None else float(num), text))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, AUDIT_SCHEMA)

    def store(self, spark: SparkSession, folder: str) -> None:
        """Write the figures as one Parquet file in a new folder."""
        self.table(spark).coalesce(1).write.mode("errorifexists").parquet(folder)
