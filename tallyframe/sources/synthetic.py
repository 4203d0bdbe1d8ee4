"""A seeded dirty staff table of any size, for trying the cleaner end to end.

Each cell is a draw from a 64-bit hash of (seed, row, column), so the table
is the same for a given size and seed however Spark splits ``range``. Missing
rates are parameters so they hold as the table grows; repeats are added
with :func:`tallyframe.operators.sampling.inject_duplicates`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.sampling import inject_duplicates

# Department draws pick one of these five with equal chance; the empty slot is a missing value.
DEPARTMENT_CHOICES = ("HR", "Engineering", "Sales", None, "Marketing")
# Education draws pick one of these four with equal chance, so Bachelor comes up half the time.
EDUCATION_CHOICES = ("Bachelor", "Master", "PhD", "Bachelor")

_SCALE = float(2**53)


def _uniform(seed: int, column: str) -> Column:
    """A uniform draw in [0, 1) for the current row, column and seed."""
    h = F.xxhash64(F.lit(int(seed)), F.col("id"), F.lit(column))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_SCALE)


def _pick(seed: int, column: str, choices) -> Column:
    k = F.floor(_uniform(seed, column) * len(choices)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(c).cast("string") for c in choices]), k)


def generate_dirty_table(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    age_missing: float = 1 / 121,
    salary_missing: float = 1 / 121,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` staff rows: row_no, age, salary, department, education, score, experience.

    Age is a whole number 18..59 and salary 20,000..99,999 (both doubles,
    missing at the given rates); department is missing one time in five;
    score is uniform on [0, 100) at two places; experience is 0..19.
    """
    base = spark.range(0, int(rows), numPartitions=partitions) if partitions else spark.range(0, int(rows))

    def whole(lo: int, hi: int, name: str) -> Column:
        return (F.lit(lo) + F.floor(_uniform(seed, name) * (hi - lo + 1))).cast("double")

    return base.select(
        F.col("id").alias("row_no"),
        F.when(_uniform(seed, "age_gap") >= age_missing, whole(18, 59, "age")).alias("age"),
        F.when(_uniform(seed, "salary_gap") >= salary_missing, whole(20000, 99999, "salary")).alias("salary"),
        _pick(seed, "department", DEPARTMENT_CHOICES).alias("department"),
        _pick(seed, "education", EDUCATION_CHOICES).alias("education"),
        (F.rint(_uniform(seed, "score") * 10000) / 100).alias("score"),
        F.floor(_uniform(seed, "experience") * 20).cast("bigint").alias("experience"),
    )


def demo_table(spark: SparkSession, rows: int = 120, copies: int = 10, seed: int = 42) -> DataFrame:
    """The demo input: a generated table plus ``copies`` repeated rows appended after it."""
    return inject_duplicates(generate_dirty_table(spark, rows, seed), copies, seed, "row_no")
