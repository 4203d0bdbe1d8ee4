"""Raw CSV lines of staff files: parse them the way the cleaner loads a CSV, quarantine what fails.

The input is a table of lines (file_no, line_no, line). Each file's line 0
must be the expected header, or the whole file is rejected. Blank lines are
skipped. Fields split at commas outside double quotes, and a doubled quote
inside quotes is one quote. Spark's own CSV parser (``from_csv``) does the
splitting; a comma count outside quoted sections catches lines with too
many fields, which the parser would otherwise cut short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import strip_edges
from tallyframe.session import cut_lineage
from tallyframe.sources import raw_csv
from tallyframe.sources.tables import STAFF_DATA_COLUMNS, STAFF_HEADER

MISSING_TOKENS = raw_csv.MISSING_TOKENS

NUMERIC_COLUMNS = ("age", "salary", "score", "experience")

# A doubled quote inside a field reads as two quoted parts that touch.
_QUOTED = r'"[^"]*"'
_EDGE = r"^[ \t]+|[ \t]+$"
_NUMBER = raw_csv.NUMBER

_PARSE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside quoted sections."""
    outside = F.regexp_replace(line, _QUOTED, "")
    return F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1


def split_cells(line: Column, n: int = len(STAFF_DATA_COLUMNS)) -> Column:
    """A struct of ``n`` text cells (c1..cn); fields past the line's end are null."""
    schema = ", ".join(f"c{i + 1} string" for i in range(n))
    return F.from_csv(line, schema, _PARSE_OPTIONS)


missing_to_null = raw_csv.missing_to_null


def cells(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 0) that are not blank, with their field count and cells as text."""
    data = lines.where((F.col("line_no") > 0) & (strip_edges(F.col("line")) != ""))
    parsed = data.select("file_no", "line_no", "line", field_count(F.col("line")).alias("n_fields"),
                         split_cells(F.col("line")).alias("_c"))
    return parsed.select(
        "file_no", "line_no", "line", "n_fields",
        *[missing_to_null(F.col(f"_c.c{i + 1}")).alias(name) for i, name in enumerate(STAFF_DATA_COLUMNS)],
    )


def _number(cell: Column) -> Column:
    return F.when(cell.rlike(_NUMBER), F.regexp_replace(cell, _EDGE, "").try_cast("double"))


def check_lines(lines: DataFrame, header: str = STAFF_HEADER) -> DataFrame:
    """Every non-blank line with its typed cells and a rejection reason (null when accepted).

    Reasons: bad_header (the file's line 0 is not the header; every line of
    the file), too_many_fields, bad_number. Materialise the result before
    filtering on ``reason``: a filter pushed into this projection would
    repeat the parse for each condition.
    """
    # Written, so that Spark knows how short the list is and need not shuffle the lines by file.
    good = cut_lineage(lines.where((F.col("line_no") == 0) & (F.col("line") == F.lit(header))).select("file_no").distinct())
    bad_files = lines.join(good, on="file_no", how="left_anti").select(
        "file_no", "line_no", "line", F.lit("bad_header").alias("reason"),
        *[F.lit(None).cast("double" if c in NUMERIC_COLUMNS else "string").alias(c) for c in STAFF_DATA_COLUMNS],
    )
    parsed = cells(lines.join(good, on="file_no", how="left_semi"))
    typed = parsed.select(
        "file_no", "line_no", "line", "n_fields",
        *[F.struct(F.col(c).alias("text"), _number(F.col(c)).alias("value")).alias(c) if c in NUMERIC_COLUMNS
          else F.col(c) for c in STAFF_DATA_COLUMNS],
    )
    bad_number = None
    for c in NUMERIC_COLUMNS:
        fails = F.col(f"{c}.text").isNotNull() & F.col(f"{c}.value").isNull()
        bad_number = fails if bad_number is None else (bad_number | fails)
    reason = F.when(F.col("n_fields") > len(STAFF_DATA_COLUMNS), F.lit("too_many_fields")).when(
        bad_number, F.lit("bad_number"))
    checked = typed.select(
        "file_no", "line_no", "line", reason.alias("reason"),
        *[F.col(f"{c}.value").alias(c) if c in NUMERIC_COLUMNS else F.col(c) for c in STAFF_DATA_COLUMNS],
    )
    return checked.unionByName(bad_files)


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Accepted staff rows from a materialised :func:`check_lines` result."""
    return checked.where(F.col("reason").isNull()).select(
        F.col("file_no").cast("bigint"), F.col("line_no").cast("bigint"), *STAFF_DATA_COLUMNS
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Quarantined lines with their reason from a materialised :func:`check_lines` result."""
    return checked.where(F.col("reason").isNotNull()).select("file_no", "line_no", "line", "reason")


def infer_types(lines: DataFrame) -> DataFrame:
    """Type of each header column from the cells of all data lines: bigint, double, boolean or string.

    Lines with more than six fields are left out; short lines give missing
    cells. The rules are those of :func:`tallyframe.sources.raw_csv.type_counts`,
    computed in one aggregate.
    """
    parsed = cells(lines).where(F.col("n_fields") <= len(STAFF_DATA_COLUMNS))
    kinds = raw_csv.type_counts(parsed, list(STAFF_DATA_COLUMNS))
    rows = [(i + 1, c, kinds[c]) for i, c in enumerate(STAFF_DATA_COLUMNS)]
    return lines.sparkSession.createDataFrame(rows, "position int, column string, type string")
