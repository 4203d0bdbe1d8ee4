"""Headed CSV files with inferred column types, read the way the cleaner loads any CSV.

Every cell is read as text; the usual missing-value tokens become null; one
aggregate over all cells decides each column's type (bigint, double,
boolean or string) and one projection casts. ``_row`` keeps file order
(file path, split start within the file, position within the split), since
a distributed read has no row order of its own.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage, path_exists
from tallyframe.sources.csv_records import read_with_header

# Cell texts that mean "missing", as the pandas CSV reader treats them by default.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

WHOLE = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
NUMBER = r"^[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))[ \t]*$"
TRUE_TEXT = ("True", "TRUE", "true")
FALSE_TEXT = ("False", "FALSE", "false")
_EDGE = r"^[ \t]+|[ \t]+$"

# How one record is split into cells; multiLine keeps line breaks inside quotes as they are.
PARSE_OPTIONS = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true", "mode": "PERMISSIVE",
}


def missing_to_null(cell: Column) -> Column:
    """Null for any missing-value token, the text unchanged otherwise."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def type_counts(cells: DataFrame, cols: list[str]) -> dict[str, str]:
    """Type of each text column from one aggregate over its cells.

    bigint: nothing missing and every cell a signed whole number; double:
    every present cell a decimal number (exponent, inf and nan spellings
    allowed) and some cell not whole or missing, or every cell missing;
    boolean: nothing missing and every cell true/false in one of three
    spellings; string otherwise. Edge spaces are allowed around numbers.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count_if(v.isNull()).alias(f"m{i}"),
            F.count_if(v.rlike(WHOLE)).alias(f"w{i}"),
            F.count_if(v.rlike(NUMBER)).alias(f"d{i}"),
            F.count_if(v.isin(*TRUE_TEXT, *FALSE_TEXT)).alias(f"b{i}"),
        ]
    r = cells.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        n, m, w, d, b = r["_n"], r[f"m{i}"], r[f"w{i}"], r[f"d{i}"], r[f"b{i}"]
        present = n - m
        if m == 0 and w == n:
            out[c] = "bigint"
        elif m == n or (d == present and (w < present or m > 0)):
            out[c] = "double"
        elif m == 0 and b == n:
            out[c] = "boolean"
        else:
            out[c] = "string"
    return out


def cast_cell(cell: Column, kind: str) -> Column:
    """Typed value of a text cell for an inferred column type."""
    if kind in ("bigint", "double"):
        return F.regexp_replace(cell, _EDGE, "").try_cast(kind)
    if kind == "boolean":
        return F.when(cell.isin(*TRUE_TEXT), F.lit(True)).when(cell.isin(*FALSE_TEXT), F.lit(False))
    return cell


def header_names(record: str) -> list[str]:
    """Column names of a header record: blank ones are ``Unnamed: <place>``, repeated ones get _1, _2, ..."""
    names: list[str] = []
    for k, name in enumerate(next(csv.reader([record], strict=False), [])):
        name = wanted = name or f"Unnamed: {k}"
        n = 0
        while name in names:
            n += 1
            name = f"{wanted}_{n}"
        names.append(name)
    return names


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file or folder with inferred types and a ``_row`` file-order column.

    Quoted fields may hold line breaks; large files are still read in several
    parts. Every file of a folder has a header, and the first file's names are
    used. Short records have nulls at the end, further fields of long ones are
    left out. A missing path is an error, a file without a header as well.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    header, records = read_with_header(spark, path)
    if header is None:
        raise ValueError(f"{path} has no header")
    cols = header_names(header.lstrip("\ufeff"))
    schema = ", ".join(f"c{k} string" for k in range(len(cols)))
    parsed = records.where("NOT header").select("_row", F.from_csv("record", schema, PARSE_OPTIONS).alias("_c"))
    # Cut and parsed once: the types come from one pass over the stored cells, the result from another.
    stored = cut_lineage(parsed.select("_row", *[missing_to_null(F.col(f"_c.c{k}")).alias(f"c{k}") for k in range(len(cols))]))
    cells = stored.select("_row", *[F.col(f"c{k}").alias(c) for k, c in enumerate(cols)])
    kinds = type_counts(cells, cols)
    return cells.select("_row", *[cast_cell(F.col(f"`{c}`"), kinds[c]).alias(c) for c in cols])
