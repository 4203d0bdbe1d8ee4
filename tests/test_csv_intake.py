"""Raw CSV intake against Python's csv module applied line by line, and the cleaning of its rows."""

from __future__ import annotations

import collections
import csv
import math
import re

import pyarrow.parquet as pq
import pytest

from tallyframe.plans import csv_intake
from tallyframe.plans.cleaning import clean_table
from tallyframe.sources.staff_csv import MISSING_TOKENS

HEADER = "age,salary,department,education,score,experience"
COLS = HEADER.split(",")
NUMERIC = {"age", "salary", "score", "experience"}
NUMBER = re.compile(r"[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))[ \t]*")
WHOLE = re.compile(r"[ \t]*[+-]?[0-9]+[ \t]*")
BOOLS = {"True", "False", "TRUE", "FALSE", "true", "false"}


def _split(line):
    fields = next(csv.reader([line]))
    cells = [None if f in MISSING_TOKENS else f for f in fields[:6]]
    return len(fields), cells + [None] * (6 - len(cells))


def expected(tables_dir):
    lines = pq.read_table(f"{tables_dir}/staff_csv.parquet").to_pylist()
    good = {r["file_no"] for r in lines if r["line_no"] == 0 and r["line"] == HEADER}
    accepted, reasons = {}, {}
    for r in lines:
        key = (r["file_no"], r["line_no"])
        if r["file_no"] not in good:
            reasons[key] = "bad_header"
            continue
        if r["line_no"] == 0 or r["line"].strip() == "":
            continue
        n, cells = _split(r["line"])
        if n > 6:
            reasons[key] = "too_many_fields"
            continue
        row, bad = [], False
        for c, v in zip(COLS, cells):
            if c in NUMERIC and v is not None:
                if not NUMBER.fullmatch(v):
                    bad = True
                    break
                v = float(v.strip(" \t"))
            row.append(v)
        if bad:
            reasons[key] = "bad_number"
        else:
            accepted[key] = tuple(row)
    return accepted, reasons


def _norm(v):
    return None if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_read_staff_csv_matches_python_csv(spark, request, which, scratch_dir):
    d = request.getfixturevalue(which)
    want, want_bad = expected(d)
    q = f"{scratch_dir}/quarantine"
    got = {(r["file_no"], r["line_no"]): tuple(_norm(r[c]) for c in COLS)
           for r in csv_intake.read_staff_csv(spark, d, quarantine_dir=q).collect()}
    assert got == {k: tuple(_norm(x) for x in v) for k, v in want.items()}
    bad = {(r["file_no"], r["line_no"]): r["reason"] for r in spark.read.parquet(q).collect()}
    assert bad == want_bad


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_infer_csv_types_matches_rules(spark, request, which):
    d = request.getfixturevalue(which)
    lines = pq.read_table(f"{d}/staff_csv.parquet").to_pylist()
    columns = collections.defaultdict(list)
    for r in lines:
        if r["line_no"] == 0 or r["line"].strip() == "":
            continue
        n, cells = _split(r["line"])
        if n > 6:
            continue
        for c, v in zip(COLS, cells):
            columns[c].append(v)
    want = {}
    for c in COLS:
        vals = columns[c]
        present = [v for v in vals if v is not None]
        missing = len(vals) - len(present)
        if missing == 0 and all(WHOLE.fullmatch(v) for v in vals):
            want[c] = "bigint"
        elif missing == len(vals) or (all(NUMBER.fullmatch(v) for v in present)
                                      and (missing > 0 or not all(WHOLE.fullmatch(v) for v in present))):
            want[c] = "double"
        elif missing == 0 and all(v in BOOLS for v in vals):
            want[c] = "boolean"
        else:
            want[c] = "string"
    got = {r["column"]: r["type"] for r in csv_intake.infer_csv_types(spark, d).collect()}
    assert got == want


def test_missing_lines_table_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        csv_intake.read_staff_csv(spark, f"{scratch_dir}/nowhere")


def test_clean_staff_csv_is_the_cleaning_run_over_parsed_rows(spark, odd_dir, scratch_dir):
    got = csv_intake.clean_staff_csv(spark, odd_dir, export_parent=scratch_dir)
    rows = csv_intake.read_staff_csv(spark, odd_dir)
    want = clean_table(rows, ["file_no", "line_no"]).table
    assert got.columns == ["file_no", "line_no"] + COLS
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_of_a_run_adds_up(spark, request, which):
    d = request.getfixturevalue(which)
    lines = pq.read_table(f"{d}/staff_csv.parquet").to_pylist()
    accepted, reasons = expected(d)
    rows = csv_intake.clean_staff_csv_audit(spark, d).collect()
    got = {(r["step"], r["column"], r["metric"]): r["text"] if r["number"] is None else r["number"] for r in rows}
    assert len(got) == len(rows) and len({r["output_path"] for r in rows}) == 1
    data = {(r["file_no"], r["line_no"]): r["line"] for r in lines if r["line_no"] != 0 and r["line"].strip() != ""}
    counts = collections.Counter(reasons[k] for k in data if k in reasons)
    assert [got[("quarantine", None, m)] for m in ("bad_header", "too_many_fields", "not_a_number")] == [
        counts[m] for m in ("bad_header", "too_many_fields", "bad_number")]
    assert got[("load", None, "rows")] == len(accepted) == len(data) - sum(counts.values())
    assert got[("dedupe", None, "removed")] + got[("export", None, "rows")] == len(accepted)
    for k, c in enumerate(COLS):
        present = [v[k] for v in accepted.values() if _norm(v[k]) is not None]
        assert got[("inspect", c, "missing")] == len(accepted) - len(present)
        assert got[("inspect", c, "missing_pct")] == pytest.approx(100 * (1 - len(present) / len(accepted)), abs=0.0051)
        if c in NUMERIC:
            assert got[("scale", c, "max")] == pytest.approx(max(present), abs=0.0051)
        elif len(present) < len(accepted):
            assert got[("fill", c, "value")] in present
    assert (got[("options", None, "missing")], got[("fill", None, "missing_after")]) == ("auto", 0)
