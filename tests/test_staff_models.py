"""Fitted preparation, training sets, drift and the comparison of cleaning runs, against plain Python."""

from __future__ import annotations

import bisect
import collections
import math
import os
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import fitted
from tallyframe.plans import cleaning, staff_models
from tallyframe.sources import csv_files
from tests.test_csv_intake import expected as parsed_lines

COLS = ["age", "salary", "department", "education", "score", "experience"]
TEXT = {"department", "education"}


def _plain(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _staff(tables_dir):
    """(row_no, values) of the staff table in row order, NaN as None."""
    rows = pq.read_table(f"{tables_dir}/staff_records.parquet").to_pylist()
    return sorted(((r["row_no"], tuple(_plain(r[c]) for c in COLS)) for r in rows), key=lambda r: r[0])


def _fill_values(rows, centre=statistics.median):
    fills = []
    for k, c in enumerate(COLS):
        present = [v[k] for _, v in rows if v[k] is not None]
        if not present:
            fills.append(None)
        elif c in TEXT:
            counts = collections.Counter(present)
            fills.append(min(counts, key=lambda v: (-counts[v], v.encode())))
        else:
            fills.append(round(centre([float(v) for v in present]) * 10000) / 10000)
    return fills


def _filled(rows, fills):
    return [(no, tuple(f if x is None else x for x, f in zip(v, fills))) for no, v in rows]


def _prepared(rows, train):
    """``rows`` prepared with what the rows ``train`` say."""
    fills = _fill_values(train)
    full = _filled(train, fills)
    out = {}
    codes, ranges = {}, {}
    for k, c in enumerate(COLS):
        values = [v[k] for _, v in full if v[k] is not None]
        if c in TEXT:
            codes[k] = {v: n for n, v in enumerate(dict.fromkeys(values))}
            values = list(codes[k].values())
        ranges[k] = (min(values), max(values)) if values else None
    for key, v in _filled(rows, fills):
        cells = []
        for k, x in enumerate(v):
            if k in codes:
                x = codes[k].get(x, -1)
            if ranges[k] is None:
                cells.append(None)
            elif ranges[k][0] == ranges[k][1]:
                cells.append(0.0)
            else:
                cells.append((x - ranges[k][0]) / (ranges[k][1] - ranges[k][0]))
        out[key] = tuple(cells)
    return out


def _same(got, want):
    assert got.keys() == want.keys()
    for key, cells in want.items():
        for x, y in zip(got[key], cells):
            assert (x is None) == (y is None) and (x is None or x == y or abs(x - y) < 2e-6), (key, got[key], cells)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_new_files_are_prepared_as_the_staff_table_was(spark, request, which, scratch_dir):
    d = request.getfixturevalue(which)
    accepted, rejected = parsed_lines(d)
    got = {(r["file_no"], r["line_no"]): tuple(r[c] for c in COLS)
           for r in staff_models.prepare_new_staff_files(spark, d, f"{scratch_dir}/run").collect()}
    new = [(key, tuple(_plain(x) for x in v)) for key, v in accepted.items()]
    _same(got, _prepared(new, _staff(d)))
    audit = {(r["step"], r["column"], r["metric"]): r["num_value"]
             for r in spark.read.parquet(f"{scratch_dir}/run/audit").collect()}
    assert audit[("load", None, "rows")] == len(accepted)
    assert sum(n for (step, _, _), n in audit.items() if step == "quarantine") == len(rejected)


def test_unseen_text_constant_and_empty_columns(spark, scratch_dir):
    # Made-up rows for the test.
    base = spark.createDataFrame([(1, 10.0, "a", 5, None, None), (2, 20.0, "b", 5, None, None), (3, None, "b", 5, None, None)],
                                 "no long, x double, t string, same long, gone double, lost string")
    fitted.fit(base, ["no"], f"{scratch_dir}/model")
    new = spark.createDataFrame([(7, "kept", 30.0, "c", 9, 1.0, "z"), (8, None, None, None, None, None, None)],
                                "id long, value string, x double, t string, same long, gone double, lost string")
    got = {r["id"]: tuple(r)[1:] for r in fitted.load(spark, f"{scratch_dir}/model").apply(new).collect()}
    assert got == {7: ("kept", 2.0, -1.0, 0.0, None, None), 8: (None, 0.5, 1.0, 0.0, None, None)}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_training_sets_depend_only_on_values_and_seed(spark, request, which, scratch_dir):
    d = request.getfixturevalue(which)
    rows = staff_models.split_for_training(spark, d, seed=3, folder=f"{scratch_dir}/sets").collect()
    firsts = {}
    for no, v in _staff(d):
        firsts.setdefault(v, no)
    distinct = sorted((no, v) for v, no in firsts.items())
    split = {r["row_no"]: r["split"] for r in rows}
    n = len(distinct)
    assert len(rows) == n
    for name, share in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        size = sum(s == name for s in split.values())
        assert abs(size - share * n) <= 2 * math.sqrt(n)
        folder = next(p for p in os.listdir(f"{scratch_dir}/sets") if p.startswith(f"{name}_cleaned"))
        stored = csv_files.read_csv_folder(spark, f"{scratch_dir}/sets/{folder}",
                                           spark.createDataFrame([], ", ".join(f"{c} double" for c in COLS)).schema)
        assert stored.count() == size
    _same({r["row_no"]: tuple(r[c] for c in COLS) for r in rows},
          _prepared(distinct, [r for r in distinct if split[r[0]] == "train"]))

    half = spark.read.parquet(f"{d}/staff_records.parquet").where("row_no % 2 = 0").select("row_no", *COLS)
    half.write.parquet(f"{scratch_dir}/half/staff_records.parquet")
    by_value = {v: split[no] for no, v in distinct}
    values = dict(_staff(f"{scratch_dir}/half"))
    for r in staff_models.split_for_training(spark, f"{scratch_dir}/half", seed=3).collect():
        assert r["split"] == by_value[values[r["row_no"]]]


def _distance(own, table, text):
    if not own or not table:
        return None
    if text:
        p, q = collections.Counter(own), collections.Counter(table)
        return sum(abs(p[v] / len(own) - q[v] / len(table)) for v in p | q) / 2
    own, table = sorted(own), sorted(table)
    return max(abs(bisect.bisect_right(own, t) / len(own) - bisect.bisect_right(table, t) / len(table))
               for t in set(own + table))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift_matches_the_definition(spark, request, which):
    d = request.getfixturevalue(which)
    files = collections.defaultdict(list)
    for (file_no, _), v in parsed_lines(d)[0].items():
        files[file_no].append(tuple(_plain(x) for x in v))
    table = [v for _, v in _staff(d)]
    want = {}
    for file_no, rows in files.items():
        for k, c in enumerate(COLS):
            own, all_ = ([v[k] for v in side if v[k] is not None] for side in (rows, table))
            want[(file_no, c)] = (len(own), 1 - len(own) / len(rows), 1 - len(all_) / len(table),
                                  _distance(own, all_, c in TEXT))
    _same({(r[0], r[1]): tuple(r)[2:] for r in staff_models.staff_file_drift(spark, d).collect()}, want)


def test_drift_of_an_empty_table_is_unknown(spark, odd_dir, scratch_dir):
    spark.read.parquet(f"{odd_dir}/staff_records.parquet").limit(0).write.parquet(f"{scratch_dir}/staff_records.parquet")
    spark.read.parquet(f"{odd_dir}/staff_csv.parquet").write.parquet(f"{scratch_dir}/staff_csv.parquet")
    rows = staff_models.staff_file_drift(spark, scratch_dir).collect()
    assert rows and all(r["distance"] is None and r["table_missing_share"] is None for r in rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_audits_of_every_way_of_cleaning(spark, request, which):
    d = request.getfixturevalue(which)
    rows = _staff(d)
    got = {tuple(r)[:3]: r for r in cleaning.cleaning_audit_log(spark, d).collect()}
    assert len(got) == 12 and len({r["output_path"] for r in got.values()}) == 12
    gaps = sum(x is None for _, v in rows for x in v)
    for (missing, encode, _), r in got.items():
        if missing == "drop":
            full = [v for _, v in rows if None not in v]
        else:
            full = [v for _, v in _filled(rows, _fill_values(rows, statistics.median if missing == "auto" else statistics.fmean))]
        left = set(full)
        levels = sum(len({v[k] for v in left if v[k] is not None}) for k in (2, 3))
        assert tuple(r)[3:11] == (len(rows), gaps, len(rows) - len({v for _, v in rows}), len(rows) - len(full),
                                  sum(x is None for v in full for x in v), len(full) - len(left), len(left),
                                  6 if encode == "label" else 4 + levels)
        assert spark.read.options(**csv_files.CSV_OPTIONS).option("multiLine", True).csv(r["output_path"]).count() == len(left)
