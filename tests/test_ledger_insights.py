"""Ledger insights against DuckDB, and the accuracy laws of the approximate and learned jobs."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from tallyframe.operators import classify
from tallyframe.plans import ledger_insights, reference_sql
from tallyframe.sources import tables
from tests.oracle import assert_same_rows, rows_of_sql

EXACT = ["description_counts", "amount_outliers", "possible_double_entries", "ledger_missing_profile", "dedupe_ledger",
         "recurring_expenses", "recurring_amount_changes"]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_insight_matches_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    assert_same_rows(getattr(ledger_insights, name)(spark, d), d, reference_sql()[name])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_descriptions_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {r[0]: (r[1], r[2]) for r in rows_of_sql(d, reference_sql()["distinct_descriptions_by_month"])}
    got = {r["month"].isoformat(): (r["n_rows"], r["approx_distinct"])
           for r in ledger_insights.approx_distinct_descriptions_by_month(spark, d).collect()}
    assert got.keys() == exact.keys()
    for m, (n, k) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - k) <= 0.05 * k


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_median_amount_rank_within_one_percent(spark, request, which):
    d = request.getfixturevalue(which)
    rows = pq.read_table(f"{d}/expenses.parquet").to_pylist()
    by_cat = collections.defaultdict(list)
    for r in rows:
        if r["category"] is not None and r["amount"] is not None:
            by_cat[r["category"]].append(r["amount"])
    got = {r["category"]: (r["n_amounts"], r["approx_median"])
           for r in ledger_insights.approx_median_amount_by_category(spark, d).collect()}
    assert got.keys() == by_cat.keys()
    for c, vals in by_cat.items():
        vals.sort()
        n, m = got[c]
        assert n == len(vals) and m in vals
        mid = (n + 1) / 2
        lo = vals.index(m) + 1
        hi = len(vals) - vals[::-1].index(m)
        # With an even count the middle rank is a half; a stored value can be no closer than 0.5.
        assert min(abs(r - mid) for r in (lo, hi, min(max(mid, lo), hi))) <= max(0.01 * n, 0.5) + 1e-9


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_descriptions_thresholds(spark, request, which):
    d = request.getfixturevalue(which)
    rows = pq.read_table(f"{d}/expenses.parquet").to_pylist()
    counts = collections.Counter(r["description"] for r in rows if r["description"] is not None)
    n = sum(counts.values())
    got = {r["description"]: r["approx_count"] for r in ledger_insights.approx_top_descriptions(spark, d).collect()}
    for desc, c in counts.items():
        if c >= 0.01 * n:
            assert desc in got
        if c < 0.005 * n:
            assert desc not in got
    for desc, c in got.items():
        assert abs(c - counts[desc]) <= 0.001 * n


def test_frequent_description_held_by_exact_copies_is_found(spark):
    from tallyframe.operators import insights

    e = spark.range(2_000_000).selectExpr("if(id % 100 < 3, 'copied', concat('d', id)) AS description")
    assert [tuple(r) for r in insights.approx_top_descriptions(e).collect()] == [("copied", 60_000)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_category_model_quality_and_coverage(spark, request, which):
    d = request.getfixturevalue(which)
    e = tables.expenses(spark, d)
    q = classify.held_out_accuracy(e).first()
    assert q["accuracy"] >= 0.9 and q["accuracy"] - q["baseline"] >= 0.3
    out = ledger_insights.category_from_description(spark, d)
    listed = set(tables.CATEGORIES)
    want = collections.Counter(
        (r["id"], r["description"]) for r in pq.read_table(f"{d}/expenses.parquet").to_pylist()
        if r["category"] not in listed
    )
    got = out.collect()
    assert collections.Counter((r["id"], r["description"]) for r in got) == want
    assert all(r["predicted"] in listed for r in got)
