"""Ledger repair, limits in force in past months and totals kept current, each against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import ledger, totals
from tallyframe.plans import ledger_changes, ledger_reports, replay
from tallyframe.sources.tables import CATEGORIES, EXPENSES_SCHEMA
from tests import ledger_rules as rules
from tests.test_replay import brute_force, changed_ledger, collected_rows

DIRS = ["small_dir", "odd_dir"]


def _rows(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def plain_repair(rows):
    fixed = set()
    for i, day, category, text, amount in rows:
        name = next((c for c in CATEGORIES if category is not None and category.strip().lower() == c.lower()), None)
        if name and day and amount is not None and amount > 0:
            fixed.add((i, day, name, (text or "").strip() or "N/A", amount))
    kept, others = [], []
    seen = set()
    for row in sorted(fixed, key=lambda r: (r[0], r[1], r[2].encode(), r[3].encode(), r[4])):
        (others if row[0] in seen else kept).append(row)
        seen.add(row[0])
    largest = max((r[0] for r in rows), default=0)
    return collections.Counter(kept + [(largest + k, *row[1:]) for k, row in enumerate(others, 1)])


@pytest.mark.parametrize("which", DIRS)
def test_repair_matches_plain_rules_and_repeats_itself(spark, request, which):
    d = request.getfixturevalue(which)
    repaired = ledger_changes.repair_ledger(spark, d)
    got = collections.Counter(tuple(r) for r in repaired.collect())
    assert got == plain_repair([tuple(r.values()) for r in _rows(d, "expenses")])
    again, left_out = ledger.repair_rows(repaired)
    assert collections.Counter(tuple(r) for r in again.collect()) == got and left_out.count() == 0
    assert ledger.invalid_ledger_rows(repaired).count() == 0


def test_repair_of_one_id_with_many_rows(spark):
    df = spark.range(500).select(F.lit(7).cast("long").alias("id"), F.lit("2024-01-02").cast("date").alias("date"), F.lit(" fOOd").alias("category"),
                                 F.col("id").cast("string").alias("description"), F.lit(2).cast("decimal(18,2)").alias("amount"))
    repaired, _ = ledger.repair_rows(df.unionByName(df))
    assert sorted(r["id"] for r in repaired.collect()) == list(range(7, 507))
    assert ledger.repair_rows(spark.createDataFrame([], EXPENSES_SCHEMA))[0].count() == 0


def test_repair_leaves_rows_with_an_id_of_their_own_where_they_are(spark):
    df = spark.createDataFrame([(i, dt.date(2024, 1, 2), "Food", "x", Decimal(1)) for i in (1, 2, 2)], EXPENSES_SCHEMA)
    repaired, _ = ledger.repair_rows(df)
    untouched = repaired._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LeftAnti" in untouched and "Aggregate" not in untouched


@pytest.mark.parametrize("which", DIRS)
def test_limits_in_force_match_plain_rules(spark, request, which):
    d = request.getfixturevalue(which)
    edits = []
    for r in _rows(d, "budget_changes"):
        category, limit = rules.category(r["category_no"]), rules.amount(r["monthly_limit"])
        if category is not None and limit is not None:
            edits.append((category, r["changed_at"], r["change_id"], limit))
    stored = {r["category"]: r["monthly_limit"] or Decimal("0.00") for r in _rows(d, "budgets")}
    spent = collections.defaultdict(Decimal)
    months = set()
    for r in _rows(d, "expenses"):
        if r["date"]:
            months.add(r["date"].replace(day=1))
            spent[r["date"].replace(day=1), r["category"]] += r["amount"] or 0
    want = set()
    for month in months:
        after = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time())
        for category in {*stored, *(e[0] for e in edits)}:
            known = [e for e in edits if e[0] == category and e[1] < after]
            limit = max(known, key=lambda e: e[1:3])[3] if known else stored.get(category)
            if limit is not None:
                total = spent.get((month, category), Decimal(0))
                want.add((month, category, limit, total, limit - total, "ok" if limit >= total else "over"))
    got = [tuple(r) for r in ledger_reports.historic_budget_check(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want


def _totals(df):
    return {(r["month"], r["category"]): (r["closing"], r["n_rows"]) for r in df.collect()}


@pytest.mark.parametrize("which", DIRS)
def test_roll_forward_agrees_with_the_replayed_ledger(spark, request, which, scratch_dir):
    d = request.getfixturevalue(which)
    work = f"{scratch_dir}/w"
    rolled = replay.ledger_roll_forward(spark, d, work_dir=work, batch_events=700)
    final = replay.ledger_replay(spark, d, work_dir=work, batch_events=700)
    assert {k: v for k, v in _totals(rolled).items() if v[1]} == _totals(totals.opening_totals(final))
    before = totals.opening_totals(spark.read.parquet(f"{d}/expenses.parquet"))
    assert {(r["month"], r["category"]): r["opening"] for r in rolled.collect() if r["opening"]} == {k: v[0] for k, v in _totals(before).items() if v[0]}
    assert all(r["closing"] == r["opening"] + r["added"] - r["removed"] for r in rolled.collect())
    assert sorted(replay.ledger_roll_forward(spark, d, work_dir=work).collect()) == sorted(rolled.collect())


def test_roll_forward_collects_no_ids(spark, scratch_dir, monkeypatch):
    d = changed_ledger(spark, f"{scratch_dir}/t")
    sizes = collected_rows(monkeypatch)
    rolled = replay.ledger_roll_forward(spark, d, work_dir=f"{scratch_dir}/w", batch_events=110)
    assert max(sizes) <= 3  # one row per batch
    monkeypatch.undo()
    kept = collections.Counter((r[1].replace(day=1), r[2]) for r in brute_force(d).elements())
    assert {(r["month"], r["category"]): r["n_rows"] for r in rolled.collect()} == kept


def test_totals_after_any_mix_of_changes_equal_a_fresh_sum(spark):
    draw = random.Random(8)
    made = lambda i: (i, draw.choice([None, dt.date(2024, draw.randint(1, 3), 5)]), draw.choice([None, "Food", "Books"]), "x",
                      draw.choice([None, Decimal(draw.randint(1, 900)) / 100]))
    frame = lambda rows: spark.createDataFrame(rows, EXPENSES_SCHEMA)
    rows = [made(i) for i in range(60)]
    stored = totals.opening_totals(frame(rows))
    for step in range(3):
        added = [made(100 * (step + 1) + i) for i in range(20)]
        removed = draw.sample(rows + added, 25)
        rows = [r for r in rows + added if r not in removed]
        stored = totals.roll_forward(stored, frame(added), frame(removed))
        assert {k: v for k, v in _totals(stored).items() if v[1]} == _totals(totals.opening_totals(frame(rows)))
