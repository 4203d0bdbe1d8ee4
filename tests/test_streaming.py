"""Streaming jobs fed in several files, stopped half way and resumed, against their batch answers."""

from __future__ import annotations

import collections
import os
import time

import pyarrow.parquet as pq

from tallyframe.operators import ledger
from tallyframe.sources import tables
from tallyframe.streaming import budgets as sb
from tallyframe.streaming import entries as se
from tallyframe.streaming import ledger_table as sl
from tests import ledger_rules as rules

PARTS = 4


def _split(src: str, folder: str, key: str, parts: int, first: int | None = None):
    """Write ``src`` sorted by ``key`` as ``parts`` files in ``folder``; only the first ``first`` now."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    for i, chunk in enumerate(chunks[: first if first is not None else parts]):
        pq.write_table(chunk, f"{folder}/part-{i:03d}.parquet")
        time.sleep(0.05)
    return chunks


def _finish(folder: str, chunks, start: int):
    for i in range(start, len(chunks)):
        pq.write_table(chunks[i], f"{folder}/part-{i:03d}.parquet")
        time.sleep(0.05)


def _run_twice(fn, spark, d, scratch, name, key):
    src = f"{scratch}/src"
    chunks = _split(f"{d}/{name}.parquet", src, key, PARTS, first=2)
    work = f"{scratch}/work"
    fn(spark, d, work_dir=work, source=src, max_files_per_trigger=1)
    _finish(src, chunks, 2)
    return fn(spark, d, work_dir=work, source=src, max_files_per_trigger=1)


def _multiset(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_dedup_entries(spark, odd_dir, scratch_dir):
    got = _run_twice(se.stream_dedup_entries, spark, odd_dir, scratch_dir, "expense_entries", "entry_id")
    rows = pq.read_table(f"{odd_dir}/expense_entries.parquet").to_pylist()
    assert got.count() == len({r["entry_id"] for r in rows}) == got.select("entry_id").distinct().count()


def test_validate_entries(spark, odd_dir, scratch_dir):
    got = _run_twice(se.stream_validate_entries, spark, odd_dir, scratch_dir, "expense_entries", "entry_id")
    want = ledger.validate_entries(spark.read.parquet(f"{odd_dir}/expense_entries.parquet")).select(
        *ledger.ENTRY_RESULT_COLUMNS)
    assert _multiset(got) == _multiset(want)


def test_append_expenses_has_consecutive_ids_across_restart(spark, odd_dir, scratch_dir):
    got = _run_twice(se.stream_append_expenses, spark, odd_dir, scratch_dir, "expense_entries", "entry_id")
    base = tables.expenses(spark, odd_dir)
    want, _ = ledger.add_expenses(base, spark.read.parquet(f"{odd_dir}/expense_entries.parquet"))
    assert _multiset(got) == _multiset(want)


def test_apply_deletes(spark, odd_dir, scratch_dir):
    got = _run_twice(sl.stream_apply_deletes, spark, odd_dir, scratch_dir, "delete_requests", "request_id")
    want = ledger.delete_expenses(tables.expenses(spark, odd_dir), spark.read.parquet(f"{odd_dir}/delete_requests.parquet"))
    assert _multiset(got) == _multiset(want)


def test_budget_changes_latest_wins_even_when_early(spark, odd_dir, scratch_dir):
    got = _run_twice(sb.stream_budget_changes, spark, odd_dir, scratch_dir, "budget_changes", "change_id")
    want, _ = ledger.set_budgets(tables.budgets(spark, odd_dir), spark.read.parquet(f"{odd_dir}/budget_changes.parquet"))
    assert _multiset(got) == _multiset(want)


def _accepted_in_order(d):
    seen = {}
    for r in pq.read_table(f"{d}/expense_entries.parquet").to_pylist():
        seen.setdefault(r["entry_id"], r)
    out = []
    for eid in sorted(seen):
        chk = rules.check_entry(seen[eid])
        if chk[0] is None:
            out.append((eid, chk[4].replace(day=1), chk[1], chk[3]))
    return out


def test_monthly_spend(spark, odd_dir, scratch_dir):
    got = _run_twice(sb.stream_monthly_spend, spark, odd_dir, scratch_dir, "expense_entries", "entry_id")
    want = collections.defaultdict(lambda: [0, 0])
    for _, month, cat, amount in _accepted_in_order(odd_dir):
        want[(month, cat)][0] += amount
        want[(month, cat)][1] += 1
    assert {(r["month"], r["category"]): [r["total"], r["n_entries"]] for r in got.collect()} == dict(want)


def test_budget_alerts_once_at_first_crossing(spark, odd_dir, scratch_dir):
    got = _run_twice(sb.stream_budget_alerts, spark, odd_dir, scratch_dir, "expense_entries", "entry_id")
    limits = {r["category"]: r["monthly_limit"] for r in pq.read_table(f"{odd_dir}/budgets.parquet").to_pylist()
              if r["monthly_limit"] is not None}
    spent, want = collections.defaultdict(int), {}
    for eid, month, cat, amount in _accepted_in_order(odd_dir):
        if cat not in limits:
            continue
        spent[(month, cat)] += amount
        if spent[(month, cat)] > limits[cat] and (month, cat) not in want:
            want[(month, cat)] = (eid, spent[(month, cat)], limits[cat])
    rows = got.collect()
    assert len(rows) == len({(r["month"], r["category"]) for r in rows})
    assert {(r["month"], r["category"]): (r["entry_id"], r["spent_after"], r["monthly_limit"]) for r in rows} == want


def test_chunked_running_sum_matches_one_window(spark):
    import datetime as dt
    from decimal import Decimal

    rows = [(i, dt.date(2024, 1, 1), "Food", Decimal("1.00"), Decimal("50.00")) for i in range(1, 200)]
    entries = spark.createDataFrame(rows, "entry_id long, month date, category string, amount decimal(18,2), monthly_limit decimal(18,2)")
    state = spark.createDataFrame([], sb.SPEND_STATE)
    for chunk in (1, 7, 64, 4096):
        r = sb.first_crossings(entries, state, chunk=chunk).collect()
        assert [(x["entry_id"], x["spent_after"]) for x in r] == [(51, Decimal("51.00"))]
