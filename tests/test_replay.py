"""Ledger replay against a one-event-at-a-time Python replay, and a stopped run resumed."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyframe.plans import replay
from tallyframe.sources.tables import EXPENSES_SCHEMA
from tests import ledger_rules as rules


def brute_force(d):
    ledger = [tuple(r.values()) for r in pq.read_table(f"{d}/expenses.parquet").to_pylist()]
    events = []
    seen = set()
    for r in pq.read_table(f"{d}/expense_entries.parquet").to_pylist():
        if r["entry_id"] in seen:
            continue
        seen.add(r["entry_id"])
        events.append((r["submitted_at"], 0, r["entry_id"], r))
    seen = set()
    for r in pq.read_table(f"{d}/delete_requests.parquet").to_pylist():
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        events.append((r["requested_at"], 1, r["request_id"], r))
    events.sort(key=lambda e: e[:3])
    for _, kind, _, r in events:
        if kind == 0:
            reason, cat, desc, amount, day = rules.check_entry(r)
            if reason is None:
                new_id = max((row[0] for row in ledger), default=0) + 1
                ledger.append((new_id, day, cat, desc, amount))
        else:
            target = rules.request_id(r["expense_id"])
            if target is not None:
                ledger = [row for row in ledger if row[0] != target]
    return collections.Counter(ledger)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_matches_one_by_one(spark, request, which, scratch_dir):
    d = request.getfixturevalue(which)
    got = replay.ledger_replay(spark, d, work_dir=f"{scratch_dir}/w", batch_events=700,
                               snapshot_dir=f"{scratch_dir}/out")
    assert collections.Counter(tuple(r) for r in got.collect()) == brute_force(d)


def test_stopped_replay_resumes_without_reapplying(spark, small_dir, scratch_dir):
    work = f"{scratch_dir}/w"
    assert replay.ledger_replay(spark, small_dir, work_dir=work, batch_events=300, stop_after=1) is None
    assert replay.ledger_replay(spark, small_dir, work_dir=work, batch_events=300, stop_after=1) is None
    got = replay.ledger_replay(spark, small_dir, work_dir=work, batch_events=300, snapshot_dir=f"{scratch_dir}/out")
    assert collections.Counter(tuple(r) for r in got.collect()) == brute_force(small_dir)


def changed_ledger(spark, d):
    """A made-up ledger of 300 ids with 60 entries, and 240 requests that take the largest ids and some of the new ones."""
    day = dt.datetime(2024, 1, 1)
    at = lambda k: day + dt.timedelta(minutes=k)
    expenses = [(i, day.date(), "Food", "x", Decimal("1.00")) for i in range(1, 301)]
    entries = [(k, at(5 * k + 1), "1", "2.50", "2024-01-03", f"new {k}") for k in range(60)]
    requests = [(k, at(k), str(310 - k if k % 4 else 301 - k // 8)) for k in range(240)]
    for name, rows, schema in (
            ("expenses", expenses, EXPENSES_SCHEMA),
            ("expense_entries", entries, "entry_id long, submitted_at timestamp, category_no string, amount string, date string, description string"),
            ("delete_requests", requests, "request_id long, requested_at timestamp, expense_id string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


def collected_rows(monkeypatch):
    """The sizes of all results that the driver collects from now on."""
    sizes = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda self: sizes.append(len(rows := collect(self))) or rows)
    return sizes


def test_replay_collects_no_ids(spark, scratch_dir, monkeypatch):
    d = changed_ledger(spark, f"{scratch_dir}/t")
    sizes = collected_rows(monkeypatch)
    got = replay.ledger_replay(spark, d, work_dir=f"{scratch_dir}/w", batch_events=110)
    assert max(sizes) <= 3  # one row per batch
    monkeypatch.undo()
    assert collections.Counter(tuple(r) for r in got.collect()) == brute_force(d)


def test_first_ids_follow_the_largest_id_present():
    """Random short runs, with many deletes of the largest ids, against a set of ids."""
    draw = random.Random(5)
    for _ in range(300):
        stored = sorted(draw.sample(range(1, 12), draw.randint(0, 6)))
        present, rows, expected = set(stored), [], []
        for run in range(draw.randint(1, 25)):
            deletes = int(run > 0)
            gone = max(present, default=0) - draw.choice([0, 0, 0, 1, 2, -1]) if deletes else 0
            present.discard(gone if deletes else None)
            first, entries = max(present, default=0) + 1, draw.randint(0, 3)
            present.update(range(first, first + entries))
            rows.append((run, deletes, gone, entries, 0))
            expected.append(first)
        draw.shuffle(rows)
        frame = pd.DataFrame(rows, columns=["run", "deletes", "delete_id", "entries", "first_place"])
        got = pd.concat(replay._first_ids(stored, True)([frame]))
        assert got["first_id"].tolist() == expected
