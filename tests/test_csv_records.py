"""CSV files with line breaks inside quotes, divided at every possible place, against Python's csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tallyframe.sources import csv_records, raw_csv


@pytest.fixture()
def small_parts(spark):
    """Makes Spark divide files into parts of a few hundred bytes and chunks of three lines."""
    names = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "1b",
             "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def made_up_csv(seed, rows=300):
    draw = random.Random(seed)
    parts = ["a", "b c", "é", ",", '"', "\n", "\r\n", "\r", "\n\n", '",', "12", " "]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(["id", "text", "more, text"])
    for k in range(rows):
        writer.writerow([k, *["x" + "".join(draw.choice(parts) for _ in range(draw.randint(0, 9))) for _ in range(2)]])
    return out.getvalue()


def written(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return path


@pytest.mark.parametrize("seed", [1, 2])
def test_fields_match_the_csv_module(spark, small_parts, scratch_dir, seed):
    text = made_up_csv(seed)
    df = raw_csv.read_raw_csv(spark, written(scratch_dir, "made_up.csv", text))
    want = list(csv.reader(io.StringIO(text, newline="")))
    assert df.columns == ["_row", *want[0]]
    got = [(str(r[1]), *r[2:]) for r in df.orderBy("_row").collect()]
    assert got == [tuple(r) for r in want[1:]]
    starts = {r["_row"]["start"] for r in df.select("_row").collect()}
    assert len(starts) > 20


def test_quotes_inside_plain_fields_and_other_line_ends(spark, small_parts, scratch_dir):
    lines = ['size,note', '5" pipe,short', '7,"a ""b""\nc"', '3" and 4",x', '', '   ', '8,"open, then ""', 'closed"']
    text = "\r\n".join([*lines, *[f'{k}" wide,"line\nbreak"' for k in range(200)]]) + "\r9,old style\r"
    rows = raw_csv.read_raw_csv(spark, written(scratch_dir, "odd.csv", text)).orderBy("_row").collect()
    assert [tuple(r)[1:] for r in rows[:4]] == [('5" pipe', "short"), ("7", 'a "b"\nc'), ('3" and 4"', "x"), ("8", 'open, then "\r\nclosed')]
    assert [tuple(r)[1:] for r in rows[4:-1]] == [(f'{k}" wide', "line\nbreak") for k in range(200)]
    assert tuple(rows[-1])[1:] == ("9", "old style")


def test_every_file_has_its_header(spark, scratch_dir):
    for k in range(3):
        written(scratch_dir, f"part-{k}.csv", f'a,a,,b\n{k},"x\ny",,true\n')
    df = raw_csv.read_raw_csv(spark, scratch_dir)
    assert [tuple(r)[1:] for r in df.orderBy("_row").collect()] == [(k, "x\ny", None, True) for k in range(3)]
    assert df.columns == ["_row", "a", "a_1", "Unnamed: 2", "b"]


def test_a_file_with_only_a_header_and_one_without(spark, scratch_dir):
    assert raw_csv.read_raw_csv(spark, written(scratch_dir, "head.csv", "a,b\n")).count() == 0
    with pytest.raises(ValueError, match="no header"):
        raw_csv.read_raw_csv(spark, written(scratch_dir, "empty.csv", ""))


@pytest.mark.parametrize("opened", [False, True])
def test_quote_state_is_the_same_by_both_ways(opened):
    """Well-formed text, and the same behind a field that makes the slower way necessary."""
    start, slow_start = (b'y",', b'y",5"6,') if opened else (b"", b'5"6,')
    data = b'"a ""b"" \n c",d\n"e\n'
    breaks = []
    for text in (start + data, slow_start + data):
        inside, open_at_end = csv_records.inside_quotes(text, opened)
        assert open_at_end
        breaks.append([bool(inside[k]) for k, byte in enumerate(text) if byte == 10])
    assert breaks == [[True, False, True]] * 2
