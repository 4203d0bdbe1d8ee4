"""Staff profiling and preparation jobs against DuckDB, plus laws the SQL cannot state."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import ordering, prepare, profile, sampling
from tallyframe.plans import staff_prep

WITH_SQL = [
    "column_roles",
    "missing_profile",
    "duplicate_count",
    "inspect_table",
    "remove_duplicates",
    "drop_missing",
    "impute_median",
    "impute_mean",
    "impute_mode",
    "label_dictionary",
    "label_encode",
    "minmax_scale",
    "standard_scale",
    "fit_statistics",
]


@pytest.mark.parametrize("bins", [16, 4096])
def test_medians_do_not_depend_on_the_number_of_parts(spark, odd_dir, bins):
    df = staff_prep.staff(spark, odd_dir)
    cols = ["age", "salary", "score", "experience"]
    present = {c: [r[0] for r in df.select(F.col(c).cast("double")).collect() if r[0] is not None and not math.isnan(r[0])] for c in cols}
    assert ordering.exact_medians(df, cols, bins) == {c: statistics.median(v) for c, v in present.items()}


@pytest.mark.parametrize("values, median", [
    ([1.0, 2.0, 3.0, 10.0, None], 2.5), ([None, float("nan")], None), ([7.0], 7.0), ([1e308, 1.7e308], 1.35e308),
    ([-1e308, 1e-300, 2e-300, 3e-300, 1e308], 2e-300), ([float("inf"), 1.0, 2.0], 2.0), ([float("-inf"), float("inf"), 4.0], 4.0),
    ([float("inf"), float("inf"), 1.0], float("inf")), ([0.1, 0.1 + 2 ** -56, 0.2], 0.1 + 2 ** -56), ([-5.0, -4.0], -4.5)])
def test_median_edge_cases(spark, values, median):
    df = spark.createDataFrame([(v, None) for v in values], "x double, y double")
    assert ordering.exact_medians(df, ["x", "y"]) == {"x": median, "y": None}


def test_very_large_fill_values(spark):
    df = spark.createDataFrame([(1.2e308,), (None,)], "x double")
    assert prepare.fill_values(df, ["x"], []) == prepare.fill_values(df, ["x"], [], "mean") == {"x": 1.2e308}


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "t string")
    assert ordering.most_frequent(df, ["t"]) == {"t": "a"}


def test_consecutive_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003)
    out = ordering.consecutive_index(df.repartition(7), ["k"], "i", start=10)
    rows = sorted((r["k"], r["i"]) for r in out.collect())
    assert [i for _, i in rows] == list(range(10, 5010))


def test_label_codes_follow_first_appearance(spark):
    df = spark.createDataFrame([(0, "z"), (1, None), (2, "a"), (3, "z")], "row_no long, c string")
    d = prepare.label_dictionary(df, ["c"], ["row_no"])
    out = prepare.apply_labels(df, d, ["c"]).orderBy("row_no")
    assert [r["c"] for r in out.collect()] == [0, -1, 1, 0]


def test_one_hot_levels_sorted_and_null_false(spark):
    df = spark.createDataFrame([(0, "z"), (1, None), (2, "a")], "row_no long, c string")
    out, new = prepare.one_hot_encode(df, ["c"])
    assert new == ["c_a", "c_z"]
    rows = {r["row_no"]: (r["c_a"], r["c_z"]) for r in out.collect()}
    assert rows == {0: (False, True), 1: (False, False), 2: (True, False)}


def test_scaling_constant_and_single_columns(spark):
    df = spark.createDataFrame([(0, 5.0, 1.0), (1, 5.0, None), (2, None, None)], "row_no long, a double, b double")
    mm = {r["row_no"]: (r["a"], r["b"]) for r in prepare.scale(df, ["a", "b"], "minmax").collect()}
    assert mm == {0: (0.0, 0.0), 1: (0.0, 0.0), 2: (0.0, 0.0)}
    st = {r["row_no"]: (r["a"], r["b"]) for r in prepare.scale(df, ["a", "b"], "standard").collect()}
    assert st == {0: (0.0, None), 1: (0.0, None), 2: (0.0, None)}


def test_remove_duplicates_is_idempotent_and_keeps_first(spark, odd_dir):
    df = staff_prep.staff(spark, odd_dir)
    data = profile.data_columns(df, ["row_no"])
    once = prepare.remove_duplicates(df, data, ["row_no"])
    twice = prepare.remove_duplicates(once, data, ["row_no"])
    dups = profile.duplicate_count(df, ["row_no"]).first()["duplicates"]
    assert once.count() == twice.count() == df.count() - dups


def test_sample_is_exact_and_repeatable(spark, odd_dir):
    df = staff_prep.staff(spark, odd_dir)
    a = sorted(r["row_no"] for r in sampling.sample_rows(df, 25, 7, ["row_no"]).collect())
    b = sorted(r["row_no"] for r in sampling.sample_rows(df.repartition(5), 25, 7, ["row_no"]).collect())
    assert a == b and len(set(a)) == 25


def test_inject_duplicates_adds_exact_repeats(spark, odd_dir):
    df = staff_prep.staff(spark, odd_dir)
    before = profile.duplicate_count(df, ["row_no"]).first()["duplicates"]
    out = sampling.inject_duplicates(df, 10, 3, "row_no")
    assert out.count() == df.count() + 10
    assert out.select("row_no").distinct().count() == out.count()
    assert profile.duplicate_count(out, ["row_no"]).first()["duplicates"] == before + 10


def test_approx_jobs_within_bounds(spark, odd_dir):
    df = staff_prep.staff(spark, odd_dir)
    got = staff_prep.approx_distinct_rows(spark, odd_dir).first()
    exact_distinct = df.count() - profile.duplicate_count(df, ["row_no"]).first()["duplicates"]
    assert got["n_rows"] == df.count()
    assert abs(got["approx_distinct"] - exact_distinct) <= 0.02 * exact_distinct
    filled = staff_prep.approx_impute_median(spark, odd_dir)
    assert filled.count() == df.count()
    assert filled.where(F.col("age").isNull()).count() == 0


def test_median_with_a_value_holding_many_rows(spark):
    df = spark.range(0, 50001).select(
        F.when(F.col("id") % 5 < 2, F.lit(5.0)).otherwise((F.col("id") * 7919 % 10007).cast("double")).alias("x"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id").cast("double")).alias("y"),
    )
    want = {r: v for r, v in df.agg(F.median("x").alias("x"), F.median("y").alias("y")).first().asDict().items()}
    got = ordering.exact_medians(df, ["x", "y"], bins=50)
    assert got == want
