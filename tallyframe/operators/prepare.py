"""Table preparation: drop or fill gaps, remove repeated rows, encode text, scale numbers.

Every step fits its statistics in one aggregate over the table and applies
them in one projection. Row order, where it matters (which repeat survives,
which label gets which code), comes from explicit ordering columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import nan_to_null, round_half_even
from tallyframe.operators.ordering import consecutive_index, exact_medians, most_frequent
from tallyframe.operators.profile import is_missing, normalized_values


def round_half_even_value(v: float | None, places: int) -> float | None:
    """Driver-side twin of :func:`round_half_even` for fitted scalars."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if math.isinf(v):
        return v
    scale = 10.0**places
    if abs(v) >= 2.0**53:  # whole numbers from here on; times the scale, the largest would no longer be finite
        return v
    return float(round(v * scale)) / scale + 0.0


def order_key(order_cols: list[str]) -> Column:
    """A single comparable column for one or several ordering columns."""
    if len(order_cols) == 1:
        return F.col(order_cols[0])
    return F.struct(*[F.col(c) for c in order_cols])


def nan_as_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """The table with NaN turned into null in the floating columns among ``cols``."""
    norm = {c: e for c, e in zip(cols, normalized_values(df, cols))}
    return df.select(*[norm.get(f.name, F.col(f.name)) for f in df.schema.fields])


def drop_missing(df: DataFrame, data_cols: list[str]) -> DataFrame:
    """Rows whose data columns are all present (not null, not NaN); others columns unchecked."""
    cond = F.lit(True)
    for c in data_cols:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def remove_duplicates(df: DataFrame, data_cols: list[str], order_cols: list[str]) -> DataFrame:
    """For each group of rows equal in ``data_cols`` (NaN equal to null), the first row by order, unchanged.

    One grouped aggregate with ``min_by``: partial aggregation collapses
    repeats inside each task before the shuffle, so a value combination held
    by a third of the table ships one row per task.
    """
    keys = [e.alias(f"_k{i}") for i, e in enumerate(normalized_values(df, data_cols))]
    fields = [f.name for f in df.schema.fields]
    first = (
        df.select(*keys, F.struct(*fields).alias("_row"), order_key(order_cols).alias("_ord"))
        .groupBy(*[f"_k{i}" for i in range(len(data_cols))])
        .agg(F.min_by("_row", "_ord").alias("_row"))
    )
    return first.select("_row.*")


def distinct_first(df: DataFrame, data_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Distinct rows over ``data_cols`` with the first order key of each, for tables whose values are
    already normalised (NaN made null), as after filling.

    The group keys are the row's values, so one hash aggregate with a
    minimum of the order column does it; partial aggregation collapses
    repeats inside each task before the shuffle.
    """
    if len(order_cols) == 1:
        o = order_cols[0]
        return df.groupBy(*data_cols).agg(F.min(o).alias(o)).select(
            *[c for c in df.columns if c in data_cols or c == o])
    firsts = df.groupBy(*data_cols).agg(F.min(order_key(order_cols)).alias("_ord"))
    return firsts.select(*[F.col(f"_ord.{c}").alias(c) if c in order_cols else F.col(c) for c in df.columns])


def fill_values(
    df: DataFrame,
    numeric_cols: list[str],
    text_cols: list[str],
    strategy: str = "auto",
) -> dict[str, object]:
    """Fill value per column: numeric median ('auto') or mean ('mean') rounded to 4 places, text mode.

    Missing means null or NaN. An all-missing column gets None.
    """
    if strategy not in ("auto", "mean"):
        raise ValueError(f"unknown fill strategy {strategy!r}; use 'auto' or 'mean'")
    if strategy == "auto":
        centre = exact_medians(df, numeric_cols)
    else:
        got = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in numeric_cols]).first() \
            if numeric_cols else {}
        centre = {c: got[c] for c in numeric_cols}
    out: dict[str, object] = {c: round_half_even_value(centre[c], 4) for c in numeric_cols}
    out.update(most_frequent(df, text_cols))
    return out


def impute(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Fill gaps with ``fills``; numeric columns come out as doubles, present cells unchanged."""
    cols = []
    for f in df.schema.fields:
        if f.name not in fills:
            cols.append(F.col(f.name))
            continue
        value = fills[f.name]
        if isinstance(value, str) or isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(F.col(f.name), F.lit(value).cast("string")).alias(f.name))
        else:
            present = nan_to_null(F.col(f.name).cast("double"))
            cols.append(F.coalesce(present, F.lit(value).cast("double")).alias(f.name))
    return df.select(*cols)


def label_dictionary(df: DataFrame, text_cols: list[str], order_cols: list[str]) -> DataFrame:
    """(column, value, code, first, n_rows): codes 0, 1, 2, ... by first appearance in order.

    Values are counted and their first position found in one partial
    aggregation. Codes come from a distributed consecutive numbering over
    (column, first position), re-based per column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in text_cols])
    firsts = (
        df.select(F.explode(pairs).alias("_p"), order_key(order_cols).alias("_ord"))
        .select("_p.column", "_p.value", "_ord")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.min("_ord").alias("first"), F.count(F.lit(1)).alias("n_rows"))
    )
    numbered = consecutive_index(firsts, ["column", "first"], name="_i")
    base = numbered.groupBy("column").agg(F.min("_i").alias("_base"))
    return numbered.join(F.broadcast(base), on="column").select(
        "column", "value", (F.col("_i") - F.col("_base")).cast("bigint").alias("code"), "first", "n_rows"
    )


def apply_labels(df: DataFrame, dictionary: DataFrame, text_cols: list[str], suffix: str = "") -> DataFrame:
    """Replace each text column by its code from ``dictionary``; null (or unseen) becomes -1."""
    out = df
    for c in text_cols:
        codes = dictionary.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")
        )
        out = out.join(codes, out[c] == F.col(f"_v_{c}"), "left")
    cols = []
    for f in df.schema.fields:
        if f.name in text_cols:
            cols.append(F.coalesce(F.col(f"_code_{f.name}"), F.lit(-1)).cast("bigint").alias(f.name + suffix))
        else:
            cols.append(F.col(f.name))
    return out.select(*cols)


def one_hot_levels(df: DataFrame, text_cols: list[str], max_levels: int | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-null values per text column; raises past ``max_levels``, if given, for any column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in text_cols])
    distinct = df.select(F.explode(pairs).alias("_p")).select("_p.c", "_p.v").where(F.col("v").isNotNull()).distinct()
    sizes = {r["c"]: r["n"] for r in distinct.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    wide = [c for c in text_cols if max_levels is not None and sizes.get(c, 0) > max_levels]
    if wide:
        raise ValueError(f"one-hot encoding would create more than {max_levels} columns for {wide}")
    levels: dict[str, list[str]] = {c: [] for c in text_cols}
    for r in distinct.collect():
        levels[r["c"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}


def one_hot_names(levels: dict[str, list[str]], taken: list[str]) -> dict[str, list[tuple[str, str]]]:
    """Output column names ``<col>_<level>``, with a numeric suffix where two would clash."""
    used = {t.lower() for t in taken}
    out: dict[str, list[tuple[str, str]]] = {}
    for c, vals in levels.items():
        pairs = []
        for v in vals:
            name = f"{c}_{v}"
            k = 2
            while name.lower() in used:
                name = f"{c}_{v}_{k}"
                k += 1
            used.add(name.lower())
            pairs.append((v, name))
        out[c] = pairs
    return out


def one_hot_encode(df: DataFrame, text_cols: list[str], max_levels: int | None = None) -> tuple[DataFrame, list[str]]:
    """Replace each text column by one boolean column per sorted level; new columns go last.

    A null cell is false in every level column. Returns the table and the
    names of the new columns.
    """
    levels = one_hot_levels(df, text_cols, max_levels)
    keep = [f.name for f in df.schema.fields if f.name not in text_cols]
    names = one_hot_names(levels, keep)
    new_cols, exprs = [], []
    for c in text_cols:
        for v, name in names[c]:
            exprs.append(F.coalesce(F.col(c) == F.lit(v), F.lit(False)).alias(name))
            new_cols.append(name)
    return df.select(*[F.col(k) for k in keep], *exprs), new_cols


def scale_statistics(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """Present count, min, max, mean and sample deviation of each column, from one aggregate."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
        ]
    r = df.agg(*aggs).first()
    return {
        c: {"n": r[f"n{i}"], "min": r[f"lo{i}"], "max": r[f"hi{i}"], "mean": r[f"mean{i}"],
            "std": (r[f"std{i}"] if r[f"n{i}"] >= 2 else None)}
        for i, c in enumerate(cols)
    }


def minmax_column(c: str, s: dict) -> Column:
    """(x - min) / (max - min) to 6 places; 0.0 everywhere for a constant column; null if all missing."""
    x = nan_to_null(F.col(c).cast("double"))
    if s["n"] == 0:
        return F.lit(None).cast("double").alias(c)
    if s["max"] == s["min"]:
        return F.lit(0.0).alias(c)
    return (round_half_even((x - F.lit(s["min"])) / F.lit(s["max"] - s["min"]), 6) + F.lit(0.0)).alias(c)


def standard_column(c: str, s: dict) -> Column:
    """(x - mean) / sample std to 6 places; 0.0 everywhere if constant; null below two values."""
    x = nan_to_null(F.col(c).cast("double"))
    if s["n"] < 2:
        return F.lit(None).cast("double").alias(c)
    if s["max"] == s["min"]:
        return F.lit(0.0).alias(c)
    return (round_half_even((x - F.lit(s["mean"])) / F.lit(s["std"]), 6) + F.lit(0.0)).alias(c)


def scale(df: DataFrame, cols: list[str], method: str = "minmax", stats: dict | None = None) -> DataFrame:
    """Min-max or standard scaling of ``cols`` in one projection; other columns pass through."""
    if method not in ("minmax", "standard"):
        raise ValueError(f"unknown scaling method {method!r}; use 'minmax' or 'standard'")
    stats = stats if stats is not None else scale_statistics(df, cols)
    make = minmax_column if method == "minmax" else standard_column
    return df.select(*[make(f.name, stats[f.name]) if f.name in cols else F.col(f.name) for f in df.schema.fields])
