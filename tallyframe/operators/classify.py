"""Category from description: a multinomial naive Bayes model trained and applied with Spark joins.

Descriptions are lower-cased and split into word tokens. Training counts
(category, token) pairs in one partial aggregation; the model is one row
per (token, category) seen. Scoring explodes a row's tokens, joins them to
the model and sums log-probability gains per row, so neither training nor
scoring brings rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.tables import CATEGORIES


_WORD_BREAK = r"[^\p{L}\p{N}]+"


def token_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word token of ``description`` (lower-cased letters and digits), with ``keep`` columns.

    A row whose description has no token keeps one row with a null token.
    """
    return df.select(*keep, F.explode_outer(word_tokens(F.col("description"))).alias("token"))


def word_tokens(c):
    """Lower-cased word tokens (runs of letters and digits) of a text column, empty for null."""
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), _WORD_BREAK)
    return F.array_remove(parts, "")


def labelled_rows(expenses: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Rows with a listed category and a description that is not blank or N/A."""
    d = F.trim(F.col("description"))
    return expenses.where(F.col("category").isin(*categories) & F.col("description").isNotNull()
                          & (d != "") & (d != "N/A"))


def train(labelled: DataFrame, alpha: float = 1.0):
    """Fit the model: (log priors, token gains table, per-category default log-probability).

    One aggregation pass: every document contributes its tokens and one
    null token, so counts per (token, category) and documents per category
    come out of the same grouped count. That small table is written once;
    priors, vocabulary and gains are derived from it.
    """
    import math

    from tallyframe.session import cut_lineage

    docs = labelled.select("category", F.monotonically_increasing_id().alias("_doc"), "description")
    per_token = token_rows(docs, ["category", "_doc"]).where(F.col("token").isNotNull()).select("category", "token")
    per_doc = docs.select("category", F.lit(None).cast("string").alias("token"))
    counts = cut_lineage(per_token.unionByName(per_doc).groupBy("token", "category").agg(
        F.count(F.lit(1)).alias("n")))
    summary = counts.groupBy("category").agg(
        F.sum(F.when(F.col("token").isNull(), F.col("n"))).alias("n_docs"),
        F.sum(F.when(F.col("token").isNotNull(), F.col("n"))).alias("n_tokens"),
    ).collect()
    vocab = counts.where(F.col("token").isNotNull()).select("token").distinct().count()
    total_docs = sum(r["n_docs"] or 0 for r in summary)
    prior = {r["category"]: math.log(r["n_docs"] / total_docs) for r in summary if r["n_docs"]}
    default = {r["category"]: math.log(alpha / ((r["n_tokens"] or 0) + alpha * vocab)) for r in summary}
    denom = F.create_map(*[x for r in summary
                           for x in (F.lit(r["category"]), F.lit(float((r["n_tokens"] or 0) + alpha * vocab)))])
    dflt = F.create_map(*[x for c, v in default.items() for x in (F.lit(c), F.lit(v))])
    gains = counts.where(F.col("token").isNotNull()).select(
        "token",
        "category",
        (F.log((F.col("n") + F.lit(alpha)) / F.element_at(denom, F.col("category")))
         - F.element_at(dflt, F.col("category"))).alias("gain"),
    )
    return prior, gains, default


def predict(rows: DataFrame, prior: dict, gains: DataFrame, default: dict, categories=CATEGORIES) -> DataFrame:
    """``rows`` with a ``predicted`` column, always one of ``categories``.

    One pass: each row's tokens are exploded, joined to the model and summed
    per row and category, with the row's own columns carried in the
    grouping, so nothing is joined back.
    """
    keyed = rows.select(*rows.columns, F.monotonically_increasing_id().alias("_rk"),
                        F.size(word_tokens(F.col("description"))).alias("_nt"))
    toks = token_rows(keyed, ["_rk", "_nt", *rows.columns])
    model = gains.select("token", F.col("category").alias("_model_category"), "gain")
    scored = (
        toks.join(model, on="token", how="left")
        .groupBy("_rk", "_nt", *rows.columns)
        .pivot("_model_category", list(categories))
        .agg(F.sum("gain"))
    )
    options = []
    for i, c in enumerate(categories):
        base = prior.get(c, -1e9) + default.get(c, -1e9) * F.col("_nt")
        score = base + F.coalesce(F.col(f"`{c}`"), F.lit(0.0))
        options.append(F.struct(score.alias("s"), F.lit(-i).alias("o"), F.lit(c).alias("c")))
    return scored.select(*rows.columns, F.greatest(*options)["c"].alias("predicted"))


def category_from_description(expenses: DataFrame, categories=CATEGORIES, held_out_every: int = 10) -> DataFrame:
    """Predicted category for rows whose category is missing or not listed, repeats kept.

    The model learns from labelled rows except those whose id is a multiple
    of ``held_out_every``, which are kept aside to measure accuracy.
    """
    labelled = labelled_rows(expenses, categories)
    training = labelled.where(F.pmod(F.col("id"), F.lit(held_out_every)) != 0)
    prior, gains, default = train(training)
    targets = expenses.where(F.col("category").isNull() | ~F.col("category").isin(*categories)).select(
        "id", "description"
    )
    return predict(targets, prior, gains, default, categories)


def held_out_accuracy(expenses: DataFrame, categories=CATEGORIES, held_out_every: int = 10) -> DataFrame:
    """Accuracy on held-out labelled rows, and that of always answering the commonest category."""
    labelled = labelled_rows(expenses, categories)
    training = labelled.where(F.pmod(F.col("id"), F.lit(held_out_every)) != 0)
    held = labelled.where(F.pmod(F.col("id"), F.lit(held_out_every)) == 0).select("id", "description", "category")
    prior, gains, default = train(training)
    top = max(prior, key=prior.get)
    scored = predict(held, prior, gains, default, categories)
    return scored.agg(
        F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"),
        F.avg((F.col("category") == F.lit(top)).cast("double")).alias("baseline"),
    )
