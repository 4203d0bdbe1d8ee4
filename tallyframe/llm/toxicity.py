"""Toxicity scores of texts, learned by weak supervision.

Many weak voters look at a text: word beginnings that are far more frequent in
texts marked toxic (the lexicon) and a few writing patterns. A generative
label model estimates, without trusting any single voter, how often each of
them votes on toxic and on clean texts and how strongly voters repeat each
other, and turns the votes into a probability. A linear classifier is then
trained on these probabilities and scores every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyframe.llm.text_arrays import NOT_LETTER, byte_runs, short_batches, word_hashes
from tallyframe.session import cut_lineage

#: The lexicon holds whole words and their first 4, 5, 6 and 8 bytes.
BEGINNINGS = (4, 5, 6, 8)
#: Writing patterns that vote: "!!", "??", letters hidden by "*", and mostly capital letters.
N_PATTERNS = 4


@dataclass
class ToxicityModel:
    """Sorted hashes of the lexicon's word beginnings; weights of these, of the patterns, and the offset."""

    lexicon: np.ndarray
    weights: np.ndarray
    offset: float


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of booleans per text, a column for each writing pattern."""
    if not len(data):
        return np.zeros((len(offsets) - 1, N_PATTERNS), bool)
    after = np.append(data[1:], 0)
    upper = (data >= 65) & (data <= 90)
    letter = ~NOT_LETTER[data]
    return np.stack([
        _per_row((data == 33) & (after == 33), offsets) > 0,
        _per_row((data == 63) & (after == 63), offsets) > 0,
        _per_row(letter & (after == 42), offsets) > 0,
        _per_row(upper, offsets) * 2 > np.maximum(_per_row(letter, offsets), 8),
    ], axis=1)


def _row_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = word_hashes(data, offsets, NOT_LETTER, BEGINNINGS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return np.tile(rows, len(BEGINNINGS) + 1), hashes.ravel()


def _votes(column: pa.Array, lexicon: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of rows, row of each vote, voter of each vote); patterns follow the lexicon."""
    marked = np.zeros(1 << 16, bool)
    marked[(lexicon >> np.uint64(48)).astype(np.int64)] = True
    for row, data, offsets in byte_runs(column):
        rows, hashes = _row_features(data, offsets)
        near = marked[(hashes >> np.uint64(48)).astype(np.int64)]
        rows, hashes = rows[near], hashes[near]
        voter = np.searchsorted(lexicon, hashes)
        hit = voter < len(lexicon)
        hit[hit] = lexicon[voter[hit]] == hashes[hit]
        width = len(lexicon) + N_PATTERNS
        pairs = np.unique(rows[hit] * width + voter[hit])
        at, pattern = np.nonzero(_patterns(data, offsets))
        pairs = np.concatenate([pairs, at * width + len(lexicon) + pattern])
        yield row, len(offsets) - 1, pairs // width, pairs % width


def learn_lexicon(marked: DataFrame) -> np.ndarray:
    """The word beginnings whose presence tells texts marked toxic from clean ones.

    ``marked`` has text and toxic (0 or 1). A beginning enters if its
    likelihood-ratio statistic is beyond what the best of so many tried ones
    would reach by chance.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            toxic = np.array(batch.column("toxic").to_pylist(), np.int64)
            for row, data, offsets in byte_runs(batch.column("text")):
                rows, hashes = _row_features(data, offsets)
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])) if len(rows) else rows > 0
                rows, hashes = rows[new], hashes[new]
                if len(hashes):
                    found, start = np.unique(hashes, return_index=True)
                    both = np.diff(np.append(start, len(hashes)))
                    yield pa.RecordBatch.from_pydict(
                        {"h": found.view(np.int64), "n": both, "n_toxic": np.add.reduceat(toxic[row + rows], start)})

    total = marked.agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")).first()
    if not total.n_toxic or total.n_toxic == total.n:
        return np.zeros(0, np.uint64)
    counts = (marked.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(count, "h long, n long, n_toxic long")
              .groupBy("h").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("k")))
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / of)).otherwise(0.0)
    n, k, rate = F.col("n"), F.col("k"), total.n_toxic / total.n
    rest, rest_k = total.n - n, total.n_toxic - k
    statistic = 2 * (part(k, n * rate) + part(n - k, n * (1 - rate))
                     + part(rest_k, rest * rate) + part(rest - rest_k, rest * (1 - rate)))
    scored = cut_lineage(counts.where(k > n * rate).where(k >= 3).withColumn("statistic", statistic))
    tried = max(scored.count(), 100)
    rows = scored.where(F.col("statistic") > 2 * float(np.log(tried)) - 2).select("h").collect()
    return np.sort(np.array([r.h for r in rows], np.int64).view(np.uint64))


def _parts(votes: np.ndarray, rows: int = 2_000) -> Iterator[np.ndarray]:
    """The votes in double precision, some rows at a time, as a whole copy would need much memory."""
    return (votes[k: k + rows].astype(np.float64) for k in range(0, max(len(votes), 1), rows))


def _blocks(votes: np.ndarray, product: Callable[[np.ndarray, np.ndarray], np.ndarray], column: np.ndarray, rows: int = 2_000) -> np.ndarray:
    """Sum of ``product`` over parts of the votes and of a column that belongs to them."""
    return sum(product(v, column[k * rows: (k + 1) * rows]) for k, v in enumerate(_parts(votes, rows)))


def label_model(votes: np.ndarray, marks: np.ndarray, steps: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from a generative model of the votes.

    ``votes`` is a text by voter matrix of 0 and 1; ``marks`` holds the stored
    label of each text or -1, and counts as one more voter, of its own
    estimated accuracy. Expectation maximisation estimates how often each
    voter votes on toxic and on clean texts. A voter's say is divided by the
    sum of its correlations, within the classes, with all voters, so that ten
    voters that repeat each other weigh as one. A voter that does not vote
    abstains: its silence says nothing. The share of toxic texts is that of
    the stored labels.
    """
    known = marks >= 0
    chance = np.where(known, np.clip(marks, 0.02, 0.98), np.clip(votes.sum(axis=1) / 2, 0.02, 0.98))
    prior = np.clip(marks[known].mean() if known.any() else 0.05, 1e-4, 1 - 1e-4)
    together = sum(v.T @ v for v in _parts(votes))
    for _ in range(steps):
        clean = 1 - chance
        seen_toxic = _blocks(votes, lambda v, c: c @ v, chance)
        seen = np.stack([seen_toxic, np.diag(together) - seen_toxic])
        rates = (seen + 0.05) / (np.array([[chance.sum()], [clean.sum()]]) + 1)
        # Products of what the votes differ from the rates by, multiplied out so that no second matrix of votes is made.
        cross = seen.T @ rates
        overlap = np.array([[chance @ chance, chance @ clean], [chance @ clean, clean @ clean]])
        spread = together - cross - cross.T + rates.T @ overlap @ rates
        scale = np.sqrt(np.maximum(np.diag(spread), 0)) + 1e-9
        say = 1 / np.maximum(np.maximum(spread / np.outer(scale, scale), 0).sum(axis=1), 1)
        weights = say * np.log(rates[0] / rates[1])
        score = np.log(prior / (1 - prior)) + np.concatenate([v @ weights for v in _parts(votes)])
        if known.any():
            right = [np.clip((w[known] @ (marks[known] == c) + 1) / (w[known].sum() + 2), 0.001, 0.999)
                     for c, w in ((0, 1 - chance), (1, chance))]
            score[known] += np.where(marks[known] == 1, np.log(right[1] / (1 - right[0])), np.log((1 - right[1]) / right[0]))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, chance: np.ndarray, penalty: float = 0.05, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression of the probabilities ``chance`` on the votes, by Newton steps."""
    x = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    keep = np.diag(np.append(np.full(votes.shape[1], penalty), 1e-6))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.concatenate([v @ w for v in _parts(x)]), -30, 30)))
        curve = np.sqrt(p * (1 - p) + 1e-6).astype(np.float32)[:, None]
        bend = sum((v.T @ v).astype(np.float64) for v in (x[k: k + 2_000] * curve[k: k + 2_000] for k in range(0, len(x), 2_000)))
        step = np.linalg.solve(bend + keep, _blocks(x, lambda v, c: c @ v, p - chance) + keep @ w)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, marked_rows: int = 20_000, other_rows: int = 5_000) -> ToxicityModel:
    """Fit the scorer on at most ``marked_rows`` labelled and ``other_rows`` other texts, chosen by a hash of the id.

    ``docs`` has id and text, ``labels`` has id and toxic. Labels other than 0
    and 1 count as missing; several labels of one id count as toxic if one is.
    """
    marks = labels.where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
    by_hash = F.xxhash64(F.lit(7), "id")
    marked = docs.select("id").join(marks, "id").distinct().orderBy(by_hash, "id").limit(marked_rows)
    others = (docs.select("id").where("id is not null").join(marks, "id", "left_anti").distinct()
              .orderBy(by_hash, "id").limit(other_rows).withColumn("toxic", F.lit(-1)))
    sample = cut_lineage(docs.select("id", "text").join(cut_lineage(marked.union(others)), "id"))
    lexicon = learn_lexicon(sample.where("toxic >= 0"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            cast: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for row, _, at, voter in _votes(batch.column("text"), lexicon):
                for k, v in zip(at.tolist(), voter.tolist()):
                    cast[row + k].append(v)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "toxic": batch.column("toxic"),
                                              "voters": pa.array(cast, pa.list_(pa.int32()))})

    rows = sample.select("id", "toxic", "text").mapInArrow(vote, "id long, toxic int, voters array<int>").collect()
    rows.sort(key=lambda r: (r.id, r.toxic, r.voters))
    votes = np.zeros((len(rows), len(lexicon) + N_PATTERNS), np.uint8)  # a byte each; sums are made part by part
    for k, row in enumerate(rows):
        votes[k, row.voters] = 1
    marks_here = np.array([r.toxic for r in rows], np.float64)
    if not (marks_here == 1).any():
        return ToxicityModel(lexicon, np.zeros(votes.shape[1]), -5.0)
    weights, offset = fit_linear(votes, label_model(votes, marks_here))
    return ToxicityModel(lexicon, weights, offset)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, computed from ``text`` alone.

    Null text counts as empty; a column ``toxicity`` that is there is replaced.
    """
    docs = docs.drop("toxicity")
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            total = np.full(batch.num_rows, model.offset)
            for row, n, at, voter in _votes(batch.column("text"), model.lexicon):
                total[row: row + n] += np.bincount(at, model.weights[voter], n)
            chance = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, chance], names=schema.names)

    return docs.mapInArrow(score, schema)


def train_on_open_rows(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the scorer without the third of rows that is held out for testing (crc32 of the id modulo 3 is 1)."""
    return train(docs.select(F.col("doc_id").alias("id"), "text").where(~held_out("id")),
                 labels.select(F.col("doc_id").alias("id"), "toxic").where(~held_out("id")))


def held_out(column: str):
    """True for the third of ids whose labels serve for testing only."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from ``threshold`` on)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_on_open_rows(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (score_texts(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
                    F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted")))
