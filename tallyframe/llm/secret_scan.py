"""Secrets in texts: fixed patterns, and random-looking strings found by two character models.

Three patterns find assigned secrets, access keys and long hexadecimal
strings. Further strings are compared under two Markov models of characters,
one of random strings and one of ordinary identifiers; a string that is far
likelier under the first is reported too. The strings that the patterns find
are the labelled sample of the first model, all other words that of the
second.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage

#: An assignment to a name that tells of a secret; its second group is the value.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind and pattern, in the order in which spans that start together are listed.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}",
            "random": "[A-Za-z0-9+/_=-]{16,}"}
BASE = ("assign", "access", "hex")
#: Ordinary identifiers: letters and underscores, with a short number at the end at most.
ORDINARY = r"\b[A-Za-z_]{4,}[0-9]{0,4}\b"
#: Characters that the models tell apart; all others count as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: Matches are placed in runs of this many, so that the work stays near linear in their number.
RUN = 500


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern in order, as an array of (gap since the one before, match)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    return F.when(F.size(found) > 0, F.arrays_zip(F.transform(gaps, F.length).alias("gap"), found.alias("match"))) \
        .otherwise(F.array().cast("array<struct<gap:int,match:string>>")).cast("array<struct<gap:int,match:string>>")


def _placed(matches: Column, kind: str) -> Column:
    """Spans (start, order, kind, end, match) of the matches, in code points from the start of the text."""
    span = f"struct<start:int,rank:int,kind:string,stop:int,match:string>"
    state = f"struct<at:int,done:array<{span}>>"
    rank = list(PATTERNS).index(kind)

    def place(s: Column, m: Column) -> Column:
        start = s["at"] + m["gap"]
        stop = start + F.length(m["match"])
        return F.struct(stop.alias("at"), F.concat(s["done"], F.array(
            F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"),
                     m["match"].alias("match")))).alias("done")).cast(state)

    def run(s: Column, k: Column) -> Column:
        part = F.aggregate(F.slice(matches, k * RUN + 1, F.lit(RUN)),
                           F.struct(s["at"].alias("at"), F.array().cast(f"array<{span}>").alias("done")), place)
        return F.struct(part["at"].alias("at"), F.concat(s["done"], F.array(part["done"])).alias("done"))

    matches = F.filter(matches, lambda m: m["match"].isNotNull())
    return F.flatten(F.aggregate(
        F.sequence(F.lit(0), F.floor(F.size(matches) / RUN).cast("int")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("done")), run)["done"])


def _codes(word: Column) -> Column:
    """Place in the alphabet, from 1, of every character of a word; 0 for characters outside it."""
    return F.transform(F.filter(F.split(word, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _transitions(words: DataFrame) -> dict[tuple[int, int], int]:
    """How often each character of the alphabet follows each other one in the column ``word``."""
    codes = words.select(_codes(F.col("word")).alias("c"))
    pairs = codes.select(F.explode(F.arrays_zip(F.col("c").alias("a"), F.expr("slice(c, 2, size(c))").alias("b"))).alias("p"))
    rows = pairs.where("p.b is not null").groupBy("p.a", "p.b").count().collect()
    return {(r["a"], r["b"]): r["count"] for r in rows}


def likelihood_ratios(random_words: DataFrame, ordinary_words: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every character following every other one.

    Both frames have a column ``word``. Under the random model, pairs never
    seen are all equally likely, so random strings of other alphabets than the
    sample's are found too. Under the ordinary model they are as likely as
    their second character is among ordinary words.
    """
    n = len(ALPHABET) + 1
    random_counts, ordinary_counts = _transitions(random_words), _transitions(ordinary_words)

    def chances(counts: dict[tuple[int, int], int], a: int, alone: list[float], weight: float) -> list[float]:
        row = [counts.get((a, b), 0) for b in range(n)]
        return [(x + weight * p) / (sum(row) + weight) for x, p in zip(row, alone)]

    ends = [0.5 + sum(ordinary_counts.get((a, b), 0) for a in range(n)) for b in range(n)]
    alone, even = [x / sum(ends) for x in ends], [1 / n] * n
    return [math.log(x / y) for a in range(n)
            for x, y in zip(chances(random_counts, a, even, 1000.0), chances(ordinary_counts, a, alone, 20.0))]


def scan_secrets(docs: DataFrame, sample_docs: int = 2000, least_ratio: float = 0.7) -> DataFrame:
    """Secrets in every text.

    ``docs`` has ``id`` and ``text``; further columns are ignored and null text
    counts as empty. Ordinary words come from ``sample_docs`` texts, chosen by a
    hash of the id; the labelled secrets come from all texts. A string of 16 or
    more characters that touches no pattern's match is reported as ``random``
    if its mean log-likelihood ratio is at least ``least_ratio``.

    Returns one row per input row: id and spans, an array of (start, rank,
    kind, stop, match) sorted by start and kind.
    """
    text = F.coalesce("text", F.lit(""))
    found = cut_lineage(docs.select("id", *(_matches(text, p).alias(k) for k, p in PATTERNS.items())))
    spans = found.select("id", *(_placed(F.col(k), k).alias(k) for k in PATTERNS)).withColumn(
        "assign", F.filter("assign", lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 8))
    spans = spans.select("id", F.concat(*BASE).alias("base"), "random").withColumn(
        "random", F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"]))))
    spans = cut_lineage(spans)

    value = lambda s: F.when(s["kind"] == "assign", F.regexp_extract(s["match"], ASSIGN, 2)).otherwise(s["match"])
    secrets = spans.select(F.explode(F.transform("base", value)).alias("word"))
    chosen = docs.select("id").where("id is not null").orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    plain = F.regexp_replace(F.regexp_replace(text, ASSIGN, " "), "AKIA[A-Z0-9]{12,}|[0-9a-f]{32,}", " ")
    words = (docs.select("id", "text").join(cut_lineage(chosen), "id", "left_semi")
             .select(F.explode(F.regexp_extract_all(plain, F.lit(ORDINARY), F.lit(0))).alias("word")))
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in likelihood_ratios(secrets, words))), ",").cast("array<double>")

    def looks_random(span: Column) -> Column:
        total = F.aggregate(_codes(span["match"]), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), lambda s, c: F.struct(
            c.alias("last"), (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(
                F.get(table, s["last"] * (len(ALPHABET) + 1) + c))).alias("sum")))["sum"]
        return total / (F.length(span["match"]) - 1) >= least_ratio

    return spans.select("id", F.array_sort(F.concat("base", F.filter("random", looks_random))).alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts for each pattern, a digest of the patterns' spans and a list of all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = scan_secrets(docs.select(F.col("doc_id").alias("id"), "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    number_of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return rows.select(
        F.col("id").alias("doc_id"),
        *(number_of(k).alias(f"n_{k}") for k in BASE),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
