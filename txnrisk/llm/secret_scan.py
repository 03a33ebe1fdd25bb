"""Secrets in texts: strict patterns plus character models of random strings.

Strict patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Secrets of other forms are told from ordinary words and
identifiers by two Markov models over pairs of characters: one of random
strings, trained on what the strict patterns found, and one of ordinary tokens.
A token whose likelihood ratio clearly favours the first is added.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.spans import located, matches, run_start
from txnrisk.plans.staging import stage

KINDS = ["assign", "access", "hex"]
TOKEN = "A-Za-z0-9+/_=-"
VALUE = r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
PATTERNS = {
    "assign": r"(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]"
              r"|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])" + VALUE,
    "access": r"AKIA[A-Z0-9]++",
    "hex": run_start("0-9a-f") + r"[0-9a-f]{24,}+",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
MIN_TOKEN = 16
CANDIDATE = run_start(TOKEN) + rf"[{TOKEN}]{{{MIN_TOKEN},}}+"
SAMPLE_TEXTS = 20_000
SMOOTHING = 0.5
SYMBOLS = 66
MIN_RATIO_PER_CHAR = 1.0


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Find secrets in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row with ``doc_id``, a list of spans for each of
    ``assign``, ``access`` and ``hex``, and ``random`` for tokens of at least 16
    characters that the character models take for random and that overlap no
    other span. Positions count characters from 0; a null text has no spans.

    The models are trained on about 20,000 random texts at most, in which the
    strict patterns label the secrets and all other tokens are ordinary.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    ratios = train(texts)
    found = texts.select(
        "*", *(matches(F.col("text"), PATTERNS[k], _hint(k)).alias(f"{k}_matches") for k in KINDS),
        F.filter(matches(F.col("text"), CANDIDATE, F.lit(True)),
                 lambda m: _ratio(m, ratios) > MIN_RATIO_PER_CHAR).alias("tokens"))
    spans = found.select(
        "doc_id", *(F.filter(located(F.col("text"), PATTERNS[k], F.col(f"{k}_matches")),
                             lambda s: F.length(_secret(k, s["match"])) >= LEAST[k]).alias(k)
                    for k in KINDS),
        F.when(F.size("tokens") > 0, F.filter(
            located(F.col("text"), CANDIDATE, matches(F.col("text"), CANDIDATE, F.lit(True))),
            lambda s: F.array_contains("tokens", s["match"]))).alias("random"))
    strict = F.concat(*KINDS)
    free = F.filter("random", lambda c: ~F.exists(
        strict, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    spans = stage(spark, spans, "secret_scan", "spans")
    return spans.select("doc_id", *KINDS, F.coalesce(free, F.array()).alias("random"))


def _hint(kind: str) -> Column:
    """A cheap test that texts with a match pass."""
    if kind == "access":
        return F.contains("text", F.lit("AKIA"))
    if kind == "assign":
        return F.contains("text", F.lit("=")) | F.contains("text", F.lit(":"))
    return F.col("text").rlike("[0-9a-f]{24}")


def _secret(kind: str, match: Column) -> Column:
    """The secret within a strict match."""
    return F.regexp_extract(match, VALUE + "$", 1) if kind == "assign" else match


def _pairs(token: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1),
                       lambda k: F.substring(token, k, F.lit(2)))


def train(texts: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict[str, float]:
    """The log-likelihood ratio of random strings to ordinary tokens for each
    pair of characters; pairs never seen are missing.

    The result has one entry per pair over 66 characters at most.
    """
    share = min(1.0, sample_texts / max(texts.count(), 1))
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000
    sample = texts.where(drawn)
    secret = F.concat(*(F.filter(F.transform(matches(F.col("text"), PATTERNS[k], _hint(k)),
                                             lambda m: _secret(k, m)),
                                 lambda m: F.length(m) >= LEAST[k]) for k in KINDS))
    tokens = matches(F.col("text"), run_start(TOKEN) + rf"[{TOKEN}]{{4,}}+", F.lit(True))
    labelled = (sample.select(secret.alias("secrets"), tokens.alias("tokens"))
                .select("secrets", F.explode("tokens").alias("token"))
                .select("token", F.exists("secrets", lambda s: F.contains("token", s)).alias("random")))
    counts = (labelled.groupBy("token", "random").count()
              .select("random", "count", F.explode(_pairs(F.col("token"))).alias("pair"))
              .groupBy("random", "pair").agg(F.sum("count").alias("n")).collect())
    models = []
    for random in (True, False):
        own = {r.pair: r.n for r in counts if r.random == random}
        after: dict[str, float] = {}
        for pair, n in own.items():
            after[pair[0]] = after.get(pair[0], 0) + n
        models.append(lambda pair, own=own, after=after: math.log(
            (own.get(pair, 0) + SMOOTHING) / (after.get(pair[0], 0) + SMOOTHING * SYMBOLS)))
    return {pair: models[0](pair) - models[1](pair) for pair in sorted({r.pair for r in counts})}


def _ratio(token: Column, ratios: dict[str, float]) -> Column:
    """The mean log-likelihood ratio per pair; pairs never seen do not count."""
    if not ratios:
        return F.lit(0.0)
    table = F.map_from_arrays(F.array(*map(F.lit, ratios)), F.array(*map(F.lit, ratios.values())))
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total
                       + F.coalesce(table[pair], F.lit(0.0))) / (F.length(token) - 1)
