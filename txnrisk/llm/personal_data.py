"""Personal data in texts: strict patterns plus weakly supervised candidates.

Strict patterns find mail addresses, IP addresses, payment cards and phone
numbers. Looser patterns propose further candidates, on which three labelers
vote: a regular expression on the candidate's form, a gazetteer of known
beginnings and endings, and the words before it. Expectation-maximisation
estimates from the votes alone how reliable each labeler is. The resulting
probabilities train a classifier on features of the span, and spans that it is
sure of are added.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.spans import located, matches, run_start
from txnrisk.plans.staging import stage

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": run_start(LOCAL) + rf"[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": run_start("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Addresses with a spelled or missing domain, and numbers in groups.
LOOSE = {
    "email": r"(?<![^\s])[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]+"
             r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]+)*+",
    "phone": r"(?<![0-9A-Za-z.+])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){2,5}+(?![0-9A-Za-z])",
}
FORMS = {"email": r"(@|at[\])]).*(\.|dot[\])]\x20?)[A-Za-z]{2,}$",
         "phone": r"^(\(?0|\([0-9]{3}\)|[0-9]{3}[\x20./-][0-9]{3}[\x20./-][0-9]{4}$)"}
# Common mail hosts, and the trunk and freephone prefixes that numbers begin with.
GAZETTEER = {"email": r"(?i)(gmail|yahoo|outlook|hotmail|icloud|proton|mail|example)",
             "phone": r"^\(?(0|1[\x20./-]|800|888|877|866)"}
CONTEXT = {"email": r"(?i)(e-?mail|contact|write|kontakt|courriel|correo)\W*$",
           "phone": r"(?i)(phone|call|tel|fax|mobile|telefon|t[ée]l[ée]phone|tel[ée]fono|m[óo]vil)\W*$"}
CONTEXT_CHARS = 24
SURE = 0.95
ROUNDS = 50


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row with ``doc_id``, one list of strict spans for each of
    ``email``, ``ip``, ``card`` and ``phone``, and ``added``, the further spans
    with their kind. Positions count characters from 0. A null text has no
    spans. An added span overlaps no strict one.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    digits = F.col("text").rlike("[0-9][\\x20.-]?[0-9]")
    hints = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")),
             "ip": digits, "card": digits}
    loose_hints = {"email": hints["email"] | F.col("text").rlike(r"[\[(]at[\])]"), "phone": digits}
    # Matches first and positions second, so that texts without matches are not split.
    found = texts.select(
        "*", *(matches(F.col("text"), PATTERNS[k], hints[k]).alias(f"{k}_matches") for k in KINDS),
        *(matches(F.col("text"), LOOSE[k], loose_hints[k]).alias(f"{k}_loose") for k in LOOSE))
    spans = found.select(
        "doc_id",
        *(F.filter(located(F.col("text"), PATTERNS[k], F.col(f"{k}_matches")),
                   lambda s: _valid(k, s["match"])).alias(k) for k in KINDS),
        *(F.transform(located(F.col("text"), LOOSE[k], F.col(f"{k}_loose")),
                      lambda s: _features(F.col("text"), s, k)).alias(f"{k}_loose")
          for k in LOOSE))
    spans = stage(spark, spans, "personal_data", "spans")
    strict = F.concat(*KINDS)
    free = F.filter(F.concat(*(f"{k}_loose" for k in LOOSE)), lambda c: ~F.exists(
        strict, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    spans = spans.withColumn("candidates", free)
    weights = train(spans.select(F.explode("candidates").alias("span")).select("span.*"))
    added = F.filter("candidates", lambda c: _log_odds(c, weights) > math.log(SURE / (1 - SURE)))
    return spans.select("doc_id", *KINDS, added.alias("added"))


def _valid(kind: str, match: Column) -> Column:
    """The checks that a strict match must pass besides its pattern."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    number = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.length(number).between(13, 19) & _luhn(number)
    return F.length(number).between(9, 15) if kind == "phone" else F.lit(True)


def _luhn(number: Column) -> Column:
    """Every second digit from the right counts double, less 9 from ten on; the
    sum must end in 0."""
    def value(k: Column) -> Column:
        digit = F.substring(number, -k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1)))
    return F.aggregate(places, F.lit(0), lambda total, k: total + value(k)) % 10 == 0


def _features(text: Column, span: Column, kind: str) -> Column:
    """A candidate with its votes and the features that the classifier sees."""
    begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, begin + 1, span["start"] - begin)
    match = span["match"]
    number = F.length(F.regexp_replace(match, "[^0-9]", ""))
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind"),
        match.rlike(FORMS[kind]).cast("int").alias("form"),
        match.rlike(GAZETTEER[kind]).cast("int").alias("known"),
        before.rlike(CONTEXT[kind]).cast("int").alias("context"),
        F.concat(F.lit("digits "), F.least(number, F.lit(20)).cast("string")).alias("digits"),
        F.concat(F.lit("first "), F.regexp_replace(F.regexp_replace(
            F.substring(match, 1, 1), "[0-9]", "9"), "[A-Za-z]", "a")).alias("first"),
        F.concat(F.lit("marks "), F.least(F.length(F.regexp_replace(match, "[A-Za-z0-9]", "")),
                                          F.lit(9)).cast("string")).alias("marks"))


VOTES = ["form", "known", "context"]
FEATURES = ["digits", "first", "marks"]


def reliabilities(counts: dict[tuple[int, ...], int]) -> tuple[float, list[list[float]]]:
    """Estimate labelers from how often each combination of votes occurs.

    Returns the share of true candidates, and for false and true candidates the
    probability that each labeler votes for them.
    """
    share, says = 0.3, [[0.1] * len(VOTES), [0.7] * len(VOTES)]
    total = sum(counts.values())
    for _ in range(ROUNDS):
        sure = {votes: probability(votes, share, says) for votes in counts}
        weight = sum(n * sure[v] for v, n in counts.items())
        share = (weight + 1) / (total + 2)
        for truth, mass in ((0, total - weight), (1, weight)):
            says[truth] = [(1 - truth * 0.4 - 0.5 + sum(
                n * (sure[v] if truth else 1 - sure[v]) * v[k] for v, n in counts.items()))
                / (mass + 1) for k in range(len(VOTES))]
    return share, says


def probability(votes: tuple[int, ...], share: float, says: list[list[float]]) -> float:
    """The probability that a candidate with these votes is true."""
    true, false = share, 1 - share
    for vote, p, q in zip(votes, says[1], says[0]):
        true, false = true * (p if vote else 1 - p), false * (q if vote else 1 - q)
    return true / (true + false) if true + false else share


def train(candidates: DataFrame) -> dict[str, dict[str, float]]:
    """Log-odds of each feature value per kind, from all candidates.

    The driver sees only counts per combination of votes and feature values,
    of which there are at most a few thousand whatever the number of texts.
    """
    rows = candidates.groupBy("kind", *VOTES, *FEATURES).count().collect()
    weights: dict[str, dict[str, float]] = {}
    for kind in LOOSE:
        own = [r for r in rows if r.kind == kind]
        counts: dict[tuple[int, ...], int] = {}
        for r in own:
            votes = tuple(r[v] for v in VOTES)
            counts[votes] = counts.get(votes, 0) + r["count"]
        share, says = reliabilities(counts)
        held: dict[str, list[float]] = {}
        for r in own:
            p = probability(tuple(r[v] for v in VOTES), share, says)
            for name in ["", *(r[f] for f in FEATURES), *(f"{v} {r[v]}" for v in VOTES)]:
                mass = held.setdefault(name, [0.5, 0.5])
                mass[0] += (1 - p) * r["count"]
                mass[1] += p * r["count"]
        false, true = held.get("", [1.0, 1.0])
        weights[kind] = {name: math.log(b / a) - (math.log(true / false) if name else 0)
                         for name, (a, b) in held.items()}
    return weights


def _log_odds(span: Column, weights: dict[str, dict[str, float]]) -> Column:
    """The classifier's log-odds that a candidate is personal data."""
    total = F.lit(-100.0)
    for kind, own in weights.items():
        names = [span[f] for f in FEATURES] + [F.concat(F.lit(f"{v} "), span[v].cast("string"))
                                               for v in VOTES]
        table = F.create_map(*(F.lit(x) for pair in own.items() for x in pair)) if own else None
        if table is not None:
            score = F.lit(own[""])
            for name in names:
                score = score + F.coalesce(table[name], F.lit(0.0))
            total = F.when(span["kind"] == kind, score).otherwise(total)
    return total
