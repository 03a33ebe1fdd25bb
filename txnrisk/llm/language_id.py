"""Language identification by character models with Kneser-Ney smoothing.

One trigram model per language gives the probability of each character after
the two before it, interpolated with shorter contexts. All models share sorted
arrays of n-gram hashes with one column per language, so a text is scored for
all languages at once. The language with the lowest cross-entropy per character
wins; a text whose cross-entropy is unusually high for its language is marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.word_arrays import mix

TEXTS_PER_LANGUAGE = 2000
DISCOUNT = 0.75
ACCEPTED_SHARE = 0.995
RUN_CHARS = 1 << 20
UNKNOWN = "und"
_SPACE = 32


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict:
    """Fit models on ``text`` and ``lang`` of labelled rows.

    About ``texts_per_language`` random texts of every language are used, four
    fifths for the models and the rest for the limits of rejection. Rows with a
    null text or language are ignored.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = F.broadcast(labelled.groupBy("lang").count())  # one row per language
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    sample = (labelled.join(sizes, "lang")
              .where(draw < F.lit(texts_per_language) / F.col("count"))
              .withColumn("part", F.pmod(F.xxhash64("text", F.lit("part")), F.lit(5))))
    counts = (sample.where("part > 0").select("text", "lang")
              .mapInArrow(_count, "lang string, a int, b int, c int, n long")
              .groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n")).toPandas())
    if not len(counts):
        return {"langs": []}
    model = build(counts)
    model["limits"] = np.full(len(model["langs"]), np.inf)
    checked = (sample.where("part = 0").select(F.lit(0).cast("long").alias("doc_id"), "text", "lang")
               .mapInArrow(_scorer(model, ["lang"]), "doc_id long, lang string, lang_pred string,"
                                                     " score double, entropy double, rejected boolean")
               .where("lang = lang_pred").groupBy("lang")
               .agg(F.percentile_approx("entropy", ACCEPTED_SHARE, 1000).alias("limit")).collect())
    for row in checked:
        model["limits"][model["langs"].index(row.lang)] = row.limit
    return model


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """Predict the language of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1, the winner's share of
    the likelihood per character), ``entropy`` (bits per character) and
    ``rejected`` (true when the text fits no learned language well). A null
    text and a text without a letter are ``und``, with score 0 and rejected; so
    is every text if nothing was learned. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scorer(model, []),
        "doc_id long, lang_pred string, score double, entropy double, rejected boolean")


@lru_cache(maxsize=None)
def _folded(char: int) -> int:
    """A letter in lower case; anything else is a space."""
    char = chr(char)
    return ord(char.lower()[0]) if char.isalpha() else _SPACE


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character triples of texts (three columns) and the text of each.

    Letters are folded to lower case, everything between them to one space, and
    every text starts and ends with a space.
    """
    joined = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"),
                           np.uint32)
    text_of = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    table = np.zeros(int(joined.max(initial=0)) + 1, np.uint32)
    used = np.flatnonzero(np.bincount(joined, minlength=1))
    table[used] = [_folded(c) for c in used.tolist()]
    chars = table[joined]
    blank = chars == _SPACE
    keep = np.ones(len(chars), bool)
    keep[1:] = ~(blank[1:] & blank[:-1] & (text_of[1:] == text_of[:-1]))
    chars, text_of = chars[keep], text_of[keep]
    whole = np.flatnonzero(text_of[2:] == text_of[:-2])
    return np.stack([chars[whole], chars[whole + 1], chars[whole + 2]], axis=1), text_of[whole]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in runs of bounded size, with each run's first row."""
    run, size, first = [], 0, 0
    for text in batch.column("text"):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield first, run
            first, run, size = first + len(run), [], 0
    if run:
        yield first, run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, texts in _runs(batch):
            grams, text_of = trigrams(texts)
            found = pd.DataFrame(grams.astype(np.int32), columns=["a", "b", "c"])
            found.insert(0, "lang", langs[first + text_of])
            counts = found.groupby(["lang", "a", "b", "c"]).size().rename("n").reset_index()
            yield pa.RecordBatch.from_pandas(counts.astype({"n": "int64"}), preserve_index=False)


def _key(*chars: np.ndarray) -> np.ndarray:
    total = np.full(len(chars[0]), len(chars), np.uint64)
    for char in chars:
        total = mix(total + char.astype(np.uint64))
    return total


class _Table:
    """Values of n-grams for every language, found by binary search of hashes."""

    def __init__(self, keys: np.ndarray, columns: int, missing: float):
        self.keys = np.unique(keys)
        self.values = np.full((len(self.keys) + 1, columns), missing)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key; the last row stands for unknown ones."""
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, place, len(self.keys))


def build(counts: pd.DataFrame) -> dict:
    """Turn trigram counts (lang, a, b, c, n) into probabilities.

    Shorter n-grams count the different characters seen before them, not their
    occurrences. Unknown characters share the discount of single characters.
    """
    langs = sorted(counts["lang"].unique())
    a, b, c = (counts[k].to_numpy() for k in "abc")
    alphabet = len(np.unique(c)) + 1
    one = _Table(_key(c), len(langs), 0.0)
    two, after_one = (_Table(k, len(langs), m) for k, m in ((_key(b, c), 0.0), (_key(b), 1.0)))
    three, after_two = (_Table(k, len(langs), m) for k, m in ((_key(a, b, c), 0.0), (_key(a, b), 1.0)))
    for number, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        pairs = own.groupby(["b", "c"]).size().rename("n").reset_index()
        singles = pairs.groupby("c").size().rename("n").reset_index()
        total = singles["n"].sum()
        one.values[:, number] = DISCOUNT * len(singles) / total / alphabet
        one.values[one.find(_key(singles["c"].to_numpy())), number] += (
            (singles["n"].to_numpy() - DISCOUNT) / total)
        _fill(two, after_one, pairs, ["b"], one, number)
        _fill(three, after_two, own, ["a", "b"], two, number)
    # An n-gram that a language lacks gets the share its context leaves to shorter ones.
    _fall_back(two, _key(b, c), after_one.find(_key(b)), after_one, one.find(_key(c)), one)
    _fall_back(three, _key(a, b, c), after_two.find(_key(a, b)), after_two, two.find(_key(b, c)), two)
    return {"langs": langs, "tables": (one, two, after_one, three, after_two),
            "bits": -np.log2(np.maximum(three.values, np.finfo(float).tiny))}


def _fill(table: _Table, after: _Table, own: pd.DataFrame, context: list[str], shorter: _Table,
          number: int) -> None:
    """Discounted shares of one language's n-grams, and what each context has left."""
    sums = own.groupby(context)["n"].agg(["sum", "size"]).reset_index()
    left = DISCOUNT * sums["size"].to_numpy() / sums["sum"].to_numpy()
    after.values[after.find(_key(*(sums[k].to_numpy() for k in context))), number] = left
    seen = own.groupby(context)["n"].transform("sum").to_numpy()
    table.values[table.find(_key(*(own[k].to_numpy() for k in [*context, "c"]))), number] = (
        (own["n"].to_numpy() - DISCOUNT) / seen)


def _fall_back(table: _Table, keys: np.ndarray, context: np.ndarray, after: _Table,
               tail: np.ndarray, shorter: _Table) -> None:
    rows, first = np.unique(table.find(keys), return_index=True)
    table.values[rows] += after.values[context[first]] * shorter.values[tail[first]]


def bits(model: dict, grams: np.ndarray) -> np.ndarray:
    """Minus the binary logarithm of each last character's probability, per language."""
    one, two, after_one, three, after_two = model["tables"]
    a, b, c = grams.T
    found = three.find(_key(a, b, c))
    out = model["bits"][found]
    new = np.flatnonzero(found == len(three.keys))
    if len(new):
        a, b, c = a[new], b[new], c[new]
        pair = two.find(_key(b, c))
        lower = two.values[pair]
        alone = pair == len(two.keys)
        lower[alone] = (after_one.values[after_one.find(_key(b[alone]))]
                        * one.values[one.find(_key(c[alone]))])
        out[new] = -np.log2(after_two.values[after_two.find(_key(a, b))] * lower)
    return out


def _scorer(model: dict, extra: list[str]):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _runs(batch):
                best, score, entropy, rejected = classify(model, texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(texts)) for c in ["doc_id", *extra]),
                     pa.array(best, pa.string()), pa.array(score), pa.array(entropy),
                     pa.array(rejected)],
                    names=["doc_id", *extra, "lang_pred", "score", "entropy", "rejected"])
    return scored


def classify(model: dict, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, cross-entropy and rejection of each text."""
    n, langs = len(texts), model["langs"]
    grams, text_of = trigrams(texts)
    chars = np.bincount(text_of, minlength=n)
    if not langs or not len(grams):
        return [UNKNOWN] * n, np.zeros(n), np.zeros(n), np.ones(n, bool)
    each = bits(model, grams)
    entropy = np.stack([np.bincount(text_of, each[:, k], minlength=n)
                        for k in range(len(langs))], axis=1) / np.maximum(chars, 1)[:, None]
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(n), best]
    score = 1 / np.exp2(lowest[:, None] - entropy).sum(axis=1)
    known = chars > 0
    rejected = ~known | (lowest > model["limits"][best])
    return ([langs[k] if ok else UNKNOWN for k, ok in zip(best, known)],
            np.where(known, score, 0.0), np.where(known, lowest, 0.0), rejected)
