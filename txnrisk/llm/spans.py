"""Spans of pattern matches as columns, in Spark's own functions.

A span is a struct of ``start`` and ``end`` (characters from 0, end exclusive)
and ``match``. Patterns that can begin anywhere in a run of characters start
with ``run_start``, so that a long run without a match is read once instead of
once per character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,match:string>>"


def run_start(characters: str) -> str:
    """Match only where a run of ``characters`` begins or the last match ended."""
    return rf"(?:(?<![{characters}])|\G)"


def matches(text: Column, pattern: str, hint: Column) -> Column:
    """Leftmost non-overlapping matches; texts for which ``hint`` is false have none."""
    return F.when(hint, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def located(text: Column, pattern: str, found: Column) -> Column:
    """The spans of ``found``, which are the pattern's matches in ``text``.

    Splitting at the pattern gives the pieces between matches, whose lengths
    tell where each match starts.
    """
    between = F.split(text, pattern, -1)
    steps = F.transform(found, lambda m, k: F.struct(F.length(F.get(between, k)).alias("skip"),
                                                     m.alias("match")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["skip"]
        end = start + F.length(step["match"])
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(
            start.alias("start"), end.alias("end"), step["match"].alias("match"))).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, nothing, add, lambda done: done["spans"])
                  ).otherwise(F.array().cast(SPANS))


def written(kinds: dict[str, Column]) -> Column:
    """All spans as sortable structs of start, kind's place, end and kind."""
    return F.concat(*(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"))) for number, (kind, spans) in enumerate(kinds.items())))


def joined(spans: Column) -> Column:
    """Spans in the given order as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")
