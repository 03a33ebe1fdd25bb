"""Encoding of texts into the pieces of a SentencePiece vocabulary, and back.

A text is a lattice whose paths are its segmentations. A forward Viterbi pass
finds the best score up to each position; these scores are exact estimates for
an A* search that walks back from the end, which therefore yields the best
segmentations in order. No piece of the vocabulary has a space after another
character or holds a line feed, so a text's lattice falls apart at these places.
The forward pass over a part is done once and remembered. It also tells what the
part's second way loses, so only the few parts that decide a text's next best ways
are searched backward.
"""

from __future__ import annotations

import gc
import heapq
import math
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_BEST = 2
REMEMBERED_PARTS = 200_000
REMEMBERED_CHARS = 64
BYTE_PENALTY = 5.0
_PARTS = re.compile(r"\n| *[^ \n]+| +")

# Score and pieces of a part's best way, and what its second way loses. Pieces are
# kept as the bytes of 32-bit numbers, which are joined faster than lists.
Way = tuple[float, bytes, float]


def encode(docs: DataFrame, model: bytes, n_best: int = N_BEST, check: bool = False,
           keep: Sequence[str] = ()) -> DataFrame:
    """Encode the ``text`` of every row; ``model`` is the content of a model file.

    Returns ``doc_id``, ``n_pieces``, ``ids`` (the best segmentation), ``score``
    (its log-probability) and ``others`` (up to ``n_best - 1`` next best ones
    with their scores). With ``check``, ``restored`` says whether the pieces
    decode to the text again. The columns named in ``keep`` follow as they are;
    others are ignored. A null text counts as empty; both have the pieces of a
    single space, which the vocabulary puts before every text. Characters without
    a piece are spelled in bytes.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, n_best)
        for batch in batches:
            ids = batch.column("doc_id")
            for first in range(0, len(ids), 256):
                part = batch.slice(first, 256)
                texts = [t.as_py() or "" for t in part.column("text")]
                found = lattice.best_of_all(texts)
                others = [ways[1:] for ways in found]
                columns = [
                    part.column("doc_id"), pa.array([len(w[0][1]) for w in found], pa.int64()),
                    _id_lists([w[0][1] for w in found]), pa.array([w[0][0] for w in found]),
                    pa.ListArray.from_arrays(
                        _offsets(others), pa.StructArray.from_arrays(
                            [pa.array([s for w in others for s, _ in w], pa.float64()),
                             _id_lists([i for w in others for _, i in w])], ["score", "ids"])),
                ]
                if check:
                    columns.append(pa.array([lattice.text(w[0][1]) == t
                                             for w, t in zip(found, texts)]))
                columns += [part.column(name) for name in keep]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = ("doc_id long, n_pieces long, ids array<int>, score double,"
              " others array<struct<score: double, ids: array<int>>>")
    names = ["doc_id", "n_pieces", "ids", "score", "others"] + ["restored"] * check + [*keep]
    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep).mapInArrow(
        encoded, schema + ", restored boolean" * check + kept)


def decode(pieces: DataFrame, model: bytes) -> DataFrame:
    """Turn the ``ids`` of every row back into its ``text``; returns ``doc_id``
    and ``text``. A null list gives an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, 1)
        for batch in batches:
            texts = [lattice.text(x.values.to_numpy() if x.is_valid else np.empty(0, int))
                     for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return pieces.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _offsets(lists: list) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum([len(x) for x in lists])]), pa.int32())


def _id_lists(lists: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.empty(0, np.int32), *lists])
    return pa.ListArray.from_arrays(_offsets(lists), pa.array(flat))


@lru_cache(maxsize=4)
def _lattice(model: bytes, n_best: int) -> Lattice:
    """One lattice per worker process, so that parts are remembered between tasks."""
    return Lattice(model, n_best)


class Lattice:
    """Best segmentations of texts over the pieces of one vocabulary."""

    def __init__(self, model: bytes, n_best: int):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.vocab_size()
        names = [pieces.id_to_piece(i).replace("▁", " ") for i in range(size)]
        bytes_of = {i: int(names[i][3:5], 16) for i in range(size) if pieces.is_byte(i)}
        plain = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i)
                                                or pieces.is_unknown(i) or pieces.is_unused(i))]
        if any(re.search(r"[^ ] |\n", names[i]) for i in plain):
            raise ValueError("the vocabulary has pieces with inner spaces or line feeds")
        if len(bytes_of) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        scores = {i: pieces.get_score(i) for i in plain}
        if all(s == round(s) for s in scores.values()):
            # Merge ranks, not log-probabilities: take the frequency that Zipf's law gives a rank.
            scores = {i: -math.log((rank + 1) * math.log(size)) for rank, i in enumerate(plain)}
        self.pieces = ahocorasick.Automaton()
        for i in plain:
            self.pieces.add_word(names[i], (len(names[i]), scores[i], (i,)))
        self.pieces.make_automaton()
        self.single = {names[i] for i in plain if len(names[i]) == 1}
        self.byte_ids = {b: i for i, b in bytes_of.items()}
        self.byte_score = min(scores.values()) - BYTE_PENALTY
        self.spelled = {i: names[i].encode() for i in plain}
        self.spelled.update({i: bytes([b]) for i, b in bytes_of.items()})
        self.n_best = n_best
        # Parts met lately, and those met before them; the latter go when the former are many.
        self.known: dict[str, Way] = {}
        self.older: dict[str, Way] = {}

    def best_of_all(self, texts: list[str]) -> list[list[tuple[float, np.ndarray]]]:
        """The best segmentations of several texts. Searches leave no reference
        cycles, so the garbage collector rests meanwhile."""
        gc.disable()
        try:
            return [self.best(text) for text in texts]
        finally:
            gc.enable()

    def best(self, text: str) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a whole text, best first."""
        if len(self.known) >= REMEMBERED_PARTS:
            self.known, self.older = {}, self.known
        known, parts = self.known, _PARTS.findall(" " + text)
        scores, best, losses = zip(*[known.get(p) or self._remember(p) for p in parts])
        score = math.fsum(scores)
        out = [(score, np.frombuffer(b"".join(best), np.int32))]
        if self.n_best == 1:
            return out
        # Only parts whose second way costs least can differ in the n best combinations.
        near = heapq.nsmallest(self.n_best - 1, zip(losses, range(len(parts))))
        changes = sorted((score - less, at, ids) for lost, at in near if lost < math.inf
                         for (score, _), *more in [self.segment(parts[at])] for less, ids in more)
        for loss, changed in _smallest_sums(changes, self.n_best - 1):
            picked = list(best)
            for at, ids in changed:
                picked[at] = _packed(ids)
            out.append((score - loss, np.frombuffer(b"".join(picked), np.int32)))
        return out

    def _remember(self, part: str) -> Way:
        if part in self.older:
            self.known[part] = way = self.older.pop(part)
            return way
        way = self._first_way(part)
        if len(part) <= REMEMBERED_CHARS:
            self.known[part] = way
        return way

    def _first_way(self, part: str) -> Way:
        """The best way through a part. The second leaves it at the place where the
        runner-up among the pieces that end there loses least."""
        n = len(part)
        # Place -1 is the start of the part, and also the last item of the lists.
        best, second, back = [-math.inf] * n + [0.0], [-math.inf] * n, [None] * n
        for end, arc in self._pieces_in(part):
            total = best[end - arc[0]] + arc[1]
            if total > best[end]:
                second[end], best[end], back[end] = best[end], total, arc
            elif total > second[end]:
                second[end] = total
        loss, at, way = math.inf, n - 1, []
        while at >= 0:
            if best[at] - second[at] < loss:
                loss = best[at] - second[at]
            length, _, ids = back[at]
            way.append(ids)
            at -= length
        return best[n - 1], _packed(chain.from_iterable(reversed(way))), loss

    def _pieces_in(self, part: str) -> Iterable[tuple[int, tuple[int, float, tuple[int, ...]]]]:
        """The pieces found in a part by their ends, so that scores before a piece are final."""
        if self.single.issuperset(part):
            return self.pieces.iter(part)
        found = list(self.pieces.iter(part))
        found += [(at, self._in_bytes(c)) for at, c in enumerate(part) if c not in self.single]
        return sorted(found, key=lambda match: match[0])

    def segment(self, part: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of one part: Viterbi forward, A* backward."""
        n = len(part)
        found = list(self._pieces_in(part))
        # Place -1 is the start of the part, and also the last item of the lists.
        best, back = [-math.inf] * n + [0.0], [None] * n
        for end, arc in found:
            total = best[end - arc[0]] + arc[1]
            if total > best[end]:
                best[end], back[end] = total, arc
        # A way's estimate is the loss of its arcs against the best ones, as the best
        # way to any place is known. A way taken from the heap therefore keeps its
        # estimate on the best arcs to the start, and only side arcs are put back. For
        # the last way wanted, those that lose more than an earlier one are left out.
        heap, order, out = [(0.0, 0, n - 1, None)], 0, []
        while heap and len(out) < self.n_best:
            loss, _, at, path = heapq.heappop(heap)
            wanted = self.n_best - len(out) - 1
            limit = heap[0][0] if wanted == 1 and heap else math.inf
            while at >= 0:
                if wanted:
                    here = loss + best[at]
                    for k in range(bisect_left(found, (at,)), len(found)):
                        end, arc = found[k]
                        if end != at:
                            break
                        cost = here - best[at - arc[0]] - arc[1]
                        if cost < limit and arc is not back[at]:
                            order += 1
                            heapq.heappush(heap, (cost, order, at - arc[0], (arc[2], path)))
                            if wanted == 1:
                                limit = cost
                length, _, ids = back[at]
                at -= length
                path = (ids, path)
            way: list[int] = []
            while path:
                way.extend(path[0])
                path = path[1]
            out.append((best[n - 1] - loss, tuple(way)))
        return out

    def _in_bytes(self, char: str) -> tuple[int, float, tuple[int, ...]]:
        ids = tuple([self.byte_ids[b] for b in char.encode()])
        return 1, len(ids) * self.byte_score, ids

    def text(self, ids: np.ndarray) -> str:
        """Undo a segmentation; the space before the text goes."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids.tolist()])[1:].decode("utf-8")


def _smallest_sums(losses: list[tuple[float, int, tuple[int, ...]]], wanted: int
                   ) -> Iterator[tuple[float, list[tuple[int, tuple[int, ...]]]]]:
    """Combinations of changes in order of their total loss, one change per part."""
    if not losses:
        return
    heap, found = [(losses[0][0], (0,))], 0
    while heap and found < wanted:
        total, picked = heapq.heappop(heap)
        changed = [losses[k][1:] for k in picked]
        if len({at for at, _ in changed}) == len(changed):
            found += 1
            yield total, changed
        last = picked[-1]
        if last + 1 < len(losses):
            more = losses[last + 1][0]
            heapq.heappush(heap, (total + more, (*picked, last + 1)))
            heapq.heappush(heap, (total + more - losses[last][0], (*picked[:-1], last + 1)))
