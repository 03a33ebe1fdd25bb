"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are taken straight from Arrow buffers, so
the cost of a text is a few passes over its bytes and no Python object per
word. Words and windows are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 5
RUN_BYTES = 2 << 20
RUN_TEXTS = 4000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of neighbouring rows of bounded size.

    Yields (first row, row after the last, UTF-8 bytes of the run, offsets of
    its texts within them). A null counts as an empty text; a text is never
    cut, so a run holds at least one.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + RUN_TEXTS, len(texts))
        yield (first, last, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


class Words:
    """The words of a run of texts.

    ``hashes`` has one value per word in reading order, ``text_of`` the index
    of each word's text, ``counts`` the words and ``firsts`` the first word of
    every text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        if lower:
            data = _LOWER[data]
        n = len(data)
        begins = ~_SPACE[data]
        after_word = np.zeros(n, bool)
        after_word[1:] = begins[:-1]
        after_word[offsets[:-1][offsets[:-1] < n]] = False
        starts = np.flatnonzero(begins & ~after_word)
        self.starts = starts
        self.text_of = np.searchsorted(offsets, starts, side="right") - 1
        self.counts = np.bincount(self.text_of, minlength=len(offsets) - 1)
        self.firsts = np.cumsum(self.counts) - self.counts
        if not len(starts):
            self.hashes = np.zeros(0, np.uint64)
            return
        lengths = np.diff(starts, append=n)
        place = np.arange(starts[0], n) - np.repeat(starts, lengths)
        values = _BYTE_VALUE[data[starts[0]:]]
        values *= _powers(_STEP, int(lengths.max()))[place]
        self.hashes = mix(np.add.reduceat(values, starts - starts[0]))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of five words within one text, and the index
        of each window's first word."""
        if len(self.hashes) < WINDOW:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        firsts = np.flatnonzero(self.text_of[:1 - WINDOW] == self.text_of[WINDOW - 1:])
        steps = _powers(_WORD_STEP, WINDOW)
        total = np.zeros(len(firsts), np.uint64)
        for k in range(WINDOW):
            total += self.hashes[firsts + k] * steps[k]
        return mix(total), firsts

    def shingle_sets(self) -> np.ndarray:
        """The distinct shingles of every text, as sorted values whose top 12
        bits are the text's index and whose other 52 bits are the shingle.

        A text of one to four words has one shingle, its whole sequence; a
        text without words has none.
        """
        hashes, firsts = self.windows()
        parts = [(hashes, self.text_of[firsts])]
        steps = _powers(_WORD_STEP, WINDOW)
        for n in range(1, WINDOW):
            short = np.flatnonzero(self.counts == n)
            total = np.full(len(short), n, np.uint64)
            for k in range(n):
                total += self.hashes[self.firsts[short] + k] * steps[k]
            parts.append((mix(total), short))
        values = np.concatenate([(t.astype(np.uint64) << np.uint64(52)) | (h >> np.uint64(12))
                                 for h, t in parts])
        values.sort()
        return values[np.diff(values, prepend=~values[:1]) != 0]
