"""Words of a text, in Spark columns and inside Python tasks.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, whatever the language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes, A-Z lower-cased; none for None."""
    return text.encode().lower().split() if text else []


_TABLE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_TABLE[[9, 10, 11, 12, 13, 32]] = 0
_BASE = np.full(4096, 0x9E3779B97F4A7C15, np.uint64)
_BASE[0] = 1
_POWER = np.multiply.accumulate(_BASE)
_BASE[1:] = _POWER[-1:] * _BASE[1:2]
_POWER_4096 = np.multiply.accumulate(_BASE)
PIECE_BYTES = 1 << 20


def word_hashes(text: str | None, prefix: int = 0, skip: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash per word of the lower-cased text, in order.

    Polynomial hashes of all words are summed at once over the text's bytes,
    about a megabyte at a time, so memory stays small for very long texts. Bytes
    marked in ``skip`` (256 booleans) do not count. With ``prefix``, the result
    has a second column with the hash of each word's first bytes.
    """
    data, at, found = (text or "").encode().lower(), 0, []
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data) and not data[end:end + 1].isspace():
            end += 1
        found.append(_piece_hashes(np.frombuffer(data, np.uint8, min(end, len(data)) - at, at), prefix, skip))
        at = end
    empty = np.empty((0, 2) if prefix else 0, np.uint64)
    return found[0] if len(found) == 1 else np.concatenate([empty, *found])


def _piece_hashes(codes: np.ndarray, prefix: int, skip: np.ndarray | None) -> np.ndarray:
    values = _TABLE[codes]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty((0, 2) if prefix else 0, np.uint64)
    first, lengths = starts[0], np.diff(np.append(starts, len(codes)))
    values, starts = values[first:], starts - first
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    values *= _POWER[place & 4095]
    if lengths.max() > 4096:
        values *= _POWER_4096[(place >> 12) & 4095]
    if skip is not None:
        values[skip[codes[first:]]] = 0
    whole = np.add.reduceat(values, starts)
    if not prefix:
        return whole
    return np.stack([whole, np.add.reduceat(np.where(place < prefix, values, np.uint64(0)), starts)], axis=1)


class Memo(dict):
    """Remembers ``compute(key)`` for up to ``limit`` keys, then starts anew, and
    computes it each time for keys longer than ``longest``. So a task's memory does
    not grow with the vocabulary, nor with scripts that put no space between words."""

    longest = 64

    def __init__(self, compute, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
