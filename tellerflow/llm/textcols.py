"""Columns of texts as flat NumPy arrays, for work inside a task.

Whole texts are handled a few megabytes at a time: their characters lie in one
array, so that words are found and hashed by array operations instead of one
by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1_000_000
#: The same where the texts of a slice are walked side by side: a step costs much the same for many.
WALK_BYTES = 4 * SLICE_BYTES

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = np.ones(256, bool)
_MARKS[128:] = _MARKS[48:58] = _MARKS[65:91] = _MARKS[97:123] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array in consecutive parts of at most ``size`` bytes, or of one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def by_slices(texts: pa.Array, function: Callable[[pa.Array], pa.Array], type_: pa.DataType,
              size: int = SLICE_BYTES) -> pa.Array:
    """The results of ``function`` on each part of the array, as one array."""
    parts = [function(part) for part in slices(texts, size)]
    return pa.concat_arrays(parts) if parts else pa.array([], type_)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd number and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, SLICE_BYTES + SLICE_BYTES // 8)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


class Words:
    """The words of some texts: runs of anything but ASCII white space, A-Z in lower case.

    Words that are ``plain`` end at ASCII punctuation too, and all their letters are in lower case;
    with ``marks`` they end there but other letters than A-Z stay as they are.
    ``hashes`` has 64 bits for each word, ``counts`` the words of each text, ``first`` the place
    of each text's first word.  A null text has no words.
    """

    def __init__(self, texts: pa.Array, plain: bool = False, marks: bool = False):
        texts = pc.utf8_lower(texts) if plain else texts
        blobs = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        self.flat = _LOWER[np.frombuffer(b"\n".join(blobs) + b"\n", np.uint8)]
        edges = np.flatnonzero(np.diff((_MARKS if plain or marks else _SPACE)[self.flat], prepend=True))
        self.begin, self.end = edges[0::2], edges[1::2]
        powers = _powers_to(len(self.flat))
        sums = np.zeros(len(self.flat) + 1, np.uint64)
        np.cumsum(_CODES[self.flat] * powers[0, : len(self.flat)], out=sums[1:])
        self.hashes = mix((sums[self.end] - sums[self.begin]) * powers[1, self.begin])
        bounds = np.cumsum([0] + [len(b) + 1 for b in blobs])
        places = np.searchsorted(self.begin, bounds)
        self.first, self.counts = places[:-1], np.diff(places)

    def owner(self) -> np.ndarray:
        """For each word the place of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def steps(first: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walks all sequences at once, an element of each at a time.

    Yields the places of the elements and the sequences that they belong to, longest sequence
    first; those that have ended drop off the end.
    """
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    if not len(lengths) or not lengths[0]:
        return
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    start = first[order]
    for t, n in enumerate(alive):
        yield start[:n] + t, order[:n]


def sums_by(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, weights=values, minlength=n)
