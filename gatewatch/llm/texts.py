"""Words of Arrow text columns as numpy arrays: the common first step of the corpus operators.

A column of texts is read straight from its Arrow buffers. A *word* is a run of bytes other than
space, tab, newline, vertical tab, form feed and carriage return, with A-Z lower-cased; each word
becomes one 64-bit hash, computed for a whole slice of texts at once. Texts are never decoded,
cut or looped over, so the cost is a few nanoseconds per byte however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_PIECE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Each byte with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _BYTE[LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_powers = {"n": 0, "up": np.ones(0, np.uint64), "down": np.ones(0, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text each; a longer text is a run of its own."""
    _, offsets = raw(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset where each row begins, with one more for the end; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (one more for the end)."""
    low, high = int(offsets[0]), int(offsets[-1])
    inside = np.zeros(high - low + 2, bool)
    inside[1:-1] = ~_SPACE[data[low:high]]
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    edges = np.unique(offsets) - low
    edges = edges[(edges > 0) & (edges < high - low)]
    joined = edges[inside[edges] & inside[edges + 1]]  # a text that ends in a word before one that starts with a word
    begins[joined] = True
    ends[joined] = True
    starts, stops = np.flatnonzero(begins) + low, np.flatnonzero(ends) + low
    return starts, stops, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and A-Z count as a-z."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, base + _PIECE)))
        top = int(stops[i:j].max())
        up, down = _grown(top - base + 1)
        sums = np.zeros(top - base + 1, np.uint64)
        np.cumsum(_BYTE[data[base:top]] * up[:top - base], out=sums[1:])
        first, last = starts[i:j] - base, stops[i:j] - base
        out[i:j] = mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        i = j
    return out


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["n"] < n:
        size = max(n, _PIECE + 4096)
        for name, by in (("up", _STEP), ("down", _BACK)):
            steps = np.full(size, by)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each row's words begin (one more for the end)."""
    data, offsets = raw(column)
    starts, stops, rows = word_spans(data, offsets)
    return span_hashes(data, starts, stops), rows


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, by row; a row with fewer words, but at least one, has its whole sequence.

    Returns the hashes and where each row's begin (one more for the end). Repeats are kept.
    """
    counts = np.diff(rows)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(rows[:-1] - begins[:-1], made) + np.arange(begins[-1])
    last = np.repeat(rows[1:], made)
    out = np.zeros(len(first), np.uint64)
    for j in range(size):
        at = first + j
        there = at < last
        out = out * _STEP + np.where(there, hashes[np.minimum(at, max(len(hashes) - 1, 0))] if len(hashes) else 0, np.uint64(j))
    return mix(out), begins


def distinct(values: np.ndarray, begins: np.ndarray, ends: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each row's values, sorted and without repeats. Without ``ends``, a row ends where the next begins (one more for the end)."""
    if ends is None:
        begins, ends = begins[:-1], begins[1:]
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        own = np.sort(values[a:b])
        new = np.ones(len(own), bool)
        np.not_equal(own[1:], own[:-1], out=new[1:])
        yield own[new]
