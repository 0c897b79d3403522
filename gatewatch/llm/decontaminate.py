"""Documents that contain benchmark items, found by fingerprints of item-sized windows.

Every window of a document that is as long as some benchmark item gets a SimHash of its word shingles. A document
shorter than an item, but long enough to be similar to it, is one window as a whole.
A multi-index finds all items whose fingerprint differs in at most ``RADIUS`` bits: with two bits allowed
per block but one, some block of a fingerprint within the radius differs in at most one bit. The pairs found
are settled by the exact similarity of their shingles, each weighted by its number of occurrences.

A window that is similar to an item consists mostly of shingles that occur in items. Windows that do not
are passed over before fingerprinting, which loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.staging import documents, map_batches
from gatewatch.llm.texts import shingles, slices, words

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 8
RADIUS = 2 * BLOCKS - 1
#: Items held in memory at once; a larger benchmark is searched for in several passes.
ITEMS_PER_PASS = 50_000


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """64-bit SimHashes from, for each of 64 bits, how many more shingles have it set than not."""
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def _votes(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


@dataclass
class Items:
    """An index of benchmark items of at least one word."""

    ids: np.ndarray
    sizes: np.ndarray  # in shingles
    short: np.ndarray  # words in a shingle, where an item has fewer than SHINGLE
    values: list[np.ndarray]
    prints: np.ndarray
    near: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> Items:
        hashes, rows = words(pa.array(texts, pa.string()))
        have = np.flatnonzero(np.diff(rows) > 0)
        short = np.minimum(np.diff(rows)[have], SHINGLE)
        by_length = {n: shingles(hashes, rows, n) for n in set(short.tolist())}
        own = [values[begins[i]:begins[i + 1]] for i, (values, begins) in zip(have, (by_length[n] for n in short.tolist()), strict=True)]
        prints = fingerprints(np.stack([_votes(x).sum(0) for x in own])) if own else np.zeros(0, np.uint64)
        parts = prints.view(np.uint8).reshape(-1, BLOCKS)
        flips = np.array([0, *(1 << np.arange(8))], np.uint8)
        near = []
        for b in range(BLOCKS):  # for each value of the block, the items whose block differs in one bit at most
            value = (parts[:, b, None] ^ flips).ravel().astype(np.int64)
            order = np.argsort(value, kind="stable")
            near.append((np.searchsorted(value[order], np.arange(257)), order // len(flips)))
        return cls(np.array(ids, np.int64)[have], np.array([len(x) for x in own], np.int64),
                   short, own, prints, near)

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``prints``, item) whose fingerprints differ in at most ``RADIUS`` bits."""
        parts, pairs = prints.view(np.uint8).reshape(-1, BLOCKS), []
        for b, (begins, items) in enumerate(self.near):
            first, last = begins[parts[:, b]], begins[parts[:, b].astype(np.int64) + 1]
            n = last - first
            at = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            which = np.repeat(np.arange(len(prints)), n)
            ok = np.bitwise_count(prints[which] ^ self.prints[items[at]]) <= RADIUS
            pairs.append(which[ok] * len(self.prints) + items[at][ok])
        both = np.unique(np.concatenate(pairs))
        return both // len(self.prints), both % len(self.prints)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    keys, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(where[:len(a)], minlength=len(keys)), np.bincount(where[len(a):], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _matches(items: Items, texts: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
    """For each row and item found in it: row, item, first word, shingles and similarity of the best window."""
    hashes, rows = words(texts)
    for length in np.unique(items.short):
        own = np.flatnonzero(items.short == length)
        known = np.unique(np.concatenate([items.values[i] for i in own]))
        values, begins = shingles(hashes, rows, int(length))
        hit = known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
        total = np.concatenate([[0], np.cumsum(hit)])
        sizes = np.unique(items.sizes[own])
        need = np.ceil(sizes * (2 * SIMILARITY / (1 + SIMILARITY)) - 1e-9).astype(np.int64)
        for row in np.flatnonzero(total[begins[1:]] - total[begins[:-1]] >= SIMILARITY * sizes[0] - 1e-9).tolist():
            a, b = int(begins[row]), int(begins[row + 1])
            c, best = total[a:b + 1], {}
            for size, least in zip(sizes.tolist(), need.tolist(), strict=True):
                starts = np.flatnonzero(c[size:] - c[:-size] >= least) if b - a >= size else np.zeros(0, np.int64)
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1) if len(starts) else ():
                    low = int(run[0])
                    sums = np.zeros((int(run[-1]) + size - low + 1, 64), np.int32)
                    np.cumsum(_votes(values[a + low:a + low + len(sums) - 1]), axis=0, out=sums[1:])
                    for w, i in zip(*items.within(fingerprints(sums[run - low + size] - sums[run - low])), strict=True):
                        if items.sizes[i] == size and items.short[i] == length:
                            at = int(run[w])
                            alike = _similarity(values[a + at:a + at + size], items.values[i])
                            if alike >= SIMILARITY and alike > best.get(i, (0.0,))[0]:
                                best[i] = (alike, at, size)
            longer = sizes[(sizes > b - a) & (b - a >= SIMILARITY * sizes - 1e-9)]
            if len(longer) and c[-1] - c[0] >= (b - a + longer[0]) * SIMILARITY / (1 + SIMILARITY) - 1e-9:
                for i in items.within(fingerprints(_votes(values[a:b]).sum(0, keepdims=True)))[1]:
                    if items.sizes[i] > b - a and items.short[i] == length:
                        alike = _similarity(values[a:b], items.values[i])
                        if alike >= SIMILARITY:
                            best[i] = (alike, 0, b - a)
            yield from ((row, int(i), at, size, alike) for i, (alike, at, size) in sorted(best.items()))


def passes(benchmark: DataFrame) -> Iterator[Items]:
    """Indexes of all benchmark items, at most about ``ITEMS_PER_PASS`` at a time; null and blank items are left out."""
    known = benchmark.select("item_id", "text").where("text IS NOT NULL")
    n = -(-known.count() // ITEMS_PER_PASS)
    for k in range(n):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        index = Items.build([r["item_id"] if r["item_id"] is not None else -1 for r in rows], [r["text"] for r in rows])
        if len(index.ids):
            yield index


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a document.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the most similar window, and
    ``similarity``. Clean documents have no row. Null and empty texts match nothing; repeated
    documents and items are reported each; an item without an id has -1.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in passes(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(index)

        def read(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            own = items.value
            for batch in (part for whole in batches for part in slices(whole)):
                found = list(_matches(own, batch.column("text")))
                rows, which, first, size, alike = zip(*found, strict=True) if found else ((),) * 5
                which = np.array(which, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(own.ids[which]), pa.array(first, pa.int64()),
                     pa.array(np.array(size, np.int64) + own.short[which] - 1), pa.array(alike, pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        out = out.union(map_batches(docs.select("doc_id", "text"), read, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, in which no benchmark item is found."""
    for index in passes(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(index)

        def read(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in _matches(items.value, batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = map_batches(docs, read, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return benchmark_matches(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
