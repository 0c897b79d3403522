"""Toxic passages by maximum-scoring segments.

Every word scores the log-odds of standing in a toxic rather than a clean document. Rare words lean on their
stems: the counts of a stem are the Dirichlet prior of its words, and the sizes of the two classes that of the
stem. A linear scan finds all maximal segments of a document (Ruzzo and Tompa, 1999). How high the
best segment of a clean document of some length gets by chance follows an extreme-value distribution, against
which a document's best segment is measured.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.language import held_out
from gatewatch.llm.staging import documents, map_batches, stage
from gatewatch.llm.texts import raw, slices, span_hashes, word_spans

#: Labelled documents to learn from, at most about so many of each class.
SAMPLE_PER_CLASS = 15_000
STEM_BYTES = 4
#: Occurrences that the prior of a stem, and of a word, counts for.
STEM_PRIOR, WORD_PRIOR = 10.0, 5.0
#: Words seen less often score as their stem.
LEAST_SEEN = 4
#: Taken from each word's score, so that segments end where the text is clean.
DRIFT = 1.0
#: Chance of so high a segment in a clean document below which a passage is significant.
SIGNIFICANT = 0.01


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their stems, and where each row's words begin."""
    data, offsets = raw(texts)
    starts, stops, rows = word_spans(data, offsets)
    return span_hashes(data, starts, stops), span_hashes(data, starts, np.minimum(stops, starts + STEM_BYTES)), rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, and its stem, occurs in the toxic and the clean texts of a slice."""
    for batch in (part for whole in batches for part in slices(whole)):
        word, stem, rows = _tokens(batch.column("text"))
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.float64), np.diff(rows))
        keys, first, where = np.unique(word, return_index=True, return_inverse=True)
        bad, n = np.bincount(where, weights=toxic, minlength=len(keys)), np.bincount(where, minlength=len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(stem[first].view(np.int64)), pa.array(bad),
                                          pa.array(n - bad)], ["word", "stem", "toxic", "clean"])


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments: score, first and one past the last place; in linear time."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, places, nearest earlier lower start
    for at in np.flatnonzero(scores > 0).tolist():
        low, high, first = float(total[at]), float(total[at + 1]), at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, first, at + 1, j))
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
    return [(high - low, first, last) for low, high, first, last, _ in found]


@dataclass
class Lexicon:
    """Scores of words and stems, by sorted hash, and the calibration of a document's best segment."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    scale: float = 1.0
    offset: float = 0.0
    slope: float = 1.0
    bias: float = 0.0

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of every word, and where each row's words begin."""
        word, stem, rows = _tokens(texts)
        out = _look_up(self.stems, self.stem_scores, stem, np.zeros(len(stem)))
        return _look_up(self.words, self.word_scores, word, out) - DRIFT, rows

    def surprise(self, best: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many segments so high a clean text of ``n`` words is expected to have."""
        return self.scale * best - np.log(np.maximum(n, 1)) - self.offset

    def probability(self, best: np.ndarray, n: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.surprise(best, n) + self.bias, -500, 500)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    if not len(keys):
        return otherwise
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def _learn_scores(sample: DataFrame) -> Lexicon:
    counts = stage(map_batches(sample, _count, "word long, stem long, toxic double, clean double")
                   .groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "counts")
    bad, good = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not bad or not good:
        return Lexicon(*(np.zeros(0, t) for t in (np.uint64, np.float64) * 2))
    base = bad / (bad + good)
    stems = counts.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    share = (F.col("t") + STEM_PRIOR * base) / (F.col("t") + F.col("c") + STEM_PRIOR)
    stems = stage(stems.where(F.col("t") + F.col("c") >= LEAST_SEEN).select("stem", share.alias("share")), "stems")
    known = counts.where(F.col("toxic") + F.col("clean") >= LEAST_SEEN).join(stems, "stem").select(
        "word", ((F.col("toxic") + WORD_PRIOR * F.col("share")) / (F.col("toxic") + F.col("clean") + WORD_PRIOR)).alias("share"))

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = rows.toArrow()
        keys, p = found.column(0).to_numpy().view(np.uint64), np.clip(found.column(1).to_numpy(), 1e-6, 1 - 1e-6)
        order = np.argsort(keys)
        return keys[order], (np.log(p / (1 - p)) - np.log(base / (1 - base)))[order]

    return Lexicon(*table(known), *table(stems))


def _best(lexicon: Lexicon, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[tuple[float, int, int]]]]:
    scores, rows = lexicon.scores(texts)
    found = [segments(scores[a:b]) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
    return np.array([max((s for s, _, _ in x), default=0.0) for x in found]), np.diff(rows), found


def choose(labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """About ``SAMPLE_PER_CLASS`` labels (``doc_id``, ``toxic``) of each class, chosen by a hash of the id, and the sizes of the classes."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic") == 1, SAMPLE_PER_CLASS / sizes.get(1, 1)).otherwise(SAMPLE_PER_CLASS / sizes.get(0, 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit * 1_000_000), sizes


def learn(labelled: DataFrame, sizes: dict[int, int] | None = None) -> Lexicon:
    """Word scores and calibration from texts with a label ``toxic`` (0 or 1).

    Rows without text or label are passed over. About ``SAMPLE_PER_CLASS`` documents of each class are read, chosen
    by a hash; the calibration weighs them by the sizes of the classes. With one class only, nothing is toxic.
    ``sizes`` tells them where ``labelled`` holds the texts of chosen labels only (see :func:`choose`).
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    if sizes is None:
        sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        limit = F.when(F.col("toxic") == 1, SAMPLE_PER_CLASS / sizes.get(1, 1)).otherwise(SAMPLE_PER_CLASS / sizes.get(0, 1))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit * 1_000_000)
    sample = stage(rows, "labelled")
    lexicon = _learn_scores(sample)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            high, n, _ = _best(lexicon, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(high), pa.array(n)], ["toxic", "best", "n"])

    seen = map_batches(sample, best, "toxic int, best double, n long").toArrow()
    toxic, high, n = (seen.column(i).to_numpy() for i in range(3))
    if len(sizes) < 2 or len(set(toxic.tolist())) < 2:
        lexicon.bias = -20.0
        lexicon.slope = 0.0
        return lexicon
    # The best segment of a clean text of n words exceeds x with probability 1 - exp(-exp(offset) n exp(-scale x)).
    clean, size = high[toxic == 0], np.log(np.maximum(n[toxic == 0], 1))
    for _ in range(20):
        lexicon.scale = float(np.clip(np.pi / np.sqrt(6) / max((clean - size / lexicon.scale).std(), 1e-3), 0.2, 5.0))
    lexicon.offset = float((lexicon.scale * clean - size).mean()) - 0.5772
    # The probability that such a surprise means a toxic text: logistic regression with one feature.
    x = np.stack([lexicon.surprise(high, n), np.ones(len(n))])
    weight = np.where(toxic == 1, sizes[1] / (toxic == 1).sum(), sizes[0] / (toxic == 0).sum()) * len(n) / sum(sizes.values())
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -500, 500)))
        slope = x @ (weight * (toxic - p)) - 0.01 * theta
        curve = (x * (weight * p * (1 - p))) @ x.T + 0.01 * np.eye(2)
        theta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    lexicon.slope, lexicon.bias = float(max(theta[0], 0.0)), float(theta[1])
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (the probability that a document is toxic) and its significant ``passages``.

    A passage has ``first_word``, ``n_words`` and ``score``. A text without words scores as one without any toxic word.
    """
    table = docs.sparkSession.sparkContext.broadcast(lexicon)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            own = table.value
            best, n, found = _best(own, batch.column("text"))
            passages = [[{"first_word": a, "n_words": b - a, "score": s} for s, a, b in x
                         if own.surprise(np.float64(s), size) > -np.log(SIGNIFICANT)] for x, size in zip(found, n, strict=True)]
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.probability(best, n)), pa.array(passages, kind)],
                                             ["doc_id", "score", "passages"])

    return map_batches(docs.select("doc_id", "text"), read,
                       "doc_id long, score double, passages array<struct<first_word: long, n_words: long, score: double>>")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled documents."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    apart = held_out(F.col("doc_id"), 3, 1)
    chosen, sizes = choose(labels.where(~apart))
    found = score(docs, learn(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), sizes))
    return found.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
