"""Sampling a corpus to target weights by iterative proportional fitting.

Token weights of all (source, language, topic) cells are raked until the share of every source, language and
topic is the one asked for. Each document is then kept with the probability that its cell's weight sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from gatewatch.llm.staging import documents, map_batches, stage
from gatewatch.llm.texts import slices, words

TOPICS = 8
#: Most passes over the corpus that improve the topics.
PASSES = 15
_DIMENSIONS = 256
_UNIT = 32767
TOLERANCE = 1e-3
MOST_SWEEPS = 60


def _vectors(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashed word frequencies of each row, damped and scaled to length 1."""
    n = len(rows) - 1
    which = np.repeat(np.arange(n), np.diff(rows))
    counts = np.bincount(which * _DIMENSIONS + (hashes % np.uint64(_DIMENSIONS)).astype(np.int64), minlength=n * _DIMENSIONS)
    v = np.sqrt(counts.reshape(n, _DIMENSIONS)).astype(np.float32)
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as 16-bit integers, whose sums do not depend on the order of rows."""
    for batch in (part for whole in batches for part in slices(whole)):
        v = np.rint(_vectors(*words(batch.column("text"))) * _UNIT).astype("<i2")
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in v], pa.binary())], ["v"])


def _sums(vectors: DataFrame, clusters: int, place: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """For each cluster the sum of all vectors that ``place`` puts there, and in the last column their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, _DIMENSIONS + 1), np.int64)
        for batch in batches:
            v = np.frombuffer(b"".join(batch.column("v").to_pylist()), "<i2").reshape(-1, _DIMENSIONS)
            where = place(v.astype(np.float32))
            for k in np.unique(where).tolist():
                own = v[where == k]
                sums[k, :-1] += own.sum(0, dtype=np.int64)
                sums[k, -1] += len(own)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "n"])

    total = np.zeros(clusters * (_DIMENSIONS + 1), np.int64)
    found = map_batches(vectors, add, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return total.reshape(clusters, _DIMENSIONS + 1)


def _scaled(sums: np.ndarray) -> np.ndarray:
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def learn_topics(docs: DataFrame) -> np.ndarray:
    """Centres of ``TOPICS`` clusters of word use, fitted on all documents by spherical k-means.

    Documents are first grouped by the word hash that they use most above the average. The centres start from the means of
    such groups, large ones far apart, and move to the mean of the documents nearest to them until none moves any more.
    """
    vectors = stage(map_batches(docs.select("text").where("text IS NOT NULL"), _packed, "v binary"), "vectors")
    whole = _sums(vectors, 1, lambda v: np.zeros(len(v), np.int64))
    if not whole[0, :-1].any():
        return np.zeros((1, _DIMENSIONS), np.float32)
    mean = (whole[0, :-1] / whole[0, -1]).astype(np.float32)
    apart = _sums(vectors, _DIMENSIONS, lambda v: (v - mean).argmax(1))
    apart = apart[apart[:, :-1].any(1)]
    means, sizes = _scaled(apart[:, :-1]), apart[:, -1]
    centres = means[[int(sizes.argmax())]]
    while len(centres) < min(TOPICS, len(means)):
        centres = np.concatenate([centres, means[[int((sizes * (1 - (means @ centres.T).max(1)).clip(0)).argmax())]]])
    for _ in range(PASSES):
        sums = _sums(vectors, len(centres), lambda v, c=centres: (v @ c.T).argmax(1))[:, :-1]
        moved = np.where(sums.any(1, keepdims=True), _scaled(sums), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def _topics(column: pa.Array, centres: np.ndarray) -> list[pa.Array]:
    """The nearest centre and the number of words of each text."""
    hashes, rows = words(column)
    # In double precision, so that a text gets the same centre whichever texts are placed along with it.
    near = _vectors(hashes, rows).astype(np.float64) @ centres.T.astype(np.float64)
    return [pa.array(near.argmax(1).astype(np.int32)), pa.array(np.diff(rows))]


def add_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``doc_id``, ``row`` (a hash of id and text), ``source``, ``lang``, ``topic`` and ``tokens`` (words) of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row", "source", "lang")), *_topics(batch.column("text"), centres)],
                ["doc_id", "row", "source", "lang", "topic", "tokens"])

    own = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "source", "lang", "text")
    return map_batches(own, read, "doc_id long, row long, source string, lang string, topic int, tokens long")


def flattened(cells: DataFrame, by: str, power: float) -> DataFrame:
    """Target shares of the values of a column: their shares of all tokens, raised to ``power`` and rescaled."""
    sizes = cells.groupBy(by).agg(F.sum("tokens").alias("n")).where("n > 0").select(F.col(by).alias("value"), F.pow("n", F.lit(power)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0]
    return sizes.select("value", (F.col("n") / F.lit(total or 1.0)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Weights of cells whose sums over each column of ``targets`` are the shares asked for.

    ``cells`` has those columns and ``tokens``; a target has ``value`` and ``share``. Starting from the tokens, each column
    in turn scales the weights to its shares, until all others agree within ``TOLERANCE``. Null is a value like any
    other; a value without a target gets no weight.
    """
    cells = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for by, target in targets.items():
        wanted = target.select(F.col("value").alias("_value"), F.col("share").alias(f"share_{by}"))
        cells = cells.join(wanted, F.col(by).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = stage(cells, "cells")
    for _ in range(MOST_SWEEPS):
        for by in targets:
            # Written after each column: a plan of all three would compute the first one four times.
            sums = cells.groupBy(F.col(by).alias("_value")).agg(F.sum("weight").alias("_sum"))
            scale = F.when(F.col("_sum") > 0, F.coalesce(f"share_{by}", F.lit(0.0)) / F.col("_sum")).otherwise(0.0)
            cells = stage(cells.join(sums, F.col(by).eqNullSafe(F.col("_value"))).withColumn(f"scale_{by}", scale)
                          .withColumn("weight", F.col("weight") * F.col(f"scale_{by}")).drop("_value", "_sum"), "cells")
        worst = cells.agg(*(F.max(F.when(F.col(f"scale_{by}") > 0, F.abs(F.col(f"scale_{by}") - 1))) for by in targets)).first()
        cells = cells.drop(*(f"scale_{by}" for by in targets))
        if max((x or 0.0) for x in worst) <= TOLERANCE:
            break
    return cells.drop(*(f"share_{by}" for by in targets))


def probabilities(cells: DataFrame, share: float) -> DataFrame:
    """``probability`` of keeping a document of each cell, so that ``share`` of all tokens is expected to stay.

    The tokens kept are in proportion to the weights. A cell with too few tokens for its weight is kept
    whole, and the others make up for it.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    scale = share * total
    while True:
        full = F.col("weight") * scale >= F.col("tokens")
        row = cells.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        better = (share * total - (row[0] or 0)) / row[1] if row[1] else scale
        if better <= scale * (1 + 1e-9):
            return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens")))
        scale = better


def _chances(placed: DataFrame, share: float, power: float) -> DataFrame:
    """``probability`` of each cell of the documents in ``placed``."""
    cells = stage(placed.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), "cells")
    raked = rake(cells, {by: flattened(cells, by, power) for by in ("source", "lang", "topic")})
    return stage(probabilities(raked, share), "chances").select(
        *(F.col(c).alias(f"_{c}") for c in ("source", "lang", "topic")), "probability")


def _drawn(placed: DataFrame, chances: DataFrame) -> DataFrame:
    """``placed`` with the ``probability`` of each document and whether it is ``kept``."""
    same = F.expr("source <=> _source AND lang <=> _lang AND topic = _topic")
    lot = F.pmod(F.xxhash64("row", F.lit("lot")), F.lit(1 << 40)) / float(1 << 40)
    chance = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return placed.join(chances, same, "left").select(*placed.columns, chance.alias("probability"), (lot < chance).alias("kept"))


def mixture(docs: DataFrame, share: float = 0.7, power: float = 0.7) -> DataFrame:
    """For every document the probability with which it is sampled, and whether it is.

    Target shares of sources, languages and topics are their shares of tokens raised to ``power``, which lifts the
    rare ones. Returns ``doc_id``, ``row``, ``source``, ``lang``, ``topic``, ``tokens``, ``probability`` and ``kept``. The
    choice hangs on a hash of id and text, so it is the same in every run, and repeated rows share it. Documents
    without words carry no weight and are not kept.
    """
    placed = stage(add_topics(docs, learn_topics(docs)), "topics")
    return _drawn(placed, _chances(placed, share, power))


def mixed(docs: DataFrame, share: float = 0.7, power: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the mixture keeps.

    Each row is placed and drawn where it is read, so no text is sent to another task.
    """
    centres = learn_topics(docs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column("doc").field("text")], ["text"])
            parts = [_topics(part.column("text"), centres) for part in slices(texts)]
            topic, tokens = (pa.concat_arrays(x) for x in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), topic, tokens], ["doc", "topic", "tokens"])

    chances = _chances(add_topics(docs, centres), share, power)
    whole = docs.select(F.struct("*").alias("doc"))
    schema = StructType([*whole.schema, StructField("topic", IntegerType()), StructField("tokens", LongType())])
    placed = map_batches(whole, read, schema).select(
        "doc", "doc.source", "doc.lang", "topic", "tokens", F.xxhash64("doc.doc_id", "doc.text").alias("row"))
    return _drawn(placed, chances).where("kept").select("doc.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and choice of every document, towards even shares of sources, languages and topics."""
    return mixture(documents(spark, folder)).drop("row")
