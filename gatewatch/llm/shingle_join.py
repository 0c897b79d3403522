"""Near-duplicate documents by word shingles: an index of group counts, then exact Jaccard similarity.

Every distinct shingle of a document is hashed into groups, so a document is a point whose coordinates
are the numbers of its shingles in each group. Two documents share at most the sum of the smaller
coordinate over all groups, which rules pairs out without looking at their texts.

The index over these points works in two levels. Documents are first parted by size, as sets of very
different size cannot be similar. Within a size class the groups are fine enough that two similar
documents must hold the very same shingles in some of them: with at most D differences, D + 1 groups
cannot all differ. A document is posted under the content of its groups, and documents that
meet there are compared, first by the coordinate sums, then by their whole shingle sets.

Passages that very many documents share would bring all of these together. The content of a group is therefore
taken without common shingles, unless a document consists mostly of them, as a copy in a large family does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.linking import groups
from gatewatch.llm.staging import documents, lists, map_batches, parted, stage
from gatewatch.llm.texts import distinct, mix, shingles, slices, words

COORDINATES = 128
#: Finer groups of which only is kept whether their counts are odd: two sets differ in at least as many shingles as parities.
PARITIES = 512
#: Groups of a size class under which a document is posted, and the differences per group that a pair at the similarity
#: limit has where there are more groups than that. Such a pair shares no group once in 10^5, one that is more
#: similar hardly ever; documents with fewer groups are posted under all of them, and no pair is missed.
POSTINGS, DIFFERENCES = 48, 1.5
#: Groups of a document that may be empty. Empty groups are alike in documents that have nothing in common, so they are
#: never posted. A document with more of them may agree with a similar one in no other, and is posted under single shingles too.
EMPTY = 3
_SIZE_STEP = 1.3
#: A shingle is common if it is in at least so many documents, and in one of so many of the whole corpus.
COMMON, COMMON_SHARE = 5, 400
#: Bits of a shingle that choose its counter in the table that rules out rare ones, and counters in a row of that table.
COUNTER_BITS, COUNTER_ROW = 20, 1 << 14
#: Share of common shingles up to which a document is posted without them, and from which it is posted with them. The shares of two
#: similar documents differ by less than lies between, so they are posted alike.
WITHOUT, WITH = 0.8, 0.6


def _classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each size class, and its number of groups: one more than the differences that a similar
    pair can have there, and ``EMPTY`` more so that these may be empty; for large sets fewer and larger ones."""
    edges = [-(-percent // (100 - percent))]
    while edges[-1] < 2**40:
        edges.append(int(edges[-1] * _SIZE_STEP) + 1)
    edges = np.array(edges)
    apart = (edges[1:] - 1) * (100 - percent) // percent
    return edges, np.minimum(apart + 1 + EMPTY, np.maximum(POSTINGS, (apart / DIFFERENCES).astype(np.int64)))


def _postings(items: np.ndarray, common: np.ndarray, percent: int, edges: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """All keys of one sorted set: in its size class and, if a partner may be there, the next."""
    n = len(items)
    if n < edges[0]:
        return np.zeros(0, np.uint64)  # so few shingles that only an equal set is similar
    often = common[np.minimum(np.searchsorted(common, items), len(common) - 1)] == items if len(common) else np.zeros(n, bool)
    share = often.mean()
    level = int(np.searchsorted(edges, n, side="right")) - 1
    out = []
    for at in (level, level + 1) if n * 100 // percent >= edges[level + 1] else (level,):
        k, sparse = int(parts[at]), False
        for whole in (False, True):
            if share >= WITH if whole else share <= WITHOUT:
                chosen, sums = _filled(items if whole else items[~often], k)
                sparse |= k - len(chosen) > EMPTY
                out.append(mix(sums[:POSTINGS] + np.uint64(at << 32 | whole << 31) + chosen[:POSTINGS].astype(np.uint64)))
        if sparse and k <= POSTINGS:
            # Similar sets that agree in empty groups alone both come here. In any order of all shingles, here the common ones
            # last, they share one of their first: those that remain when as many are cut off as a similar set must share.
            first = np.concatenate([items[~often], items[often]])[:n - -(-percent * n // 100) + 1]
            out.append(mix(mix(first) + np.uint64(at << 32 | 1 << 30)))
    return np.concatenate(out)


def _filled(items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``k`` groups that hold some of the sorted ``items``, and a hash of the content of each."""
    if not len(items):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # Groups are equal ranges of the hash, hence runs of the sorted set.
    cuts = np.searchsorted(items, (np.arange(k + 1, dtype=np.float64) * (2.0**64 / k)).clip(0, 2.0**64 - 2048).astype(np.uint64))
    cuts[-1] = len(items)
    filled = np.flatnonzero(cuts[1:] > cuts[:-1])
    return filled, np.add.reduceat(mix(items), cuts[filled])


def _common(texts: DataFrame, size: int) -> np.ndarray:
    """The common shingles of a corpus, sorted. Which they are does not matter for the result, only for its cost.

    All texts are counted, in two passes. The first counts shingles in a table of fixed size, where rare ones share counters;
    only those whose counter reaches the limit are counted one by one in the second. The counts are exact.
    """
    least = max(COMMON, -(-texts.count() // COMMON_SHARE))
    tallies = map_batches(texts.select("text"), _tallies(size), "at int, counts binary").repartition("at")
    full = np.zeros(((1 << COUNTER_BITS) // COUNTER_ROW, COUNTER_ROW), bool)
    for row in map_batches(tallies, _reached(least), "at int, bits binary").collect():
        full[row["at"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8))
    counts = map_batches(texts.select("text"), _frequent(size, np.packbits(full)), "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= least).select("s").toArrow().column(0).to_numpy().view(np.uint64))


def _tallies(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The table of counters of one task, in rows; a shingle counts as often as it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            table += np.bincount(_counter(shingles(*words(batch.column("text")), size)[0]), minlength=len(table))
        rows = table.reshape(-1, COUNTER_ROW)
        for at in np.flatnonzero(rows.any(1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([rows[at].astype("<u4").tobytes()])], ["at", "counts"])
    return count


def _counter(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _reached(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each row of the table, a bit for every counter that reaches ``least`` in all tasks together."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("at").to_pylist(), batch.column("counts"), strict=True):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
            [np.packbits(x >= least).tobytes() for x in sums.values()], pa.binary())], ["at", "bits"])
    return add


def _frequent(size: int, bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of documents with each shingle whose counter is set in ``bits``, for every slice of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.unpackbits(bits).astype(bool)
        for batch in (part for whole in batches for part in slices(whole)):
            items, begins = shingles(*words(batch.column("text")), size)
            at = np.flatnonzero(full[_counter(items)])
            items, rows = items[at], np.searchsorted(begins, at, side="right")
            order = np.lexsort((rows, items))
            items, rows = items[order], rows[order]
            first = np.ones(len(items), bool)
            first[1:] = (items[1:] != items[:-1]) | (rows[1:] != rows[:-1])
            found, n = np.unique(items[first], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["s", "n"])
    return count


def _points(size: int, percent: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    edges, parts = _classes(percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            nodes, sizes, counts, odd, keys = [], [], [], [], []
            for items in distinct(*shingles(*words(batch.column("text")), size)):
                nodes.append(_name(items))
                sizes.append(len(items))
                fine = np.bincount((items >> np.uint64(7)) % PARITIES, minlength=PARITIES)
                odd.append(np.packbits(fine.astype(np.uint8) & 1))
                counts.append(fine.reshape(-1, COORDINATES).sum(0))
                keys.append(_postings(items, common, percent, edges, parts))
            begins = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 lists(pa.array(np.concatenate(counts).astype(np.int32)), np.arange(len(nodes) + 1) * COORDINATES),
                 lists(pa.array(np.concatenate(odd).view(np.int64)), np.arange(len(nodes) + 1) * (PARITIES // 64)),
                 lists(pa.array(np.concatenate(keys).view(np.int64)), begins)],
                ["doc_id", "row", "node", "n_shingles", "counts", "odd", "keys"])
    return read


def _name(items: np.ndarray) -> int | None:
    """A 64-bit name of a set by its content; none for the empty set."""
    return int(mix(np.array([mix(items).sum(dtype=np.uint64) + np.uint64(len(items))]))[0].view(np.int64)) if len(items) else None


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = list(distinct(*shingles(*words(batch.column("text")), size)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), lists(pa.array(np.concatenate(found).view(np.int64)),
                                             np.concatenate([[0], np.cumsum([len(x) for x in found])]))], ["node", "items"])
    return read


def _possible(percent: int) -> Callable[[Column, Column], Column]:
    def bound(p: Column, q: Column) -> Column:
        most = F.aggregate(F.zip_with(p["counts"], q["counts"], lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
        return 100 * most >= percent * (p["n"] + q["n"] - most)
    return bound


def _close(percent: int) -> Callable[[Column, Column], Column]:
    def bound(p: Column, q: Column) -> Column:
        apart = sum((F.bit_count(p[f"odd{i}"].bitwiseXOR(q[f"odd{i}"])) for i in range(PARITIES // 64)), F.lit(0))
        return apart * (100 + percent) <= (p["n"] + q["n"]) * (100 - percent)
    return bound


def shingle_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row of ``docs`` with its group of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles of ``size`` words) and ``component_id``, the
    smallest ``doc_id`` that can be reached over links. Two documents are linked when they share at least
    ``percent`` % of the union of their shingles. A text with fewer words is one shingle; a null
    text or one without words has none and is linked with nothing. Repeated rows are returned each; a row
    without ``doc_id`` takes part, and its group is named by the others. Equal sets are joined by their
    64-bit name, so among a billion different texts two would be taken for equal with a chance of 3 %.
    """
    return _labelled(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def _labelled(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The columns of :func:`shingle_groups`, ``row`` (a hash of id and text) and ``component``, the group's own name."""
    own = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    points = stage(map_batches(own.select("doc_id", "row", "text"), _points(size, percent, _common(own, size)),
                               "doc_id long, row long, node long, n_shingles long, counts array<int>, odd array<long>, keys array<long>"), "points")
    nodes = points.where("n_shingles > 0").select(
        "node", "keys", F.struct(F.col("n_shingles").alias("n"), "counts", *(
            F.col("odd")[i].alias(f"odd{i}") for i in range(PARITIES // 64))).alias("profile"))

    def fetch(wanted: DataFrame) -> DataFrame:
        one = stage(points.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row")), "wanted")
        texts = parted(own.select("row", "text"), one, "row")[0].join(one, "row").select("node", "text")
        return map_batches(texts, _sets(size), "node long, items array<long>").dropDuplicates(["node"])

    linked = groups(nodes, fetch, percent, _close(percent), _possible(percent))
    labelled = stage(points.select("doc_id", "row", "node", "n_shingles").join(linked, "node", "left").select(
        "doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component")), "labelled")
    smallest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"),
                                                                               F.count(F.lit(1)).alias("n"))
    alone = labelled.join(smallest.where("n > 1").drop("n"), "component", "left")
    return alone.select("doc_id", "row", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without the near-duplicates of others.

    Of each group the document with the smallest ``doc_id`` stays, a null one last; of rows with equal id and text, one.
    Texts without words are in no group, so all of them stay.
    """
    grouped = _labelled(docs, size, percent).where("component IS NOT NULL")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    ranked = stage(grouped.groupBy("component").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select("component", F.col("first.row").alias("keeper")), "keepers")
    gone = stage(grouped.join(ranked, "component").where("row <> keeper").select("row").distinct(), "gone")
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    # Rows repeated with id and text: those that keep a group of several are few.
    twice = stage(whole.select("row").join(ranked.select(F.col("keeper").alias("row")), "row", "left_semi")
                  .groupBy("row").count().where("count > 1").select("row"), "repeated")
    marks = gone.withColumn("again", F.lit(False)).union(twice.withColumn("again", F.lit(True)))
    some, rest = parted(whole, marks, "row")
    some = some.join(marks, "row", "left")
    return rest.select("doc.*").union(some.where("again IS NULL").select("doc.*")).union(
        some.where("again").groupBy("row").agg(F.min_by("doc", F.xxhash64("doc")).alias("doc")).select("doc.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_groups(documents(spark, folder), size=3, percent=90)
