"""Collocations: phrases of two to four words that occur together far more often than apart.

A phrase can only be frequent if its parts are (the Apriori rule), so texts are first sieved. A *sieve* counts the hashes of
phrases in a table of fixed size; where a count stays low, no phrase of that hash is frequent. Two sieves, for short
phrases and for long ones whose parts passed the first, leave few candidates. These are put into double-array tries of
bounded size, each trie goes to every task, and each task counts its texts with it. The sums are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatewatch.llm import texts
from gatewatch.llm.phrase_trie import BREAK, SPACE, PhraseTrie
from gatewatch.llm.staging import documents, map_batches, stage

#: Words of the longest phrase, least occurrences, phrases returned for a language, and the score of words never seen apart.
LONGEST, LEAST, BEST, TOGETHER = 4, 30, 2000, 1_000_000
#: Bytes of the phrases in one trie. More candidates are counted with several, one after the other.
TRIE_BYTES = 16 << 20
#: Bytes of text that a task works on at once.
SLICE_BYTES = 1 << 20
#: Counters of a sieve: one for so many bytes of text, within these bounds, and in rows of so many.
SIEVED_BYTES, SIEVE_BOUNDS, SIEVE_ROW = 32, (1 << 16, 1 << 27), 1 << 16
#: A task reads at least so many bytes of text for each byte of its sieve.
READ_PER_BYTE = 2

_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = 2


class Words:
    """The words of a batch of texts: in one buffer as tries read it, with the language and hash of each."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = texts.raw(batch.column("text"))
        low, ends = int(offsets[0]), offsets[1:] - offsets[0]
        data = texts.LOWER[np.insert(data[low:int(offsets[-1])], ends, BREAK)]
        kind = _KIND[data]
        word = kind == 0
        before = np.concatenate([[False], word[:-1]])
        begins, stops = np.flatnonzero(word & ~before), np.flatnonzero(~word & before)
        breaks = np.cumsum(kind == 2)
        self.joined = np.zeros(len(stops), bool)  # whether a phrase may go on with the next word
        self.joined[:-1] = breaks[begins[1:] - 1] == breaks[stops[:-1] - 1]
        data[stops] = np.where(self.joined, SPACE, BREAK)
        word[stops] = True
        self.buffer = data[word]
        lengths = stops - begins
        self.stops = np.cumsum(lengths + 1) - 1
        self.starts = self.stops - lengths
        self.rows = np.searchsorted(ends + np.arange(1, len(ends) + 1), begins, side="right")
        names = batch.column("lang").dictionary_encode()
        self.languages = names.dictionary.to_pylist()
        self.language = names.indices.to_numpy(zero_copy_only=False)[self.rows]
        salts = np.array([zlib.crc32(name.encode()) for name in self.languages], np.uint64)
        self.hashes = texts.span_hashes(self.buffer, self.starts, self.stops)
        self.salts = texts.mix(salts[self.language]) if len(self.rows) else np.zeros(0, np.uint64)

    def phrases(self, longest: int, sieves: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the first words of all phrases that may be frequent as far as the sieves tell, and their hashes."""
        live, codes = np.ones(len(self.hashes), bool), self.salts + self.hashes
        for size in range(1, longest + 1):
            if size > 1:
                live = live[:-1] & live[1:]
                if size == 2:
                    live &= self.joined[:-1]
                codes = texts.mix(codes[:-1]) + self.hashes[size - 1:]
            at = np.flatnonzero(live)
            own = texts.mix(codes[at])
            if size in sieves:
                bits = sieves[size]
                for slot in _slots(own, 8 * len(bits)):
                    passed = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    live[at[~passed]] = False
                at = np.flatnonzero(live)
                own = texts.mix(codes[at])
            yield size, at, own
            if not len(live):
                return


def _slots(codes: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Two counters for each phrase, so that a rare one passes only if it shares both with frequent ones."""
    return codes & np.uint64(counters - 1), (codes >> np.uint64(32)) & np.uint64(counters - 1)


def _kind(least: int) -> str:
    """Type of a counter that goes up to ``least``."""
    return "<u1" if least < 256 else "<u4"


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for part in texts.slices(batch, most=SLICE_BYTES):
            yield Words(part)


def in_large_tasks(docs: DataFrame, size: int, table: int) -> DataFrame:
    """``docs``, with ``size`` bytes of text, in so few partitions that each is worth a table of ``table`` bytes.

    Every task sends its whole table, and each frequent phrase that it meets. Both grow with the corpus, so with tasks of a fixed size
    what is sent would grow with its square.
    """
    return docs.coalesce(max(size // (READ_PER_BYTE * table), 1))


def sieve(docs: DataFrame, sizes: tuple[int, ...], counters: int, least: int, sieves: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """``sieves`` and one more for phrases of ``sizes`` words: a bit for each counter that reached ``least`` in all texts."""
    sent = docs.sparkSession.sparkContext.broadcast(sieves)
    row, kind = min(SIEVE_ROW, counters), _kind(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(counters, kind)
        for words in _batches(batches):
            for size, _, codes in words.phrases(sizes[-1], sent.value):
                if size in sizes:
                    for chosen in _slots(codes, counters):
                        slots, more = np.unique(chosen, return_counts=True)
                        table[slots] = np.minimum(table[slots] + more, least)  # counting on is no use
        rows = table.reshape(-1, row)
        for at in np.flatnonzero(rows.any(1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([rows[at].tobytes()])], ["at", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("at").to_pylist(), batch.column("counts"), strict=True):
                sums[at] = np.minimum(sums.get(at, 0) + np.frombuffer(counts.as_buffer(), kind).astype(np.int64), least).astype(kind)
        for at, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([np.packbits(counts >= least, bitorder="little").tobytes()])],
                                             ["at", "bits"])

    counted = map_batches(docs, count, "at long, counts binary").repartition("at")
    bits = np.zeros((counters // row, row // 8), np.uint8)
    for found in map_batches(counted, add, "at long, bits binary").toArrow().to_pylist():
        bits[found["at"]] = np.frombuffer(found["bits"], np.uint8)
    return sieves | dict.fromkeys(sizes, bits.ravel())


def candidates(docs: DataFrame, longest: int, sieves: dict[int, np.ndarray]) -> DataFrame:
    """``lang``, ``phrase`` and ``id`` of every phrase that passes the sieves; with a null phrase, ``n``, all words of the language."""
    sent = docs.sparkSession.sparkContext.broadcast(sieves)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for words in _batches(batches):
            totals = np.bincount(words.language, minlength=len(words.languages))
            names, found, n = list(words.languages), [None] * len(totals), totals.tolist()
            text = words.buffer.tobytes()
            for size, at, codes in words.phrases(longest, sent.value):
                codes, first = np.unique(codes, return_index=True)
                place = np.searchsorted(seen, codes)
                old = place < len(seen)
                new = ~old
                new[old] = seen[place[old]] != codes[old]
                seen = np.insert(seen, place[new], codes[new])
                at = at[first[new]]
                found += [text[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.stops[at + size - 1].tolist(), strict=True)]
                names += [words.languages[i] for i in words.language[at].tolist()]
            n += [0] * (len(found) - len(n))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.string()), pa.array(n, pa.int64())],
                                             ["lang", "phrase", "n"])

    rows = map_batches(docs, read, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stage(rows.withColumn("id", F.monotonically_increasing_id()), "candidates")


def count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of ``phrases`` (``id``, ``lang``, ``phrase``) occurs in the texts of its language: ``id`` and ``f``."""
    spark = docs.sparkSession
    size = phrases.agg(F.sum(F.octet_length("phrase") + 8)).first()[0] or 0
    shards = -(-size // TRIE_BYTES)
    counted = []
    for shard in range(shards):
        own = phrases.where(F.pmod(F.xxhash64("id"), F.lit(shards)) == shard).select("id", "lang", "phrase").toArrow()
        trie = PhraseTrie(own.column("lang").to_pylist(), own.column("phrase").to_pylist())
        sent = spark.sparkContext.broadcast((trie, own.column("id").to_numpy()))

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            trie, ids = sent.value
            sums = np.zeros(len(ids), np.int64)
            for words in _batches(batches):
                begin = np.array([trie.starts.get(name, -1) for name in words.languages], np.int64)
                if len(words.starts):
                    sums += np.bincount(trie.find(words.buffer, words.starts, begin[words.language]), minlength=len(sums))
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(sums[some])], ["id", "f"])

        counted.append(stage(map_batches(docs, count, "id long, f long").groupBy("id").agg(F.sum("f").alias("f")), "counts"))
        sent.destroy()
    out = counted[0] if counted else spark.createDataFrame([], "id long, f long")
    for more in counted[1:]:
        out = out.union(more)
    return out


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``words`` and ``f`` of all phrases, single words too, that occur ``least`` times in a language;
    and ``lang`` and ``n``, its number of words."""
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(max(1 << (size // SIEVED_BYTES).bit_length(), SIEVE_BOUNDS[0]), SIEVE_BOUNDS[1])
    docs = in_large_tasks(docs, size, counters * np.dtype(_kind(least)).itemsize)
    sieves = sieve(docs, (1, 2), counters, least, {})
    if longest > 2:
        sieves = sieve(docs, tuple(range(3, longest + 1)), counters, least, sieves)
    found = candidates(docs, longest, sieves)
    phrases = found.where("phrase IS NOT NULL")
    frequent = count_phrases(docs, phrases).where(F.col("f") >= least).join(phrases, "id").select(
        "lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "f")
    return stage(frequent, "frequent"), found.where("phrase IS NULL").select("lang", "n")


def _part(first: int | str, size: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. Words are separated by spaces and tabs; phrases do not go across ``. , ; : ! ?`` or line ends. ``a`` is how often a
    phrase occurs, ``l`` and ``r`` how often its two parts do where it is cut, and the score is twice ``TOGETHER`` times
    ``a / (l + r)``, rounded down, at the cut where that is lowest (of several, the first). A phrase that lies in a longer one at
    least 80 times out of 100 is left out. Ties go to the more frequent phrase, then by bytes.

    Null and empty texts hold no words; repeated rows count each; rows without a language form the language ``und``. Other
    columns are not read. Without frequent phrases the result is empty.
    """
    frequent, totals = frequent_phrases(docs, longest, least)
    phrases = frequent.where("words > 1").withColumnRenamed("f", "a")
    exact = "decimal(20,0)"

    # A phrase inside a longer one that makes up most of its occurrences.
    inner = phrases.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
        "at -> array_join(slice(split(phrase, ' '), at, size), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    phrases = phrases.join(inner, ["lang", "phrase"], "left").where(
        "longer IS NULL OR 100 * CAST(longer AS decimal(20,0)) < 80 * CAST(a AS decimal(20,0))").drop("longer")

    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumns(
        {"first": _part(1, "cut"), "rest": _part("cut + 1", "words - cut")})
    left, right = (frequent.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    score = F.expr(f"{2 * TOGETHER} * CAST(a AS {exact}) div (CAST(l AS {exact}) + CAST(r AS {exact}))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    scored = scored.select("lang", "phrase", "a", "at.l", "at.r", "at.score")

    # The best of each of many parts of a language first, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part")
    some = scored.select("*", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    top = some.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return top.where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(documents(spark, folder))
