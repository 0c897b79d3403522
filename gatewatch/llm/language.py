"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to three letters, with word
ends), most frequent first. A document gets the same list from its whole text, and the language whose
profile has the document's n-grams least out of place (Cavnar and Trenkle, 1994).

How far out of place they are also tells texts in other languages and gibberish. How far clean texts go depends on
language and length, and is learned from labelled texts kept out of the profiles, cut to several lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatewatch.llm.staging import documents, map_batches, stage

PROFILE_SIZE = 400
#: Documents whose n-grams make the profile of a language, at most about so many per language.
SAMPLE_PER_LANGUAGE = 3000
#: Mean displacement, as a share of the largest possible, from which a text is in none of the languages, if no texts show a limit.
FOREIGN = 0.97
#: Lengths in characters for which limits are learned, and how many texts of a length are needed for one.
LENGTHS = 2 ** np.arange(2, 13)
LEAST_TEXTS = 5
#: Labelled texts from which a language spares a fifth of them for its limits. Rarer languages need all for their profile.
ENOUGH_TEXTS = 25
#: The limit lies above the displacement of 99 % of clean texts by as much as that is above the median, and by so much at least.
MARGIN = 0.1
_CHUNK = 1 << 20
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, each packed into one integer, and how often each occurs."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, max(len(text), 1), _CHUNK):
        c = np.frombuffer(text[start:start + _CHUNK].lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        c = np.concatenate([[0], np.where(_is_letter()[c], c, 0), [0]])
        c = c[np.concatenate([[True], (c[1:] > 0) | (c[:-1] > 0)])]  # one blank between words
        a, b, d = c[:-2], c[1:-1], c[2:]
        keys = np.concatenate([c[c > 0], (c[:-1] << 21 | c[1:])[(c[:-1] > 0) | (c[1:] > 0)], (a << 42 | b << 21 | d)[b > 0]])
        found.append(np.unique(keys, return_counts=True))
    if len(found) == 1:
        return found[0]
    keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(where, weights=np.concatenate([n for _, n in found])).astype(np.int64)


@dataclass
class Profiles:
    """Ranks of the n-grams of all profiles: one row for each language, ``PROFILE_SIZE`` where it lacks the n-gram.

    ``limits`` has the displacement from which a text is foreign, by language and by ``LENGTHS``.
    """

    languages: list[str]
    keys: np.ndarray
    ranks: np.ndarray
    limits: np.ndarray

    def place(self, text: str) -> tuple[str, float, float]:
        """Nearest language, how clearly it is nearer than the next (0 to 1), and its displacement (0 to 1)."""
        keys, counts = ngrams(text)
        if not len(keys) or not self.languages:
            return "und", 0.0, 1.0
        if len(keys) > PROFILE_SIZE:
            least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
            keys, counts = keys[counts >= least], counts[counts >= least]
        keys = keys[np.lexsort((keys, -counts))][:PROFILE_SIZE]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ranks = np.where(self.keys[at] == keys, self.ranks[:, at], PROFILE_SIZE)
        # Ranks of a short text are stretched to those of a profile; what a profile lacks is out of place by the whole.
        own = np.arange(len(keys)) * (PROFILE_SIZE / len(keys)) * 0.5
        apart = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE, np.abs(ranks - own)).mean(1) / PROFILE_SIZE
        order = np.argsort(apart, kind="stable")
        first = float(apart[order[0]])
        second = float(apart[order[1]]) if len(order) > 1 else 1.0
        return self.languages[order[0]], second / (first + second) if first + second else 1.0, first

    def knows(self, text: str) -> bool:
        """Whether a text is in one of the languages; without any to compare with, whether it has letters."""
        if not self.languages:
            return bool(len(ngrams(text)[0]))
        lang, _, apart = self.place(text)
        size = max(int(np.searchsorted(LENGTHS, len(text), side="right")) - 1, 0)
        return lang != "und" and apart < self.limits[self.languages.index(lang), size]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            by.setdefault(lang, []).append(text)
        for lang, texts in by.items():
            keys, counts = ngrams("\n".join(texts))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                                             ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of the languages in ``lang`` from the texts labelled with them.

    Rows without a language or text are passed over. At most about ``SAMPLE_PER_LANGUAGE`` documents of
    each language are read, chosen by a hash of the text. Where a language has ``ENOUGH_TEXTS``, a fifth is kept out of
    the profile and sets the limits for foreign texts. Every language with a text is learned. Only the profiles and limits
    reach the driver.
    """
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    place, spared = F.pmod(F.xxhash64("text"), F.lit(1_000_000)), F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0
    # The first text that is not spared is always read: copies have equal hashes, so a language of few texts could miss the sample.
    known = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min(F.when(~spared, place)).alias("first"), F.min(place).alias("any")).collect()
    apart = F.lit(False)
    if known:
        sparing = {r["lang"]: r["n"] >= ENOUGH_TEXTS and r["first"] is not None for r in known}
        below = {r["lang"]: max(SAMPLE_PER_LANGUAGE * 1_000_000 // r["n"], (r["first"] if sparing[r["lang"]] else r["any"]) + 1) for r in known}
        limit, may = (F.create_map(*[F.lit(x) for pair in by.items() for x in pair])[F.col("lang")] for by in (below, sparing))
        rows, apart = rows.where(place < limit), spared & may
    grams = map_batches(rows.where(~apart), _count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = grams.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    found = ranked.where(F.col("rank") <= PROFILE_SIZE).select("lang", "gram", "rank").collect()
    languages = sorted({r["lang"] for r in found})
    keys = np.unique(np.array([r["gram"] for r in found], np.int64))
    ranks = np.full((len(languages), len(keys)), PROFILE_SIZE)
    for r in found:
        ranks[languages.index(r["lang"]), np.searchsorted(keys, r["gram"])] = r["rank"] - 1
    profiles = Profiles(languages, keys, ranks, np.full((len(languages), len(LENGTHS)), FOREIGN))
    return replace(profiles, limits=_limits(rows.where(apart), profiles)) if languages else profiles


def _limits(texts: DataFrame, profiles: Profiles) -> np.ndarray:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, i, profiles.place(text[:n])[2])
                     for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True)
                     for i, n in enumerate(LENGTHS.tolist()) if len(text) >= n]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.int32(), pa.float64()))],
                                             ["lang", "size", "apart"])

    spread = map_batches(texts, cut, "lang string, size int, apart double").groupBy("lang", "size").agg(
        F.percentile("apart", F.lit(0.5)).alias("half"), F.percentile("apart", F.lit(0.99)).alias("most"), F.count(F.lit(1)).alias("n"))
    limits = np.zeros_like(profiles.limits)
    for r in spread.where(F.col("n") >= LEAST_TEXTS).collect():
        if r["lang"] in profiles.languages:
            limits[profiles.languages.index(r["lang"]), r["size"]] = min(FOREIGN, r["most"] + max(MARGIN, r["most"] - r["half"]))
    # A short text may be as far off as a longer one. Lengths without enough texts get the widest limit of their language.
    limits = np.maximum.accumulate(limits[:, ::-1], axis=1)[:, ::-1]
    limits = np.where(limits > 0, limits, limits.max(1, keepdims=True))
    return np.where(limits > 0, limits, FOREIGN)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``displacement`` for every row of ``docs``.

    ``lang_pred`` is ``und``, with score 0, for a null text or one without letters. ``score`` is 0.5 where two
    languages are equally near and 1 where the text follows one profile exactly.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = [profiles.place(x.as_py() or "") for x in batch.column("text")]
            columns = [pa.array([p[i] for p in placed], t) for i, t in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "displacement"])

    return map_batches(docs.select("doc_id", "text"), read, "doc_id long, lang_pred string, score double, displacement double")


def in_known_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in one of the profiles' languages.

    Null texts, texts without letters, texts in other languages and gibberish go.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(profiles.knows(x.as_py() or "")) for x in batch.column("text")], pa.bool_()))

    return map_batches(docs, read, docs.schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that are labelled."""
    docs = documents(spark, folder)
    apart = held_out(F.col("doc_id"), 5, 0)
    found = identify(docs, learn_profiles(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "displacement")
