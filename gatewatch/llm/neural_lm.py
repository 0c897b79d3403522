"""Scoring texts with a log-bilinear language model.

The model predicts a word from the two before it: each context word adds a vector, and the product of the sum with
the vector of every word gives, normalised, the word's probability (Mnih and Hinton, 2007). It is trained by telling
true words from noise (noise-contrastive estimation), in several rounds: every task goes on from the same parameters on
its own part of the round's texts, and the tasks' parameters are averaged for the next round.

The network covers the most frequent words, and the rest in ``GROUPS`` classes by their last letters. Within its class a
word has its share of the class's tokens, counted over the whole training corpus with absolute discounting; what
the discount frees is the probability of an unknown word of the class. All probabilities of a position thus sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.language import held_out
from gatewatch.llm.staging import documents, lists, map_batches, stage
from gatewatch.llm.texts import LOWER, mix, raw, slices, span_hashes, word_spans

CLASSES, GROUPS = 1024, 32
FREQUENT = CLASSES - GROUPS
DIMENSIONS = 24
NOISE = 128
BATCH = 2048
RATE = 0.1
#: Each text is learned in one of so many rounds. In a round a task has about so many tokens at least, as an average of
#: networks that have seen little is worse than any that has seen it all.
ROUNDS, TASK_TOKENS = 4, 1 << 19
#: Most words whose counts are sent to every task (16 bytes each). Counts of all others are joined.
HEAD = 1 << 18
#: The end of a text, as a word.
END = 1
_BINS = 8


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each row followed by its end, and where each row's begin (one more for the end).

    A word is a hash whose lowest bits are its group: a number drawn from its last two bytes.
    """
    data, offsets = raw(texts)
    starts, stops, rows = word_spans(data, offsets)
    ending = LOWER[data[stops - 1]].astype(np.uint64) << np.uint64(8) | LOWER[data[np.maximum(stops - 2, starts)]]
    hashes = span_hashes(data, starts, stops) & ~np.uint64(GROUPS - 1) | mix(ending) % np.uint64(GROUPS)
    begins = rows + np.arange(len(rows))
    out = np.full(int(begins[-1]), END, np.uint64)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))] = hashes
    return out, begins


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, n = np.unique(np.concatenate([tokens(part.column("text"))[0] for part in slices(batch)] or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key among the sorted keys, -1 where it is missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _classes(vocabulary: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The place of each word in the vocabulary, or the class of its group."""
    at = _find(vocabulary, found)
    return np.where(at >= 0, at, FREQUENT + (found % np.uint64(GROUPS)).astype(np.int64))


def _context(classes: np.ndarray, begins: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the first and second token before each; before a text stands its end."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    first = begins[:-1]
    one[first] = two[first] = start
    second = first[np.diff(begins) > 1] + 1
    two[second] = start
    return one, two


class Network:
    """Vectors of context words (one table for each place) and of predicted words, with a bias in the last column."""

    def __init__(self, shares: np.ndarray):
        self.shares = shares
        self.table = np.random.default_rng(3).normal(0, 0.1, (3 * CLASSES, DIMENSIONS + 1)).astype(np.float32)
        self.table[:, -1] = 0
        self.table[2 * CLASSES:, -1] = np.log(shares)

    def predicted(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return self.table[one, :-1] + self.table[CLASSES + two, :-1]

    def log_probability(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Normalised natural log-probability of each target; each distinct context is normalised once."""
        pairs, where = np.unique(one * CLASSES + two, return_inverse=True)
        hidden = self.predicted(pairs // CLASSES, pairs % CLASSES)
        out, bias = self.table[2 * CLASSES:, :-1], self.table[2 * CLASSES:, -1]
        norm = np.empty(len(pairs), np.float32)
        for i in range(0, len(pairs), 4096):
            scores = hidden[i:i + 4096] @ out.T + bias
            top = scores.max(1)
            norm[i:i + 4096] = top + np.log(np.exp(scores - top[:, None]).sum(1))
        result = np.empty(len(target))
        for i in range(0, len(target), 1 << 18):
            s = slice(i, i + (1 << 18))
            result[s] = np.einsum("ij,ij->i", hidden[where[s]], out[target[s]]) + bias[target[s]] - norm[where[s]]
        return result

    def train(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, rng: np.random.Generator, seen: np.ndarray) -> None:
        """One pass over tokens in random order; ``seen`` holds the squared gradients so far (AdaGrad)."""
        order = rng.permutation(len(target))
        log_noise = np.log(NOISE * self.shares).astype(np.float32)
        width = DIMENSIONS + 1
        for i in range(0, len(order), BATCH):
            own = order[i:i + BATCH]
            a, b, t = one[own], CLASSES + two[own], target[own]
            noise = rng.choice(CLASSES, NOISE, p=self.shares)
            hidden = np.concatenate([self.table[a, :-1] + self.table[b, :-1], np.ones((len(own), 1), np.float32)], axis=1)
            out, other = self.table[2 * CLASSES + t], self.table[2 * CLASSES + noise]
            true = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, out) - log_noise[t]))
            false = -1 / (1 + np.exp(log_noise[noise] - hidden @ other.T))
            back = true[:, None] * out + false @ other
            back[:, -1] = 0
            rows = np.concatenate([a, b, 2 * CLASSES + t])
            values = np.concatenate([back, back, true[:, None] * hidden])
            slope = np.bincount((rows[:, None] * width + np.arange(width)).ravel(), values.ravel(), self.table.size).reshape(self.table.shape)
            np.add.at(slope, 2 * CLASSES + noise, false.T @ hidden)
            slope /= len(own)
            seen += slope**2
            self.table += (RATE * slope / np.sqrt(seen + 1e-10)).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``n``, its number of occurrences, over whole texts; the end of a text is a word."""
    return stage(map_batches(docs.select("text"), _count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")


def _head(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent words, at most ``HEAD``, with their counts, by hash; and the least count among them."""
    bins = counts.groupBy(F.floor(F.log2("n") * _BINS).alias("bin")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n"))
    least, room = 1 << 62, HEAD
    for r in bins.orderBy(F.desc("bin")).collect():
        room -= r["words"]
        if room < 0:
            break
        least = r["n"]
    found = counts.where(F.col("n") >= least).toArrow()
    keys, n = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order], least


def _trained(docs: DataFrame, total: int, vocabulary: np.ndarray, network: Network) -> Network:
    """The network after it has learned ``docs``, of ``total`` tokens. In averages, tasks count by the tokens they saw."""
    state = np.concatenate([network.table, np.zeros_like(network.table)], axis=1)  # parameters and their squared gradients
    width = network.table.shape[1]
    context = docs.sparkSession.sparkContext
    for turn in range(ROUNDS):
        sent = context.broadcast((vocabulary, network.shares, state))

        def train(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            keys, shares, begun = sent.value
            own = Network(shares)
            own.table, seen = begun[:, :width].copy(), begun[:, width:].astype(np.float64)
            rng, n = np.random.default_rng(5 + turn), 0
            start = int(_classes(keys, np.array([END], np.uint64))[0])
            for batch in (part for whole in batches for part in slices(whole)):
                found, begins = tokens(batch.column("text"))
                classes = _classes(keys, found)
                own.train(*_context(classes, begins, start), classes, rng, seen)
                n += len(found)
            ended = np.concatenate([own.table, seen.astype(np.float32)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(ended))), lists(pa.array(ended.ravel()), np.arange(len(ended) + 1) * 2 * width),
                 pa.array(np.full(len(ended), n))], ["place", "vector", "n"])

        texts = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn).select("text")
        parts = map_batches(texts.coalesce(max(total // (ROUNDS * TASK_TOKENS), 1)), train, "place long, vector array<float>, n long").where("n > 0")
        means = [(F.sum(F.col("vector")[i] * F.col("n")) / F.sum("n")).alias(f"v{i}") for i in range(2 * width)]
        found = parts.groupBy("place").agg(*means).toArrow()
        if found.num_rows:
            state[found.column(0).to_numpy()] = np.stack([found.column(i + 1).to_numpy() for i in range(2 * width)], axis=1)
        sent.unpersist()
    out = Network(network.shares)
    out.table = np.ascontiguousarray(state[:, :width])
    return out


def language_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model learned from ``training``.

    Returns for every row ``doc_id``; ``n_tokens``, its words and its end; ``n_known``, those that occur in training;
    ``train_tokens``; ``base_score``, the sum under add-one smoothed word frequencies; and ``score``, the sum under the model. A null
    text is empty: it has its end alone. Without training texts all words are unknown.
    """
    counts = count_words(training)
    total, kinds = (int(x or 0) for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    keys, n, least = _head(counts)
    frequent = np.sort(np.lexsort((keys, -n, keys != END))[:FREQUENT])
    vocabulary = keys[frequent]  # a frequent word's class is its place here
    # Tokens and distinct words of each group, without those that have a class of their own.
    size, kind = np.zeros(GROUPS), np.zeros(GROUPS)
    for r in counts.groupBy(F.col("word").bitwiseAND(GROUPS - 1).alias("g")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k")).collect():
        size[r["g"]], kind[r["g"]] = r["n"], r["k"]
    group = (vocabulary % np.uint64(GROUPS)).astype(np.int64)
    size -= np.bincount(group, n[frequent], GROUPS)
    kind -= np.bincount(group, minlength=GROUPS)
    once, twice = (counts.where(F.col("n") == k).count() for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    unknown, size = np.log10((discount * kind + 1) / (size + 1)), size + 1
    shares = np.full(CLASSES, 1e-9)
    shares[:len(frequent)] += n[frequent] / max(total, 1)
    shares[FREQUENT:] += size / max(total, 1)
    network = _trained(training, total, vocabulary, Network(shares / shares.sum()))
    sent = docs.sparkSession.sparkContext.broadcast((keys, n, vocabulary, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, vocabulary, own = sent.value
        start = int(_classes(vocabulary, np.array([END], np.uint64))[0])
        for batch in (part for whole in batches for part in slices(whole)):
            found, begins = tokens(batch.column("text"))
            at = _find(keys, found)
            known = at >= 0
            count = np.where(known, n[at] if len(n) else 0, 0)
            classes = _classes(vocabulary, found)
            model = own.log_probability(*_context(classes, begins, start), classes) / np.log(10)
            share = np.maximum(count - discount, 0.1) / size[np.maximum(classes - FREQUENT, 0)]
            model += np.where(known & (classes >= FREQUENT), np.log10(share), 0)
            sums = [np.add.reduceat(x, begins[:-1]) for x in (known.astype(np.int64), np.log10(count + 1.0), model)]
            left = np.concatenate([[0], np.cumsum(~known)])[begins]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(begins)), *map(pa.array, sums), lists(pa.array(found[~known].view(np.int64)), left)],
                ["doc_id", "n_tokens", "known", "base", "model", "others"])

    scored = map_batches(docs.select("doc_id", "text"), score,
                         "doc_id long, n_tokens long, known long, base double, model double, others array<long>")
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    # Words outside the head are looked up by a join.
    others = scored.select("row", F.explode("others").alias("word")).join(counts.where(F.col("n") < least), "word", "left")
    sizes, unknowns = (F.array(*(F.lit(float(x)) for x in values))[F.col("word").bitwiseAND(GROUPS - 1)] for values in (size, unknown))
    others = others.groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("more_base"),
        F.sum(F.when(F.col("n").isNull(), unknowns).otherwise(F.log10((F.col("n") - discount) / sizes))).alias("more_model"))
    scored = scored.drop("others").join(others, "row", "left").na.fill(0, ["more", "more_base", "more_model"])
    return scored.select("doc_id", "n_tokens", (F.col("known") + F.col("more")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("base") + F.col("more_base") - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
                         (F.col("model") + F.col("more_model")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, under a model learned from six sevenths of them."""
    docs = documents(spark, folder)
    apart = held_out(F.col("doc_id"), 7, 2)
    found = language_scores(docs, docs.where(~apart))
    return found.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
