"""Lines repeated across documents, exactly or nearly.

A line is the set of its character shingles. MinHash signatures, cut into bands, bring similar lines together; their
exact Jaccard similarity decides; union-find makes groups, and one line of each group stays. Lines too short to have a
shingle are grouped where they are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.linking import groups
from gatewatch.llm.staging import documents, lists, map_batches, stage
from gatewatch.llm.texts import LOWER, distinct, mix, raw, slices, span_hashes

#: Bytes of a shingle. In UTF-8 that is so many Latin characters, and fewer of other scripts.
SHINGLE = 8
PERCENT = 80
#: A pair at the similarity limit shares a band with a probability of 99 %, one of nine tenths almost surely.
BANDS, BAND_ROWS = 12, 5
#: Groups of shingles of which is kept whether their counts are odd: two lines differ in at least as many shingles as parities.
#: With so many, lines of up to some thousand bytes that are not quite similar are told apart.
PARITIES = 2048

_LANES = 4 * -(-BANDS * BAND_ROWS // 4)
_FACTORS = np.random.default_rng(11).integers(1, 2**63, _LANES // 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles hashed at once, and parts in which they are: the hash values of a part stay in a core's cache.
_AT_ONCE, _FOLDS = 1 << 14, 4


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line, and where each row's lines begin. Every row has at least one."""
    low, high = int(offsets[0]), int(offsets[-1])
    breaks = np.flatnonzero(data[low:high] == 10) + low
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    stops = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    rows = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    return starts, stops, rows


def _shingles(data: np.ndarray) -> np.ndarray:
    """Hash of the shingle that begins at each byte; A-Z count as a-z."""
    out = np.empty(max(len(data) - SHINGLE + 1, 0), np.uint64)
    for i in range(0, len(out), _AT_ONCE):
        part = out[i:i + _AT_ONCE]
        text = LOWER[data[i:i + len(part) + SHINGLE - 1]]
        for k in range(min(SHINGLE, len(part))):
            # From byte k on, every eighth shingle: they lie side by side, so the bytes are read as numbers as they are.
            own = part[k::SHINGLE]
            own[:] = text[k:k + len(own) * SHINGLE].view(np.uint64)
        part[:] = mix(part)
    return out


def signature(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Band keys of the shingle sets that begin at ``begins`` (one more for the end); none is empty."""
    out = np.full((len(begins) - 1, _LANES // 4, 4), 0xFFFF, np.uint16)
    i = 0
    while i < len(out):
        j = max(i + 1, int(np.searchsorted(begins, begins[i] + _AT_ONCE, side="right")) - 1)
        for low in range(int(begins[i]), int(begins[j]), _AT_ONCE) if j == i + 1 else (int(begins[i]),):
            cuts = np.array([low, min(low + _AT_ONCE, int(begins[j]))]) if j == i + 1 else begins[i:j + 1]
            out[i:j] = np.minimum(out[i:j], _least(hashes, cuts))
        i = j
    bands = out.reshape(-1, _LANES)[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for r in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, r])
    return key


def _least(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The smallest hash values of each set. Sets are folded first, so that most values are compared in long runs."""
    sizes = -(-np.diff(begins) // _FOLDS)
    cuts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(begins[:-1] - cuts, sizes)
    last, step = np.repeat(begins[1:] - 1, sizes), np.repeat(sizes, sizes)
    out = mix_lanes(hashes[at])
    for _ in range(1, _FOLDS):
        at = np.minimum(at + step, last)  # a value compared twice does no harm
        np.minimum(out, mix_lanes(hashes[at]), out=out)
    return np.minimum.reduceat(out, cuts, axis=0)


def mix_lanes(hashes: np.ndarray) -> np.ndarray:
    """Each 64-bit product gives four 16-bit hash values: an array by hash, factor and value.

    In memory the products of one factor lie side by side, so all steps run over long rows.
    """
    product = _FACTORS[:, None] * hashes
    product ^= product >> np.uint64(32)
    return product.view(np.uint16).reshape(len(_FACTORS), len(hashes), 4).transpose(1, 0, 2)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its lines' names, with null for those left alone, and for each line with shingles its band keys."""
    for batch in (part for whole in batches for part in slices(whole, most=1 << 20)):
        data, offsets = raw(batch.column("text"))
        starts, stops, rows = _lines(data, offsets)
        names = span_hashes(data, starts, stops).view(np.int64)
        long = stops - starts >= SHINGLE
        base = int(offsets[0])
        inked = np.concatenate([[0], np.cumsum(data[base:int(offsets[-1])] > 32)])
        blank = ~long & (inked[stops - base] == inked[starts - base])
        hashes = _shingles(data[base:int(offsets[-1])])
        own = np.flatnonzero(long)
        sizes = stops[own] - starts[own] - SHINGLE + 1
        begins = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts[own] - base - begins[:-1], sizes) + np.arange(begins[-1])
        keys = signature(hashes[at], begins).view(np.int64) if len(own) else np.zeros((0, BANDS), np.int64)
        count = np.concatenate([[0], np.cumsum(long)])[rows]
        struct = pa.StructArray.from_arrays(
            [pa.array(names[own]), lists(pa.array(keys.ravel()), np.arange(len(own) + 1) * BANDS)], ["node", "keys"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), lists(pa.array(names, mask=blank), rows), lists(struct, count)],
            ["doc_id", "row", "names", "lines"])


def _texts(wanted: np.ndarray):
    """The bytes of the lines that may be wanted, by a bitmap of their names. They take an eighth of the room of the shingles."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            data, offsets = raw(batch.column("text"))
            starts, stops, _ = _lines(data, offsets)
            keep = stops - starts >= SHINGLE
            starts, stops = starts[keep], stops[keep]
            names, first = np.unique(span_hashes(data, starts, stops), return_index=True)
            bit = names % np.uint64(len(wanted) * 8)
            some = (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            found = [data[a:b].tobytes() for a, b in zip(starts[first[some]].tolist(), stops[first[some]].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(names[some].view(np.int64)), pa.array(found, pa.binary())], ["node", "items"])
    return read


def line_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each line, sorted. Many lines are hashed at once, as most are short."""
    column = column.cast(pa.large_binary())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _AT_ONCE, side="right")) - 1)
        own = offsets[start:end + 1] - offsets[start]
        hashes = _shingles(np.frombuffer(data, np.uint8)[offsets[start]:offsets[end]])
        yield from distinct(hashes, own[:-1], np.maximum(own[1:] - SHINGLE + 1, own[:-1]))
        start = end


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of distinct shingles and parities of each line."""
    for batch in batches:
        sets = list(line_sets(batch.column("items")))
        odd = [np.packbits(np.bincount((x % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES).astype(np.uint8) & 1) for x in sets]
        odd = np.concatenate([np.zeros(0, np.uint8), *odd]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([len(x) for x in sets], pa.int32()),
                                          lists(pa.array(odd), np.arange(len(sets) + 1) * (PARITIES // 64))], ["node", "n", "odd"])


BITMAP_BYTES = 8 << 20


def _bitmap(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for each node: it never lacks one, and lets few others through."""
    # The modulus is a power of two, so signed and unsigned names agree. Bitmap functions count from 1.
    place = F.pmod(F.col("node"), F.lit(BITMAP_BYTES * 8)) + 1
    bits = nodes.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    out = np.zeros(BITMAP_BYTES, np.uint8)
    for r in bits.collect():
        out[(r["bucket"] - 1) * 4096:r["bucket"] * 4096] |= np.frombuffer(bytes(r["bits"]), np.uint8)
    return out


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that repeat one elsewhere, exactly or with a similarity of ``PERCENT`` % or more.

    Returns ``doc_id``, ``row`` (a hash of id and text), ``n_lines`` and ``repeated``, the numbers from 0 of the lines to drop.
    Of each group the line stays that comes first by ``doc_id``, ``row`` and number. Lines under ``SHINGLE`` bytes repeat others
    only exactly, but for A-Z and a-z; blank ones among them part paragraphs and stay. A null text is one empty line. Rows repeated
    with id and text get the same answer each.
    """
    own = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    read = stage(map_batches(own, _read, "doc_id long, row long, names array<long>, "
                             "lines array<struct<node: long, keys: array<long>>>"), "lines")
    nodes = read.select(F.explode("lines").alias("l")).select("l.node", "l.keys")

    def fetch(wanted: DataFrame) -> DataFrame:
        wanted = stage(wanted, "wanted")
        texts = map_batches(docs.select("text"), _texts(_bitmap(wanted)), "node long, items binary")
        return texts.join(wanted, "node", "left_semi").dropDuplicates(["node"])

    def outline(texts: DataFrame) -> DataFrame:
        return map_batches(texts, _outlines, "node long, n int, odd array<long>").select(
            "node", F.struct("n", *(F.col("odd")[i].alias(f"odd{i}") for i in range(PARITIES // 64))).alias("profile"))

    def close(p: Column, q: Column) -> Column:
        apart = sum((F.bit_count(p[f"odd{i}"].bitwiseXOR(q[f"odd{i}"])) for i in range(PARITIES // 64)), F.lit(0))
        return ((F.least(p["n"], q["n"]) * 100 >= F.greatest(p["n"], q["n"]) * PERCENT)
                & (apart * (100 + PERCENT) <= (p["n"] + q["n"]) * (100 - PERCENT)))

    linked = groups(nodes, fetch, PERCENT, close, outline=outline, read=line_sets)
    lines = read.select("doc_id", "row", F.posexplode("names").alias("line", "node")).where("node IS NOT NULL")
    placed = lines.join(linked, "node", "left").select("doc_id", "row", "line", F.coalesce("component", "node").alias("group"))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "line")
    several = placed.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    gone = placed.join(stage(several.select("group", "first"), "groups"), "group").where(
        (F.col("row") != F.col("first.row")) | (F.col("line") != F.col("first.line")))
    gone = gone.groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("repeated"))
    none = F.array().cast("array<int>")
    return read.select("doc_id", "row", F.size("names").alias("n_lines")).join(gone, "row", "left").select(
        "doc_id", "row", "n_lines", F.coalesce("repeated", none).alias("repeated"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs``, all columns and rows, with the repeated lines taken out of ``text``."""
    gone = stage(repeated_lines(docs).where(F.size("repeated") > 0).select("row", "repeated").distinct(), "repeated")
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(gone, "row", "left")
    rest = F.filter(F.split("doc.text", "\n", -1), lambda x, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(F.array_join(rest, "\n"))
    return whole.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of lines, and which of them repeat a line elsewhere."""
    return repeated_lines(documents(spark, folder)).drop("row")
