"""Running aggregates that emit one row per input row, in arrival order.

All of them go through :mod:`gatewatch.operators.ordered`, so a key that holds
most rows (a hot device, the most frequent word, one of two classes) is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.functions.text import words
from gatewatch.operators.ordered import running_aggregates


def tokenize(df: DataFrame, line: str = "line", keep: list[str] | None = None,
             position: str = "position", word: str = "word") -> DataFrame:
    """One row per non-empty whitespace-separated token with its 1-based position in the line."""
    keep = keep if keep is not None else [c for c in df.columns if c != line]
    return df.select(*keep, F.posexplode(words(line)).alias("_p", word)) \
             .select(*keep, (F.col("_p") + 1).cast("int").alias(position), word)


def word_count(df: DataFrame, line: str = "line", word: str = "word", count: str = "count") -> DataFrame:
    """Occurrences of each word over all lines (partial counts before the shuffle)."""
    return (df.select(F.explode(words(line)).alias(word))
              .groupBy(word).agg(F.count(F.lit(1)).alias(count)))


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str = "running_count",
                  n_buckets: int | None = None) -> DataFrame:
    """Rows of the same key at or before each row, in ``order``; ties take consecutive counts."""
    return running_aggregates(df, keys, order, {out: (F.lit(1), "rows")}, n_buckets)


def running_class_count(df: DataFrame, temp: str = "temperature", order: str = "seq",
                        n_buckets: int | None = None) -> DataFrame:
    """Running counts of normal and abnormal readings, one row per reading."""
    classed = df.select(order, band.verdict(temp).alias("class"))
    counted = running_count(classed, ["class"], [order], "running_count", n_buckets)
    return counted.select(order, "class", "running_count")


def running_extreme_per_device(df: DataFrame, kind: str, out: str, device: str = "device_id",
                               temp: str = "temperature", order: str = "seq",
                               carried: tuple[str, ...] = ("name", "ts", "location"),
                               n_buckets: int | None = None) -> DataFrame:
    """Highest (``kind='max'``) or lowest temperature so far per device, ignoring null and NaN.

    The carried fields stay those of the device's first reading.
    """
    src = df.select(order, device, band.usable_or_null(temp).alias("_t"),
                    F.struct(*carried).alias("_first_src"))
    result = running_aggregates(src, [device], [order],
                                {out: ("_t", kind), "_first": ("_first_src", "first")}, n_buckets)
    return result.select(order, device, out, *[F.col(f"_first.{c}").alias(c) for c in carried])


def running_reduce_per_device(df: DataFrame, device: str = "device_id", temp: str = "temperature",
                              order: str = "seq", n_buckets: int | None = None) -> DataFrame:
    """Pairwise fold per device: highest temperature and earliest ts so far, with name and
    location blanked; the device's first reading passes unchanged."""
    src = df.select(order, device, temp, "name", "ts", "location",
                    band.usable_or_null(temp).alias("_t"))
    result = running_aggregates(src, [device], [order],
                                {"_max": ("_t", "max"), "_min_ts": ("ts", "min"), "_n": ("_t", "rows")},
                                n_buckets)
    first = F.col("_n") == 1
    return result.select(
        order, device,
        F.when(first, F.col(temp)).otherwise(F.col("_max")).alias(temp),
        F.when(first, F.col("name")).otherwise(F.lit("")).alias("name"),
        F.when(first, F.col("ts")).otherwise(F.col("_min_ts")).alias("ts"),
        F.when(first, F.col("location")).otherwise(F.lit("")).alias("location"),
    )


def running_word_count(df: DataFrame, line: str = "line", line_id: str = "line_id",
                       n_buckets: int | None = None) -> DataFrame:
    """Running count per word in (line_id, position) order, one row per token."""
    tokens = tokenize(df.select(line_id, line), line, [line_id])
    return running_count(tokens, ["word"], [line_id, "position"], "running_count", n_buckets)


def weighted_index(df: DataFrame, document: str, line: str = "line") -> DataFrame:
    """For each document and word in it, ``occurrences`` and ``weight``: occurrences x ln(documents / documents with the word).

    Documents without a word do not count.
    """
    counts = tokenize(df, line, [document]).groupBy(document, "word").agg(F.count(F.lit(1)).alias("occurrences"))
    documents = counts.agg(F.countDistinct(document)).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_spread"))
    weight = F.col("occurrences") * F.log(F.lit(float(documents)) / F.col("_spread"))
    return counts.join(spread, "word").select(document, "word", "occurrences", weight.alias("weight"))
