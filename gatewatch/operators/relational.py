"""Sorting, limits, unions, connected inputs and de-duplication."""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_n(df: DataFrame, n: int, order: list[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a per-partition top-n, then a merge of those)."""
    return df.orderBy(*order).limit(n)


def sort_partitions(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort inside each partition only; no shuffle and no order between partitions."""
    return df.sortWithinPartitions(*cols)


#: Hash groups of keys for each partition: with so many, two large keys seldom share one.
GROUPS_PER_PARTITION = 256


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Place rows in ``n`` partitions of about equal size so that equal keys share one partition.

    Keys are hashed into groups, whose rows are counted first. The largest groups are placed first, each in the partition
    with the fewest rows so far, so none holds much more than its share or the largest key. A stream can't be
    counted ahead; its keys are placed by their hash alone.
    """
    if df.isStreaming:
        return df.repartition(n, *keys)
    group = F.pmod(F.xxhash64(*keys), F.lit(n * GROUPS_PER_PARTITION)).cast("int")
    sizes = sorted(df.groupBy(group.alias("group")).count().collect(), key=lambda r: (-r["count"], r["group"]))
    filled, place = [(0, p) for p in range(n)], []
    for row in sizes:
        rows, p = heapq.heappop(filled)
        place.append((row["group"], p))
        heapq.heappush(filled, (rows + row["count"], p))
    places = df.sparkSession.createDataFrame(place, "_group int, _partition int")
    placed = df.withColumn("_group", group).join(F.broadcast(places), "_group", "left")
    return placed.repartitionById(n, F.coalesce("_partition", F.lit(0))).select(*df.columns)


def with_partition_id(df: DataFrame, out: str = "partition_id") -> DataFrame:
    return df.withColumn(out, F.spark_partition_id())


def union_all(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Merge inputs by column name, keeping every row; works on streams too."""
    result = frames[0]
    for other in frames[1:]:
        result = result.unionByName(other, allowMissingColumns=allow_missing)
    return result


def tagged_union(inputs: dict[str, DataFrame], tag: str = "feed") -> DataFrame:
    """Union inputs of one shape, adding a column naming the input each row came from."""
    return union_all(*[df.select(F.lit(name).alias(tag), *df.columns) for name, df in inputs.items()])


def connect(left: DataFrame, right: DataFrame,
            map_left: Callable[[DataFrame], DataFrame], map_right: Callable[[DataFrame], DataFrame],
            side: str = "side", left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Handle two differently shaped inputs together: one mapping each, then one output.

    Each mapping may return zero or more rows per input row (a flat map). Columns a
    side lacks are null. No key is matched between the sides.
    """
    a = map_left(left)
    b = map_right(right)
    a = a.select(F.lit(left_name).alias(side), *a.columns)
    b = b.select(F.lit(right_name).alias(side), *b.columns)
    return a.unionByName(b, allowMissingColumns=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls and NaN equals NaN."""
    return df.distinct()


def drop_repeats(df: DataFrame, key: list[str]) -> DataFrame:
    """Pass each key once. On a stream the state store keeps every key seen, so neither a late
    first delivery is lost nor a late repeat passed."""
    return df.dropDuplicates(key)
