"""Skew-proof ordered scans: running aggregates and "previous row" per key.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a device holding a third of all readings would serialize a third of
the job. Instead the order column is cut into ranges of about equally many rows ("buckets"):

1. Each (key, bucket) is scanned by its own window task in order.
2. A per-(key, bucket) summary is computed with partial aggregation; a window
   over the summary (at most ``n_buckets`` rows per key) gives, for every
   bucket, the total of all earlier buckets of that key (the carry-in).
3. The carry-in is joined back on (key, bucket) — the side already partitioned by
   those columns is not shuffled again — and combined with the in-bucket value.

Sums and counts add, extremes take ``greatest``/``least``, and "last value"
takes the maximum of a struct led by the order column. The result equals the
single-window scan for any ``n_buckets``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def default_buckets(df: DataFrame) -> int:
    """Enough ranges that a key holding most rows still spreads over every shuffle
    partition, and at least two per input split, so that one (key, range) holds no
    more than about half a split of input even if one key held every row."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    splits = df.rdd.getNumPartitions()
    return max(64, 4 * parts, 2 * splits)


def add_order_buckets(df: DataFrame, order: str, n_buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: the index of ``order``'s range among at most ``n_buckets`` with about equally many rows.

    The bounds are approximate quantiles from one aggregate over the order column alone, so outlying
    values and gaps leave the ranges even. Buckets are monotone in ``order``, so all rows of one order value share one.
    """
    n = n_buckets or default_buckets(df)
    value = F.col(order).cast("long")
    cuts = df.agg(F.percentile_approx(value, [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else None
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    cuts = sorted(set(cuts))
    # Binary search for the number of bounds below the value; the last bound is repeated up to a power of two.
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    bounds = F.lit(cuts + [cuts[-1]] * (2 * steps[0] - 1 - len(cuts)))
    below = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: at + F.when(F.get(bounds, at + step - 1) < value, step).otherwise(0))
    return df.withColumn(BUCKET, F.coalesce(below, F.lit(0)).cast("long"))


def add_key_range_buckets(df: DataFrame, keys: list[str], order: str, rows_per_bucket: int,
                          max_keys_broadcast: int = 1_000_000) -> DataFrame:
    """Add ``_bucket``: ranges of ``order`` sized per key so each holds about ``rows_per_bucket`` rows.

    A key with few rows stays whole; a hot key is cut into as many equal-width
    ranges as its row count needs. The per-key bounds (one row per key) are
    computed with partial aggregation and joined back, broadcast when their
    count is within ``max_keys_broadcast``.
    """
    from gatewatch.operators.joins import bounded
    from gatewatch.session import shared_dir

    stats = df.groupBy(*keys).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"),
                                  F.count(F.lit(1)).alias("_n"))
    # Width of each of the key's ceil(n / rows_per_bucket) ranges, in exact integer arithmetic.
    width = F.expr(f"(CAST(_hi AS BIGINT) - CAST(_lo AS BIGINT)) div CAST(ceil(_n / {int(rows_per_bucket)}) AS BIGINT) + 1")
    stats = stats.select(*keys, F.col("_lo").cast("long").alias("_lo"), width.alias("_w"))
    # Written once to the shared checkpoint folder: the size check and the join both read it.
    shared_dir(df.sparkSession)
    stats = stats.checkpoint(eager=True)
    side, _ = bounded(stats, max_keys_broadcast)
    joined = df.join(side, keys, "inner")
    bucket = F.expr(f"(CAST(`{order}` AS BIGINT) - _lo) div _w")
    return joined.withColumn(BUCKET, bucket).drop("_lo", "_w")


def carry_in(bucketed: DataFrame, keys: list[str], aggs: dict[str, tuple[Column, str]]) -> DataFrame:
    """Per (key, bucket), each aggregate over all *earlier* buckets of the key.

    ``aggs`` maps an output name to ``(per-bucket aggregate, combine)``, where
    combine is ``sum``, ``max``, ``min`` or ``last`` (the value of the latest earlier
    bucket that has one). Buckets with no earlier bucket get null.
    """
    summary = bucketed.groupBy(*keys, BUCKET).agg(*[a.alias(name) for name, (a, _) in aggs.items()])
    earlier = (Window.partitionBy(*keys).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    combine = {"sum": F.sum, "max": F.max, "min": F.min,
               "last": lambda c: F.last(c, ignorenulls=True)}
    return summary.select(*keys, BUCKET,
                          *[combine[how](F.col(name)).over(earlier).alias(name)
                            for name, (_, how) in aggs.items()])


def running(keys: list[str], order: list[str]) -> Window:
    """The in-bucket running frame: rows from the start of the (key, bucket) to this row."""
    return (Window.partitionBy(*keys, BUCKET).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def in_bucket(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys, BUCKET).orderBy(*order)


def positions(df: DataFrame, keys: list[str], order: list[str], out: str = "position", n_buckets: int | None = None,
              values: list[Column] | None = None, nearby: dict[str, tuple[Column, int, int]] | None = None) -> DataFrame:
    """Number the rows of each key 1, 2, 3, ... in ``order`` (ties numbered consecutively).

    ``values`` replace the columns besides ``keys`` and ``order``; they are made after the shuffle, which carries only the columns they
    come from. ``nearby`` maps an output name to ``(aggregate, first, last)``: an aggregate over the rows from ``first`` to ``last`` around
    each row (0 is the row itself, earlier ones are negative), as far as they are in its own bucket.
    """
    b = add_order_buckets(df, order[0], n_buckets)
    dealt = b.repartition(*keys, BUCKET)
    if values:
        dealt = dealt.select(*keys, *order, BUCKET, *values)
    rows = in_bucket(keys, order)
    frames = {name: agg.over(rows.rowsBetween(first, last)) for name, (agg, first, last) in (nearby or {}).items()}
    local = dealt.withColumns({"_n": F.row_number().over(rows), **frames})
    carries = carry_in(b, keys, {"_before": (F.count(F.lit(1)), "sum")})
    return (local.join(carries, keys + [BUCKET], "left")
            .withColumn(out, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_n")).cast("long"))
            .drop("_n", "_before", BUCKET))


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   out: str = "previous", n_buckets: int | None = None) -> DataFrame:
    """Add the ``value`` of the key's preceding row in ``order`` (null for its first row).

    ``value`` must not be null on the rows scanned.
    """
    b = add_order_buckets(df, order[0], n_buckets)
    local = b.withColumn("_lag", F.lag(value).over(in_bucket(keys, order)))
    if len(order) == 1:
        # One order column: the bucket's last value with a hash-aggregatable max_by.
        last = F.max_by(F.col(value), F.col(order[0]))
    else:
        last = F.max(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v")))["_v"]
    carries = carry_in(b, keys, {"_last": (last, "last")})
    return (local.join(carries, keys + [BUCKET], "left")
            .withColumn(out, F.coalesce(F.col("_lag"), F.col("_last")))
            .drop("_lag", "_last", BUCKET))


def running_aggregates(df: DataFrame, keys: list[str], order: list[str],
                       aggs: dict[str, tuple[str | Column, str]],
                       n_buckets: int | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``, one value per row.

    ``aggs`` maps an output column to ``(input column, kind)`` with kind one of
    ``sum``, ``count`` (non-null values), ``max``, ``min``, ``rows`` (row number)
    or ``first`` (the value at the key's first row; use a struct for several).
    Null inputs are skipped, as in SQL aggregates.
    """
    b = add_order_buckets(df, order[0], n_buckets)
    w = running(keys, order)
    local_exprs, carry_specs = [], {}
    for name, (col, kind) in aggs.items():
        c = F.col(col) if isinstance(col, str) else col
        if kind == "sum":
            local_exprs.append(F.sum(c).over(w).alias(f"_l_{name}"))
            carry_specs[f"_c_{name}"] = (F.sum(c), "sum")
        elif kind in ("count", "rows"):
            counted = F.lit(1) if kind == "rows" else c
            local_exprs.append(F.count(counted).over(w).alias(f"_l_{name}"))
            carry_specs[f"_c_{name}"] = (F.count(counted), "sum")
        elif kind in ("max", "min"):
            fn = F.max if kind == "max" else F.min
            local_exprs.append(fn(c).over(w).alias(f"_l_{name}"))
            carry_specs[f"_c_{name}"] = (fn(c), kind)
        elif kind == "first":
            ordered = F.struct(*[F.col(o) for o in order], c.alias("_v"))
            local_exprs.append(F.min(ordered).over(w).alias(f"_l_{name}"))
            carry_specs[f"_c_{name}"] = (F.min(ordered), "min")
        else:
            raise ValueError(f"unknown running aggregate kind: {kind}")
    local = b.select("*", *local_exprs)
    carries = carry_in(b, keys, carry_specs)
    joined = local.join(carries, keys + [BUCKET], "left")
    outputs = []
    for name, (_, kind) in aggs.items():
        lc, cc = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind in ("sum",):
            value = F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(
                F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0)))
        elif kind in ("count", "rows"):
            value = (lc + F.coalesce(cc, F.lit(0))).cast("long")
        elif kind == "max":
            value = F.greatest(lc, cc)
        elif kind == "min":
            value = F.least(lc, cc)
        else:
            value = F.least(lc, cc)["_v"]
        outputs.append(value.alias(name))
    helper = [c for c in joined.columns if c.startswith("_l_") or c.startswith("_c_")] + [BUCKET]
    return joined.select(*[c for c in joined.columns if c not in helper], *outputs)
