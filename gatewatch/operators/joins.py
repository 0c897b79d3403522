"""Lookups and joins of facts against a code table.

A lookup side is broadcast only after its size is proven: ``bounded`` counts at
most ``max_rows + 1`` of its rows and returns a broadcast hint only when the
count fits. Otherwise the join is left to Spark's planner (sort-merge join, with
adaptive execution splitting skewed keys). Code keys are heavily skewed (a few
codes cover most rows), so the broadcast path also avoids a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default largest lookup, in rows, that is sent whole to every executor.
MAX_BROADCAST_ROWS = 1_000_000
# The label given when a lookup misses (U+00D7).
MISS = "×"


def bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(df with a broadcast hint, True)`` when it has at most ``max_rows`` rows, else ``(df, False)``."""
    if df.isStreaming:
        return df, False
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def latest_per_key(dim: DataFrame, key: str, order: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order`` (the last entry wins)."""
    picked = F.max_by(F.struct(*value_cols), F.col(order)).alias("_v")
    return dim.groupBy(key).agg(picked).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def join_inner(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner equi-join; a key listed twice gives two rows, a null key none."""
    side, _ = bounded(dim, max_rows)
    return facts.join(side, facts[fact_key] == side[dim_key], "inner")


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, value: str,
           out: str, default: str = MISS, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left lookup of one value per key (``dim`` must be unique on ``dim_key``); a miss gives ``default``."""
    side, _ = bounded(dim.select(F.col(dim_key).alias("_lk"), F.col(value).alias("_lv")), max_rows)
    joined = facts.join(side, facts[fact_key] == side["_lk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")


def join_outer(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str,
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left, right or full outer equi-join with the small side broadcast.

    A broadcast join cannot keep unmatched rows of the broadcast side, so the
    right and full forms add those rows from an anti-join against the distinct
    fact keys (a partial aggregation, never a shuffle of the facts themselves).
    """
    how = {"left_outer": "left", "right_outer": "right", "outer": "full", "full_outer": "full"}.get(how, how)
    side, small = bounded(dim, max_rows)
    if not small or how == "left":
        return facts.join(side, facts[fact_key] == side[dim_key], how)
    matched = facts.join(side, facts[fact_key] == side[dim_key], "left" if how == "full" else "inner")
    keys = facts.select(F.col(fact_key).alias("_fk")).filter(F.col("_fk").isNotNull()).distinct()
    unmatched = dim.join(keys, dim[dim_key] == keys["_fk"], "left_anti")
    fact_nulls = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in facts.columns]
    return matched.unionByName(unmatched.select(*fact_nulls, *dim.columns))


def join_cross(facts: DataFrame, dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every pair of a fact row and a lookup row; the lookup must be small and is broadcast.

    The output is ``|facts| x |dim|`` by definition, so the lookup's bound is
    checked and a large one is refused rather than planned as a cartesian shuffle.
    """
    side, small = bounded(dim, max_rows)
    if not small:
        raise ValueError(f"cross join side exceeds {max_rows} rows")
    return facts.crossJoin(side)


def lookup_as_of(facts: DataFrame, updates: DataFrame, key: str, order: str, value: str,
                 out: str, default: str = MISS, n_buckets: int | None = None,
                 update_key: str | None = None) -> DataFrame:
    """Label each fact with the latest update of its key at or before the fact's ``order``.

    An update with the same order value applies. A null update value overrides
    earlier ones and yields ``default``. Facts and updates are merged into one
    ordered scan per key, cut into order ranges so that a hot key is spread over
    many tasks; each range starts from the last update of the earlier ranges.
    """
    from gatewatch.operators.ordered import add_order_buckets, carry_in

    upd = updates.select(F.col(update_key or key).alias("_k"), F.col(order).alias("_o"), F.lit(0).alias("_kind"),
                         F.struct(F.col(order).alias("o"), F.col(value).alias("v")).alias("_u"))
    fact_cols = facts.columns
    fk = facts.select(F.col(key).alias("_k"), F.col(order).alias("_o"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(upd.schema["_u"].dataType).alias("_u"),
                      F.struct(*fact_cols).alias("_row"))
    merged = upd.withColumn("_row", F.lit(None).cast(fk.schema["_row"].dataType)).unionByName(fk)
    merged = merged.filter(F.col("_k").isNotNull())
    bucketed = add_order_buckets(merged, "_o", n_buckets)
    from pyspark.sql import Window
    w = (Window.partitionBy("_k", "_bucket").orderBy("_o", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumn("_local", F.max("_u").over(w)).filter(F.col("_kind") == 1)
    carries = carry_in(bucketed, ["_k"], {"_prev": (F.max("_u"), "max")})
    joined = local.join(carries, ["_k", "_bucket"], "left")
    latest = F.greatest(F.col("_local"), F.col("_prev"))
    keyed = joined.select("_row.*", F.coalesce(latest["v"], F.lit(default)).alias(out))
    missing = facts.filter(F.col(key).isNull()).withColumn(out, F.lit(default))
    return keyed.unionByName(missing)
