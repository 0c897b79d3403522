"""User-written functions: predicates, per-task rich functions and pairwise reducers.

Built-in operators use Column expressions; these wrappers carry a caller's own
logic and run it in Arrow batches (``pandas_udf``, ``mapInPandas``,
``applyInPandas``), never one row per Python call from the JVM.

A :class:`RichFunction` is copied to every task: ``open`` runs once per task
before its first batch (load lookups, open connections), ``process`` maps each
Arrow batch to zero or more output rows per input row, and ``close`` always runs
when the task ends, also on failure; ``succeeded`` tells it whether every batch
was processed, so writers commit only complete output.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


class RowPredicate:
    """A parameterised test on rows; subclasses implement :meth:`test` on a batch."""

    columns: list[str] = []

    def test(self, batch: pd.DataFrame) -> pd.Series:
        raise NotImplementedError


class EqualsPredicate(RowPredicate):
    """True where ``column`` equals the value given at construction (exactly; null never matches)."""

    def __init__(self, column: str, value):
        self.columns = [column]
        self.column = column
        self.value = value

    def test(self, batch: pd.DataFrame) -> pd.Series:
        col = batch[self.column]
        return (col == self.value) & col.notna()


def filter_by(df: DataFrame, predicate: RowPredicate) -> DataFrame:
    """Keep the rows for which a user predicate returns true, evaluated in Arrow batches."""
    from gatewatch.session import ship_package

    ship_package(df.sparkSession)
    cols = list(predicate.columns)

    @F.pandas_udf(T.BooleanType())
    def _test(batch: pd.DataFrame) -> pd.Series:
        return predicate.test(batch).fillna(False).astype(bool)

    return df.filter(_test(F.struct(*cols)))


class RichFunction:
    """A per-task function with set-up and tear-down; see the module notes.

    With ``arrow = True`` batches arrive as ``pyarrow.RecordBatch`` (keeping NaN
    apart from null) and ``process`` returns a RecordBatch or Table.
    """

    arrow = False
    succeeded = False

    def open(self, context) -> None:
        pass

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def _run_per_task(fn: RichFunction):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        fn.succeeded = False
        fn.open(TaskContext.get())
        try:
            for batch in batches:
                out = fn.process(batch)
                if out is not None and (out.num_rows if fn.arrow else len(out)):
                    if fn.arrow and hasattr(out, "to_batches"):
                        yield from out.to_batches()
                    else:
                        yield out
            fn.succeeded = True
        finally:
            fn.close()

    return run


def map_with(df: DataFrame, fn: RichFunction, schema: T.StructType | str) -> DataFrame:
    """Apply a rich function to every partition's Arrow batches (one-to-one or flat map)."""
    from gatewatch.session import ship_package

    ship_package(df.sparkSession)
    if fn.arrow:
        return df.mapInArrow(_run_per_task(fn), schema)
    return df.mapInPandas(_run_per_task(fn), schema)


class PairwiseReducer:
    """A user fold ``reduce(before, after) -> combined`` over rows given as dicts.

    The reducer must be associative: rows are folded in order inside ranges of
    the order column first, and the partial results are then folded in range
    order, so a key with many rows never sits in one task's memory whole.
    """

    def reduce(self, before: dict, after: dict) -> dict:
        raise NotImplementedError


# Rows folded per pandas group at most (about); larger keys are cut into order ranges.
FOLD_ROWS_PER_GROUP = 200_000


def fold_by_key(df: DataFrame, key: str, order: str, reducer: PairwiseReducer,
                rows_per_group: int = FOLD_ROWS_PER_GROUP) -> DataFrame:
    """The fold of each key's rows in ``order`` with a user pairwise reducer, one row per key."""
    from gatewatch.operators.ordered import BUCKET, add_key_range_buckets
    from gatewatch.session import ship_package

    ship_package(df.sparkSession)
    schema = df.schema
    out_fields = [f for f in schema.fields]

    # Arrow rows keep null and NaN apart, which pandas does not.
    def fold(rows: list[dict]) -> dict:
        return functools.reduce(reducer.reduce, rows)

    bucketed = add_key_range_buckets(df, [key], order, rows_per_group)
    partial_schema = T.StructType(out_fields + [T.StructField(BUCKET, T.LongType())])

    def fold_bucket(table: pa.Table) -> pa.Table:
        rows = sorted(table.drop_columns([BUCKET]).to_pylist(), key=lambda r: r[order])
        folded = {**fold(rows), order: rows[0][order], BUCKET: table[BUCKET][0].as_py()}
        return pa.Table.from_pylist([folded], to_arrow_schema(partial_schema))

    partials = bucketed.groupBy(key, BUCKET).applyInArrow(fold_bucket, partial_schema)

    def fold_partials(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r[BUCKET])
        folded = fold([{k: v for k, v in r.items() if k != BUCKET} for r in rows])
        return pa.Table.from_pylist([folded], to_arrow_schema(T.StructType(out_fields)))

    return partials.groupBy(key).applyInArrow(fold_partials, T.StructType(out_fields))
