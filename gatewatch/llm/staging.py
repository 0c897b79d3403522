"""Intermediate tables in the shared folder, and Arrow functions over whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.session import scratch_path, ship_package


#: Bytes of an Arrow batch sent to a task's Python worker: just under the texts that operators work on at once. By rows alone, a
#: batch of long texts takes many times that, in the executor and again in each worker.
BATCH_BYTES, _BATCH_SETTING = 15 << 18, "spark.sql.execution.arrow.maxBytesPerBatch"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the folder named by ``spark.checkpoint.dir`` and read it back.

    It cuts the lineage: a lost executor costs the tasks that read this table, not the work that made
    it, and columns computed by row order keep the values first written. Spark also knows the size of
    the table afterwards and picks the joins that use it by that.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable in the tasks, on batches of at most about ``BATCH_BYTES``.

    A session that has a limit of its own for the bytes of a batch keeps it.
    """
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


#: Bits of the table that tells which rows may be named.
_BITS = 1 << 26


def parted(df: DataFrame, names: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``column`` may be in ``names``, and those where it is not. The column holds 64-bit hashes.

    A join of two large tables sends every row with all its columns to another task. Here each name sets a bit in a table
    of bounded size that all tasks get. The first part has every row that is named and few others, so only these few
    texts need to be joined, and the second part stays where it is.
    """
    place = F.pmod(F.col(column), F.lit(_BITS))
    bit = (place % 64).cast("int")
    bits = names.select((place / 64).cast("int").alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = F.broadcast(bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    named = ((place / 64).cast("int") == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return df.join(bits, named, "left_semi"), df.join(bits, named, "left_anti")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def lists(values: "pa.Array | list", begins) -> pa.Array:
    """An Arrow column of lists from all their values and where each list begins (one more for the end)."""
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), values)
