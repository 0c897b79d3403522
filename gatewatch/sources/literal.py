"""Small tables made from literal values supplied by the job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Literal tables are sent with the plan; larger inputs belong in files.
MAX_LITERAL_ROWS = 10_000


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A table with exactly ``rows`` (values unchanged) and ``schema``; meant for lookup sides."""
    rows = list(rows)
    if len(rows) > MAX_LITERAL_ROWS:
        raise ValueError(f"a literal table holds at most {MAX_LITERAL_ROWS} rows")
    return spark.createDataFrame(rows, schema)
