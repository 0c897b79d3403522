"""Console output with an optional label, for inspection of small results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    return df if label is None else df.select(F.lit(label).alias("label"), *df.columns)


def show(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print the first ``n`` rows (only those are fetched to the driver)."""
    labelled(df, label).show(n, truncate=False)


def console_stream(df: DataFrame, label: str | None = None, mode: str = "append", rows: int = 20):
    """Start a streaming query that prints each micro-batch; returns the query handle."""
    return (labelled(df, label).writeStream.format("console").outputMode(mode)
            .option("numRows", rows).option("truncate", "false").start())
