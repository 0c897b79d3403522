"""Filters, verdicts and routing of readings by band.

Branches are complementary predicates over one input: Spark evaluates each
branch as a filter over the same scan, and every predicate is never null, so a
row with a null or NaN temperature lands in exactly one branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.functions.render import as_text


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match."""
    return df.filter(F.col(column) == F.lit(value))


def filter_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Half-open range ``low <= c < high``; either bound may be omitted; nulls dropped."""
    c = F.col(column)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c < F.lit(high))
    return df.filter(cond)


def filter_above(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows with ``column > threshold``; nulls dropped."""
    return df.filter(F.col(column) > F.lit(threshold))


def threshold_branch(df: DataFrame, column: str, threshold, high: str = "pass", low: str = "fail",
                     out: str = "result") -> DataFrame:
    """Route rows with a value into ``high`` (>= threshold) or ``low``; null values go nowhere."""
    c = F.col(column)
    return (df.filter(c.isNotNull())
              .withColumn(out, F.when(c >= F.lit(threshold), F.lit(high)).otherwise(F.lit(low))))


def filter_out_of_band(df: DataFrame, temp: str = "temperature",
                       low: float = band.NORMAL_LOW, high: float = band.NORMAL_HIGH) -> DataFrame:
    """Readings that are not normal: below, above, null or NaN."""
    return df.filter(band.out_of_band(temp, low, high))


def filter_in_band(df: DataFrame, temp: str = "temperature",
                   low: float = band.NORMAL_LOW, high: float = band.NORMAL_HIGH) -> DataFrame:
    return df.filter(band.in_band(temp, low, high))


def abnormal_message(temp: str | Column = "temperature") -> Column:
    t = F.col(temp) if isinstance(temp, str) else temp
    return F.when(band.usable(t),
                  F.concat(F.lit("temperature "), as_text(t), F.lit(" is out of the normal band")))\
            .otherwise(F.lit("temperature is unusable"))


def classify_band(df: DataFrame, temp: str = "temperature",
                  low: float = band.NORMAL_LOW, high: float = band.NORMAL_HIGH) -> DataFrame:
    """Add ``verdict`` (normal/abnormal) and a ``message`` quoting abnormal temperatures."""
    normal = band.in_band(temp, low, high)
    return (df.withColumn("verdict", band.verdict(temp, low, high))
              .withColumn("message", F.when(normal, F.lit("temperature is normal"))
                          .otherwise(abnormal_message(temp))))


def tag_by_band(df: DataFrame, temp: str = "temperature", out: str = "tags",
                low: float = band.NORMAL_LOW, high: float = band.NORMAL_HIGH) -> DataFrame:
    """Add a list of branch tags; here exactly one of ``normal`` or ``abnormal``."""
    return df.withColumn(out, F.array(band.verdict(temp, low, high)))


def select_tag(df: DataFrame, tag: str, tags: str = "tags") -> DataFrame:
    """Rows whose tag list contains ``tag``."""
    return df.filter(F.array_contains(F.col(tags), F.lit(tag)))


def side_output(df: DataFrame, temp: str = "temperature", side_name: str = "out_of_band",
                main_name: str = "main", out: str = "output",
                low: float = band.NORMAL_LOW, high: float = band.NORMAL_HIGH) -> DataFrame:
    """Label each row with the output it belongs to: ``main`` if in band, else the side output."""
    return df.select(F.when(band.in_band(temp, low, high), F.lit(main_name))
                     .otherwise(F.lit(side_name)).alias(out), *df.columns)


def select_output(labelled: DataFrame, name: str, out: str = "output") -> DataFrame:
    return labelled.filter(F.col(out) == F.lit(name)).drop(out)
