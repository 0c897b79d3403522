"""Jobs over score records: projections, thresholds and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import tables
from gatewatch.operators import routing


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score records."""
    return tables.read_table(spark, folder, tables.SCORES)


def add_one_to_age(spark: SparkSession, folder: str) -> DataFrame:
    """One row in, one row out: pick fields and add one to the age."""
    return scores(spark, folder).select("entry_id", "name", (F.col("age") + 1).alias("age_next"))


ADD_ONE_TO_AGE_SQL = "SELECT entry_id, name, age + 1 AS age_next FROM scores"


def filter_score_range(spark: SparkSession, folder: str, low: float = 65, high: float = 95) -> DataFrame:
    """Scores in the half-open range ``[low, high)``."""
    return routing.filter_range(scores(spark, folder), "score", low, high).select("entry_id", "name", "score")


FILTER_SCORE_RANGE_SQL = "SELECT entry_id, name, score FROM scores WHERE score >= 65 AND score < 95"


def filter_adults(spark: SparkSession, folder: str, age: int = 18) -> DataFrame:
    """People older than ``age``."""
    return routing.filter_above(scores(spark, folder), "age", age).select("entry_id", "name", "age")


FILTER_ADULTS_SQL = "SELECT entry_id, name, age FROM scores WHERE age > 18"


def split_pass_fail(spark: SparkSession, folder: str, threshold: float = 60) -> DataFrame:
    """A pass branch (score at least ``threshold``) and a fail branch, as a result column."""
    df = scores(spark, folder).select("entry_id", "name", "score")
    return routing.threshold_branch(df, "score", threshold)


SPLIT_PASS_FAIL_SQL = """
SELECT entry_id, name, score, CASE WHEN score >= 60 THEN 'pass' ELSE 'fail' END AS result
FROM scores WHERE score IS NOT NULL
"""
