"""Word jobs over shift-note text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch import tables
from gatewatch.operators import reports, running
from gatewatch.plans.feeds import TOKENS_SQL


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The shift-note text lines."""
    return tables.read_table(spark, folder, tables.TEXT_LINES)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: line id, 1-based position among the line's tokens, word."""
    return running.tokenize(text_lines(spark, folder).select("line_id", "line"), "line", ["line_id"])


TOKENIZE_LINES_SQL = TOKENS_SQL


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each whitespace-separated word over all lines."""
    return running.word_count(text_lines(spark, folder))


WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word in line order, one row per token."""
    counted = running.running_word_count(text_lines(spark, folder))
    return counted.select("line_id", "position", "word", "running_count")


RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position) AS running_count
FROM ({TOKENS_SQL})
"""


def top_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, count descending then word ascending."""
    return reports.top_n(word_counts(spark, folder), n)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 20
"""


def index_shift_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Search index of the notes: each file's words, how often each occurs and how strongly it marks the file out."""
    return running.weighted_index(text_lines(spark, folder), "file")


INDEX_SHIFT_NOTES_SQL = f"""
WITH o AS (SELECT file, word, count(*) AS occurrences FROM ({TOKENIZE_LINES_SQL}) JOIN text_lines USING (line_id) GROUP BY file, word)
SELECT file, word, occurrences, occurrences * ln((SELECT count(DISTINCT file) FROM o) / count(*) OVER (PARTITION BY word)) AS weight FROM o
"""
