"""Text and delimited file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.functions.render import render_record


def write_text(df: DataFrame, path: str, column: str = "value", files: int | None = None) -> None:
    """Write one line per row, replacing the target folder; ``files`` sets the file count."""
    out = df.select(F.col(column).alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").text(path)


def render_pairs(df: DataFrame, *cols: str) -> DataFrame:
    """Rows as tuple text ``(a,b,...)``."""
    return df.select(render_record("", list(cols)).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n") -> None:
    """Delimited text with chosen separators, no header, replacing the target.

    A null is an empty field and an empty string is ``""``; fields holding the
    separator, a quote or a line break are quoted with inner quotes doubled.
    """
    (df.write.mode("overwrite")
       .option("sep", sep).option("lineSep", line_sep).option("header", "false")
       .option("quote", '"').option("escape", '"').option("nullValue", "")
       .option("emptyValue", '""').option("quoteAll", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


# Marker the reader returns for an unquoted empty field, so that it reads as null while a
# quoted empty field ("") reads as an empty string.
_NULL_MARKER = "\u0000null\u0000"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   line_sep: str = "\n") -> DataFrame:
    """Read back what :func:`write_delimited` wrote, with the same separators and schema."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("lineSep", line_sep).option("header", "false")
            .option("quote", '"').option("escape", '"').option("nullValue", _NULL_MARKER)
            .option("emptyValue", "").option("multiLine", "true").option("mode", "FAILFAST")
            .csv(path))
