"""String helpers with JVM-style whitespace rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM ``trim`` removes and what a blank line holds.
CONTROL_OR_SPACE = "".join(chr(i) for i in range(0x21))

# Word separators: space, tab, newline, vertical tab, form feed, carriage return.
# A no-break space (U+00A0) is not among them and stays inside a word.
WORD_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: str | Column) -> Column:
    """Remove characters up to U+0020 from both ends (plain ``trim`` removes spaces only)."""
    return F.trim(_col(c), F.lit(CONTROL_OR_SPACE))


def has_content(c: str | Column) -> Column:
    """True when a string holds at least one character above U+0020."""
    return F.coalesce(F.length(strip_controls(c)) > 0, F.lit(False))


def words(c: str | Column) -> Column:
    """The non-empty tokens of a string split on runs of whitespace, as an array."""
    return F.filter(F.split(_col(c), WORD_SEPARATORS), lambda w: w != F.lit(""))
