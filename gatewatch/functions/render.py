"""Rendering rows as text, bytes and all-string documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewatch.functions.text import strip_controls

# Arrow between device and traveller in a document id (U+2192).
DOC_ID_SEPARATOR = "→"
# Fields of a reading in rendered order, with the document key used for each.
READING_FIELDS = ["device_id", "temperature", "name", "ts", "location"]
DOCUMENT_KEYS = {"device_id": "id", "temperature": "temperature", "name": "name",
                 "ts": "timestamp", "location": "location"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """A value as text; doubles in shortest round-trip form with a fractional digit, NaN as NaN."""
    return _col(c).cast("string")


def render_record(prefix: str, fields: list[str | Column]) -> Column:
    """``prefix(f1,f2,...)``: no quotes or spaces, values untrimmed, a null as ``null``."""
    parts: list[Column] = [F.lit(prefix + "(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(F.coalesce(as_text(f), F.lit("null")))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def render_reading(prefix: str = "Reading") -> Column:
    return render_record(prefix, READING_FIELDS)


def document_id(device: str | Column = "device_id", name: str | Column = "name",
                 separator: str = DOC_ID_SEPARATOR) -> Column:
    """Device and traveller joined by the separator, both stripped; a null side is ''."""
    return F.concat(F.coalesce(strip_controls(device), F.lit("")), F.lit(separator),
                    F.coalesce(strip_controls(name), F.lit("")))


def document_source(fields: dict[str, str] | None = None) -> Column:
    """A map of stripped string values keyed by document field; a null value drops its key."""
    fields = fields or DOCUMENT_KEYS
    entries = F.array(*[
        F.struct(F.lit(key).alias("key"), strip_controls(as_text(col)).alias("value"))
        for col, key in fields.items()
    ])
    present = F.filter(entries, lambda e: e["value"].isNotNull())
    return F.map_from_entries(present)
