"""Parsing comma-separated lines into typed rows, with a quarantine of rejects.

Lines are split on every comma with no quoting; each field is stripped of
characters up to U+0020; extra fields are ignored. Each rejected line keeps its
raw text and the first reason that applies, so bad input is reported rather
than failing the job or vanishing. Everything is one projection of built-in
expressions, so it stays inside whole-stage code generation and streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.text import has_content, strip_controls

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number with an optional sign.
WHOLE_PATTERN = "^[+-]?[0-9]+$"


def to_finite_double(field: Column) -> Column:
    """The field as a finite double, or null when it is not a decimal number or not finite."""
    value = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_long(field: Column) -> Column:
    """The field as a 64-bit integer, or null when it is not a whole number in range."""
    return F.when(field.rlike(WHOLE_PATTERN), field.try_cast("bigint"))


def to_int(field: Column) -> Column:
    """The field as a 32-bit integer, or null when it is not a whole number in range."""
    return F.when(field.rlike(WHOLE_PATTERN), field.try_cast("int"))


@dataclass(frozen=True)
class FieldSpec:
    """One positional field: its name, a converter from stripped text, and the reason on failure."""

    name: str
    convert: object = None  # Callable[[Column], Column] or None for text
    reason: str | None = None


READING_FIELDS = [
    FieldSpec("device_id"),
    FieldSpec("temperature", to_finite_double, "bad_temperature"),
    FieldSpec("name"),
    FieldSpec("ts", to_long, "bad_timestamp"),
    FieldSpec("location"),
]

PASSENGER_FIELDS = [
    FieldSpec("passenger_id", to_long, "bad_id"),
    FieldSpec("name"),
    FieldSpec("gender_code", to_int, "bad_gender_code"),
    FieldSpec("address"),
]


def parse_lines(df: DataFrame, fields: list[FieldSpec], line: str = "line",
                keep: list[str] | None = None, drop_blank: bool = True) -> DataFrame:
    """Parse ``line`` into typed ``fields`` plus ``reason`` (null when accepted).

    Too few fields gives ``too_few_fields``; otherwise the first field whose
    conversion fails gives its reason. Rejected rows have every field null.
    Blank lines (only characters up to U+0020) give no row when ``drop_blank``.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != line]
    src = df.filter(has_content(line)) if drop_blank else df
    parts = F.split(F.col(line), ",", -1)
    stripped = [strip_controls(F.get(parts, i)) for i in range(len(fields))]
    typed = [spec.convert(s) if spec.convert else s for spec, s in zip(fields, stripped)]
    reason = F.when(F.size(parts) < len(fields), F.lit("too_few_fields"))
    for spec, value in zip(fields, typed):
        if spec.reason:
            reason = reason.when(value.isNull(), F.lit(spec.reason))
    # The typed fields are produced once per line inside one struct and released by
    # ``inline``: a generator is a barrier that keeps later filters on the parsed
    # columns from being pushed below it and re-evaluating the split and regexes.
    parsed = F.struct(*[v.alias(f"_f{i}") for i, v in enumerate(typed)], reason.alias("reason"))
    staged = (src.select(*keep, F.col(line), parsed.alias("_parsed"))
                 .select(*keep, F.col(line), F.inline(F.array("_parsed"))))
    accepted = F.col("reason").isNull()
    return staged.select(*keep, F.col(line),
                         *[F.when(accepted, F.col(f"_f{i}")).alias(spec.name) for i, spec in enumerate(fields)],
                         "reason")


def parse_readings(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Reading lines ``device_id,temperature,name,ts,location`` with quarantine."""
    return parse_lines(df, READING_FIELDS, line, keep)


def parse_passengers(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Registration lines ``passenger_id,name,gender_code,address`` with quarantine."""
    return parse_lines(df, PASSENGER_FIELDS, line, keep)


def accepted(parsed: DataFrame) -> DataFrame:
    """The accepted rows of a parse, without the raw line and reason."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())
