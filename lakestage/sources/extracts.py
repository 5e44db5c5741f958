"""Delivered extract files held as a table of physical lines.

A delivered file arrives as rows ``(file_name, line_no, line, extract_date,
arrived_at)``.  Line 1 of each file is a header; the rest are comma-separated
registrations bound to the 16 raw columns by position.  Parsing is a narrow,
per-row projection: each task parses the lines it scanned, without an exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.csvline import (
    has_open_quote,
    is_integer_text,
    parse_integer,
    split_fields,
    strip_one_cr,
    token_value,
)
from lakestage.schemas import INTEGER_COLUMNS, REGISTRATION_COLUMNS, REGISTRATION_FIELDS
from lakestage.sources.files import read_data_lines

LINE_TAGS = ["file_name", "line_no", "extract_date", "arrived_at"]
FIELD_COUNT = len(REGISTRATION_COLUMNS)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header that are not empty once one trailing
    carriage return is removed; adds ``text`` (the line without it) and
    ``tokens`` (its raw fields, split once)."""
    return filled_lines(lines.filter(F.col("line_no") > 1))


def filled_lines(lines: DataFrame) -> DataFrame:
    """The same for lines without headers among them.

    The split goes through a one-row generator: later filters on parse
    results (such as a malformed-line test) then read the tokens computed
    here instead of having the split inlined, and repeated, inside them.
    """
    kept = lines.withColumn("text", strip_one_cr(F.col("line"))).filter(F.col("text") != F.lit(""))
    return with_tokens(kept)


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``, the raw fields of column ``text``, computed once per row."""
    others = [c for c in df.columns if c != "text"]
    parsed = F.struct(F.col("text").alias("text"), split_fields(F.col("text")).alias("tokens"))
    return df.select(*others, F.inline(F.array(parsed)))


def field(tokens: Column, pos: int) -> Column:
    """Value of the field at 0-based ``pos``; null when the line is shorter."""
    return token_value(F.get(tokens, pos))


def bind_fields(tokens: Column) -> list[Column]:
    """The 16 raw columns from a line's tokens, bound by position.

    Missing fields are null and extra fields are ignored; numeric columns take
    a field only when it is an optional minus and digits within range.
    """
    out = []
    for pos, (name, _dtype) in enumerate(REGISTRATION_FIELDS):
        value = field(tokens, pos)
        if name in INTEGER_COLUMNS:
            value = parse_integer(value, INTEGER_COLUMNS[name])
        out.append(value.alias(name))
    return out


def parse_registrations(lines: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """One raw registration row per data line, optionally keeping line tags."""
    parsed = data_lines(lines)
    keep = [F.col(t) for t in (tags or [])]
    return parsed.select(*keep, *bind_fields(F.col("tokens")))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registrations of the CSV files at ``path``, by the same rules as delivered lines."""
    return filled_lines(read_data_lines(spark, path)).select(*bind_fields(F.col("tokens")))


def malformed_reason(text: Column, tokens: Column) -> Column:
    """First reason a data line does not parse cleanly, or null when it does."""
    bad_number = F.lit(False)
    for pos, name in enumerate(REGISTRATION_COLUMNS):
        if name in INTEGER_COLUMNS:
            value = field(tokens, pos)
            broken = (value != F.lit("")) & ~is_integer_text(value, INTEGER_COLUMNS[name])
            bad_number = bad_number | F.coalesce(broken, F.lit(False))
    return (
        F.when(has_open_quote(tokens), F.lit("unterminated_quote"))
        .when(F.size(tokens) != FIELD_COUNT, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their parse status: ``reason`` is null for clean lines."""
    parsed = data_lines(lines)
    return parsed.withColumn("reason", malformed_reason(F.col("text"), F.col("tokens")))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not parse cleanly, with the first reason."""
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason")
    )


def clean_registrations_from_lines(lines: DataFrame) -> DataFrame:
    """Registrations of the data lines that parse cleanly (nothing lost to nulls)."""
    classified = classify_lines(lines).filter(F.col("reason").isNull())
    return classified.select(*bind_fields(F.col("tokens")))
