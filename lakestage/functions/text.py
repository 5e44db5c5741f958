"""Scalar text expressions, all JVM-side built-ins so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def upper_text(c: Column | str) -> Column:
    """Trim U+0020 spaces, then upper-case with full Unicode rules."""
    return F.upper(trim_text(c))


def cast_string(c: Column | str) -> Column:
    """Decimal text of a number; null stays null."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def cast_int(c: Column | str) -> Column:
    """32-bit integer of a number or numeric text; null when it does not fit or parse."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("int")


def is_blank(c: Column | str) -> Column:
    """True for non-null text that is empty once outer U+0020 spaces are removed."""
    return trim_text(c) == F.lit("")


def label_ends_with(c: Column | str, suffix: str) -> Column:
    """True when the label, trimmed and upper-cased, ends with ``suffix``; null is false."""
    return F.coalesce(F.endswith(upper_text(c), F.lit(suffix)), F.lit(False))


def is_battery_label(c: Column | str) -> Column:
    """Battery-electric type label, whatever its case or outer spaces."""
    return label_ends_with(c, "(BEV)")


def is_hybrid_label(c: Column | str) -> Column:
    """Plug-in hybrid type label, whatever its case or outer spaces."""
    return label_ends_with(c, "(PHEV)")
