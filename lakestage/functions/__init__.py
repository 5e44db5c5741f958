"""Scalar column expressions: text cleaning, delimited-line parsing, geometry."""

from lakestage.functions.csvline import parse_fields, parse_integer, strip_one_cr
from lakestage.functions.geo import grid_cell, point_lat, point_lon
from lakestage.functions.text import (
    cast_int,
    cast_string,
    is_battery_label,
    is_blank,
    is_hybrid_label,
    trim_text,
    upper_text,
)

__all__ = [
    "cast_int",
    "cast_string",
    "grid_cell",
    "is_battery_label",
    "is_blank",
    "is_hybrid_label",
    "parse_fields",
    "parse_integer",
    "point_lat",
    "point_lon",
    "strip_one_cr",
    "trim_text",
    "upper_text",
]
