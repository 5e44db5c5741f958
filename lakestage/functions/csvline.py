"""Column expressions that parse one delimited text line into typed fields.

The rules follow ordinary comma-separated text: a field that starts with a
double quote runs to its closing quote, a doubled quote inside it stands for
one quote, and an opening quote that never closes runs to the end of the line.
A comma separates fields only outside quotes.  A quote anywhere else is plain
text, and text after a closing quote belongs to the field.

Fields are cut by one linear scan of a regular expression: every match starts
at the beginning of the line or right after a comma and takes either a quoted
field or the text up to the next comma.  Everything is a built-in expression,
so parsing runs in the JVM inside whole-stage code generation, with no Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted part (doubled quotes inside, closing quote optional at the
# end of the line) with any text after it, or text up to the next comma.  The
# lookbehind anchors each field at the line start or just after a separator.
_FIELD = '(?<![^,])("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_OPEN = '(?s)^"(?:[^"]++|"")*+\\z'
_QUOTED = '(?s)^"((?:[^"]++|"")*+)"?(.*)\\z'


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.regexp_replace(line, "\r\\z", "")


def is_open_token(token: Column) -> Column:
    """True for a quoted field whose closing quote never comes."""
    return F.startswith(token, F.lit('"')) & token.rlike(_OPEN)


def has_open_quote(tokens: Column) -> Column:
    """True when a line's quoted field never closes (only the last can)."""
    return F.coalesce(is_open_token(F.get(tokens, F.size(tokens) - 1)), F.lit(False))


def split_fields(line: Column) -> Column:
    """Split a line into raw field tokens, quotes still in place."""
    return F.regexp_extract_all(line, F.lit(_FIELD), 1)


def token_value(token: Column) -> Column:
    """Value of one token: unquote a quoted field; empty unquoted text is null."""
    quoted = F.replace(F.regexp_extract(token, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(F.startswith(token, F.lit('"')),
               F.concat(quoted, F.regexp_extract(token, _QUOTED, 2)))
        .when(token == F.lit(""), F.lit(None).cast("string"))
        .otherwise(token)
    )


def parse_fields(line: Column) -> Column:
    """Array of the field values (string or null) of one line, quotes resolved."""
    return F.transform(split_fields(line), token_value)


def is_integer_text(text: Column, sql_type: str) -> Column:
    """True when the text is an optional minus and digits that fit ``sql_type``."""
    return F.regexp_like(text, F.lit(r"^-?[0-9]+\z")) & text.try_cast(sql_type).isNotNull()


def parse_integer(text: Column, sql_type: str) -> Column:
    """Exact integer of the text, or null unless it is plain digits in range."""
    return F.when(is_integer_text(text, sql_type), text.try_cast(sql_type)).cast(sql_type)
