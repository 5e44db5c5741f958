"""Plain-Python versions of the extract rules, used as independent checks."""

from __future__ import annotations

import re

COLUMNS = [
    "vin", "county", "city", "state", "postal_code", "model_year", "make", "model",
    "electric_vehicle_type", "cafv_eligibility", "electric_range", "legislative_district",
    "dol_vehicle_id", "vehicle_location", "electric_utility", "census_tract_2020",
]
INT_BITS = {"model_year": 32, "electric_range": 32, "legislative_district": 32, "dol_vehicle_id": 64}


def split_line(line: str) -> tuple[list[tuple[str, bool]], bool]:
    """Fields as (text, quoted) and whether a quote was left open."""
    fields, cur, in_quotes, quoted, i = [], [], False, False, 0
    while i < len(line):
        c = line[i]
        if in_quotes:
            if c == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                cur.append(c)
        elif c == '"' and not cur and not quoted:
            in_quotes = quoted = True
        elif c == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(c)
        i += 1
    fields.append(("".join(cur), quoted))
    return fields, in_quotes


def to_int(text, bits):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse(line: str) -> tuple[dict, str | None]:
    """Record of one data line and its malformed reason (None when clean)."""
    fields, open_quote = split_line(line)
    values = [t if (q or t != "") else None for t, q in fields]
    record = {}
    for i, c in enumerate(COLUMNS):
        v = values[i] if i < len(values) else None
        record[c] = to_int(v, INT_BITS[c]) if c in INT_BITS else v
    reason = None
    if open_quote:
        reason = "unterminated_quote"
    elif len(values) != 16:
        reason = "field_count"
    elif any(values[COLUMNS.index(c)] not in (None, "") and to_int(values[COLUMNS.index(c)], b) is None
             for c, b in INT_BITS.items()):
        reason = "bad_number"
    return record, reason


def data_lines(lines_pdf):
    """(row, text) of every data line: after line 1, not empty once one CR is cut."""
    for row in lines_pdf.itertuples(index=False):
        if row.line_no == 1:
            continue
        text = row.line[:-1] if row.line.endswith("\r") else row.line
        if text:
            yield row, text
