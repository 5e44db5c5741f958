"""Checks and change tracking over delivered extract files (one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.csvline import is_integer_text, strip_one_cr
from lakestage.functions.text import upper_text
from lakestage.operators.sequences import with_predecessor
from lakestage.plans.workspace import new_run_folder
from lakestage.schemas import INTEGER_COLUMNS, REGISTRATION_COLUMNS
from lakestage.sources.extracts import (
    data_lines,
    field,
    LINE_TAGS,
    malformed_reason,
    parse_registrations,
    with_tokens,
)

EXPECTED_HEADER = ",".join(REGISTRATION_COLUMNS)


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per delivered file: header check, data, blank and malformed line counts,
    whether every line ends with a carriage return, and its arrival.

    One pass and one aggregation keyed by file; lines are parsed only to
    classify them.
    """
    text = F.col("text")
    header = F.regexp_replace(text, "^\ufeff", "")
    body = F.col("line_no") > 1
    is_data = body & (text != F.lit(""))
    is_blank = body & (text == F.lit(""))
    per_line = with_tokens(lines.withColumn("text", strip_one_cr(F.col("line"))))
    reason = F.when(is_data, malformed_reason(text, F.col("tokens")))
    return per_line.groupBy("file_name").agg(
        F.min("extract_date").alias("extract_date"),
        F.min("arrived_at").alias("arrived_at"),
        F.coalesce(
            F.bool_or(F.when(F.col("line_no") == 1, F.lower(header) == F.lit(EXPECTED_HEADER))),
            F.lit(False),
        ).alias("header_ok"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_blank).alias("blank_lines"),
        F.count_if(reason.isNotNull()).alias("malformed_lines"),
        F.bool_and(F.endswith(F.col("line"), F.lit("\r"))).alias("crlf"),
    )


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per file with its extract date and arrival time."""
    return lines.groupBy("file_name").agg(
        F.min("extract_date").alias("extract_date"), F.min("arrived_at").alias("arrived_at")
    )


def late_files(lines: DataFrame) -> DataFrame:
    """Files that arrived after a file of a later extract had already arrived.

    For each file the answer is the latest extract date among files that
    arrived strictly before it.  Only the first arrival of each extract date
    matters, so files are reduced to one row per extract date.  The prefix
    maximum over arrival time is then found per arrival day: a calendar of
    days carries the running maximum of earlier days, and within a day each
    file is compared only with the extracts first seen that day.  Every join
    is an equi-join on the day; nothing is compared pairwise across days.  The
    list of files is stored, so the lines are read once.
    """
    path = new_run_folder(lines.sparkSession, "files")
    delivered_files(lines).withColumn("day", F.to_date("arrived_at")).write.parquet(path)
    files = lines.sparkSession.read.parquet(path)
    firsts = (
        files.groupBy("extract_date").agg(F.min("arrived_at").alias("first_arrival"))
        .withColumn("day", F.to_date("first_arrival"))
    )
    per_day = firsts.groupBy("day").agg(F.max("extract_date").alias("day_max"))
    span = files.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = (
        calendar.join(per_day, "day", "left")
        .select("day", F.max("day_max").over(w).alias("before_day"))
    )
    same_day = (
        files.alias("f").join(firsts.alias("e"), "day")
        .filter(F.col("e.first_arrival") < F.col("f.arrived_at"))
        .groupBy(F.col("f.file_name").alias("file_name"))
        .agg(F.max("e.extract_date").alias("same_day"))
    )
    newer = F.greatest(F.col("before_day"), F.col("same_day"))
    return (
        files.join(before_day, "day", "left").join(same_day, "file_name", "left")
        .select("file_name", "extract_date", "arrived_at", newer.alias("newer_extract_date"))
        .filter(F.col("newer_extract_date") > F.col("extract_date"))
    )


RECORD_ORDER = ["extract_date", "arrived_at", "file_name", "line_no"]


def parsed_records(lines: DataFrame) -> DataFrame:
    """Parsed data lines that carry a vehicle id, with their line tags."""
    return parse_registrations(lines, LINE_TAGS).filter(F.col("dol_vehicle_id").isNotNull())


def latest_records(lines: DataFrame) -> DataFrame:
    """Each vehicle id's record from its newest extract (ties: latest arrival,
    then greatest file name, then greatest line number).

    ``max_by`` keeps one candidate per id in each map task's partial
    aggregate, so a frequently delivered id never gathers its rows in one
    place.
    """
    records = parsed_records(lines)
    record = F.struct(*[F.col(c) for c in REGISTRATION_COLUMNS], F.col("extract_date"))
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    best = records.groupBy("dol_vehicle_id").agg(F.max_by(record, order).alias("r"))
    return best.select("r.*")


def address_changes(lines: DataFrame) -> DataFrame:
    """Consecutive records of one vehicle whose cleaned state or city differ.

    Each record is paired with the vehicle's previous record in extract
    order by :func:`lakestage.operators.sequences.with_predecessor`, which
    never gathers one vehicle's records in a single task.
    """
    records = parsed_records(lines).select(
        "dol_vehicle_id", *RECORD_ORDER,
        upper_text("state").alias("state"), upper_text("city").alias("city"),
    )
    paired = with_predecessor(records, "dol_vehicle_id", RECORD_ORDER, ["state", "city"])
    moved = (~F.col("prev_state").eqNullSafe(F.col("state"))) | (~F.col("prev_city").eqNullSafe(F.col("city")))
    return paired.filter(F.col("prev_line_no").isNotNull() & moved).select(
        "dol_vehicle_id",
        F.col("prev_extract_date").alias("from_extract"), F.col("extract_date").alias("to_extract"),
        F.col("prev_state").alias("old_state"), F.col("state").alias("new_state"),
        F.col("prev_city").alias("old_city"), F.col("city").alias("new_city"),
    )


def first_deliveries(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per vehicle id seen in the extracts: the first delivery holding it
    (earliest arrival, then file name, then line number) and whether the
    registry holds the id.

    Extract records and registry ids are tagged and reduced in one
    aggregation by id (partial aggregation, no join of two id sets).
    """
    records = parsed_records(lines).select(
        "dol_vehicle_id", F.lit(2).alias("src"),
        F.struct("arrived_at", "file_name", "line_no").alias("_order"),
        F.struct("extract_date", "arrived_at", "file_name").alias("_first"),
    )
    known = registry.filter(F.col("dol_vehicle_id").isNotNull()).select(
        "dol_vehicle_id", F.lit(1).alias("src"),
        F.lit(None).cast(records.schema["_order"].dataType).alias("_order"),
        F.lit(None).cast(records.schema["_first"].dataType).alias("_first"),
    )
    per_id = records.unionByName(known).groupBy("dol_vehicle_id").agg(
        F.bit_or("src").alias("mask"), F.min_by("_first", "_order").alias("f")
    )
    return per_id.filter((F.col("mask").bitwiseAND(F.lit(2))) == 2).select(
        "dol_vehicle_id",
        F.col("f.extract_date").alias("first_extract_date"),
        F.col("f.arrived_at").alias("first_arrived_at"),
        F.col("f.file_name").alias("first_file_name"),
        (F.col("mask").bitwiseAND(F.lit(1)) == 1).alias("in_registry"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose text occurs more than once in the same delivered file,
    with the number of copies and the first line number."""
    text = strip_one_cr(F.col("line"))
    body = lines.filter(F.col("line_no") > 1).select("file_name", "line_no", text.alias("text"))
    return (
        body.filter(F.col("text") != F.lit(""))
        .groupBy("file_name", "text")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("copies") > 1)
    )


def data_line_ids(lines: DataFrame) -> DataFrame:
    """Vehicle ids of the parsed data lines (nulls kept for the caller to drop)."""
    return parse_registrations(lines).select("dol_vehicle_id")


__all__ = [
    "address_changes",
    "data_line_ids",
    "data_lines",
    "delivered_files",
    "file_manifest",
    "late_files",
    "latest_records",
]


def field_drift(lines: DataFrame) -> DataFrame:
    """Per file and field, the share of data lines without a value and with a malformed
    number; both are null for a file without data lines."""
    per_line = with_tokens(lines.withColumn("text", strip_one_cr(F.col("line"))))
    is_data = (F.col("line_no") > 1) & (F.col("text") != F.lit(""))
    fields = []
    for pos, name in enumerate(REGISTRATION_COLUMNS):
        value, bad = field(F.col("tokens"), pos), F.lit(False)
        missing = value.isNull()
        if name in INTEGER_COLUMNS:
            missing = F.coalesce(value == F.lit(""), F.lit(True))
            bad = ~missing & ~is_integer_text(value, INTEGER_COLUMNS[name])
        fields.append(F.struct(
            F.lit(name).alias("column_name"),
            (F.count_if(is_data & missing) / F.nullif(F.count_if(is_data), F.lit(0))).alias("null_share"),
            (F.count_if(is_data & bad) / F.nullif(F.count_if(is_data), F.lit(0))).alias("bad_number_share")))
    per_file = per_line.groupBy("file_name").agg(
        F.max("extract_date").alias("extract_date"), F.count_if(is_data).alias("data_lines"),
        F.array(*fields).alias("fields"))
    return per_file.select("file_name", "extract_date", "data_lines", F.inline("fields")).select(
        "file_name", "column_name", "extract_date", "data_lines", "null_share", "bad_number_share")
