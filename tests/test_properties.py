"""Laws the pipeline must keep, whatever the data."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from lakestage.functions.csvline import parse_fields
from lakestage.operators.cleaning import clean_registrations, curate
from lakestage.operators.summaries import vehicle_summary
from lakestage.plans import reports
from lakestage.schemas import SUMMARY_KEYS

from .compare import assert_same_rows


def test_curating_twice_changes_nothing(spark, odd):
    once = curate(reports.registrations(spark, odd))
    twice = curate(once)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])


def test_summary_conserves_rows_and_has_unique_keys(spark, odd):
    kept = clean_registrations(reports.registrations(spark, odd))
    summary = vehicle_summary(kept)
    assert summary.agg(F.sum("total_vehicles")).first()[0] == kept.count()
    assert summary.count() == summary.select(*SUMMARY_KEYS).distinct().count()


def test_summary_ignores_input_partitioning(spark, odd):
    raw = reports.registrations(spark, odd)
    one = vehicle_summary(clean_registrations(raw.coalesce(1))).collect()
    many = vehicle_summary(clean_registrations(raw.repartition(13))).collect()
    assert_same_rows([tuple(r) for r in many], [tuple(r) for r in one])


def test_state_spellings_fall_into_one_group(spark):
    # Made-up rows whose states differ only in outer spaces and case.
    rows = [("V1", " wa ", 2020, 10), ("V2", "WA", 2020, 20), ("V3", "Wa ", 2020, 30)]
    df = spark.createDataFrame(rows, "vin string, state string, model_year int, electric_range int")
    for c in ("county", "city", "postal_code", "make", "model", "electric_vehicle_type", "cafv_eligibility",
              "vehicle_location", "electric_utility", "census_tract_2020"):
        df = df.withColumn(c, F.lit("x"))
    df = df.withColumn("legislative_district", F.lit(1)).withColumn("dol_vehicle_id", F.lit(1).cast("bigint"))
    out = vehicle_summary(clean_registrations(df)).collect()
    assert [(r.state, r.total_vehicles, r.avg_electric_range) for r in out] == [("WA", 3, 20.0)]


def test_quoted_text_round_trips(spark):
    rng = random.Random(11)
    alphabet = ['a', 'b', ' ', ',', '"', '\t', 'é', '\xa0', '|']
    rows = []
    for _ in range(300):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6)))
                  for _ in range(rng.randint(1, 18))]
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        rows.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    got = [r.f for r in df.select(parse_fields(F.col("line")).alias("f")).collect()]
    assert got == [fields for _, fields in rows]


def test_arbitrary_text_round_trips(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    field = st.text(st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=12)
    batch = st.lists(st.lists(field, min_size=1, max_size=18), min_size=100, max_size=200)

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(batch)
    def check(rows):
        lines = []
        for fields in rows:
            buf = io.StringIO()
            csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
            lines.append(buf.getvalue())
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
        got = {r.i: r.f for r in df.select("i", parse_fields(F.col("line")).alias("f")).collect()}
        for i, fields in enumerate(rows):
            # An unquoted empty field reads as null; the writer leaves empty fields unquoted
            # except a lone empty field, which it writes as "".
            expected = [None if (v == "" and not (len(fields) == 1)) else v for v in fields]
            assert got[i] == expected, (lines[i], got[i], fields)

    check()
