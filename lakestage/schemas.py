"""Table layouts of the electric-vehicle pipeline.

One declaration per layer drives table definitions, reads and writes, so a
column is named and typed in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 registration columns in delivery order, with their raw types.
REGISTRATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("vin", T.StringType()),
    ("county", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("model_year", T.IntegerType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("electric_vehicle_type", T.StringType()),
    ("cafv_eligibility", T.StringType()),
    ("electric_range", T.IntegerType()),
    ("legislative_district", T.IntegerType()),
    ("dol_vehicle_id", T.LongType()),
    ("vehicle_location", T.StringType()),
    ("electric_utility", T.StringType()),
    ("census_tract_2020", T.StringType()),
]

REGISTRATION_COLUMNS = [name for name, _ in REGISTRATION_FIELDS]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REGISTRATION_FIELDS])

# Numeric columns of the raw layer; delivered text must parse exactly into them.
INTEGER_COLUMNS = {"model_year": "int", "electric_range": "int",
                   "legislative_district": "int", "dol_vehicle_id": "bigint"}

# Curated layout: the partition column moves last and two ids become text.
CURATED_FIELDS: list[tuple[str, T.DataType]] = [
    ("vin", T.StringType()),
    ("county", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("postal_code", T.StringType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("electric_vehicle_type", T.StringType()),
    ("cafv_eligibility", T.StringType()),
    ("electric_range", T.IntegerType()),
    ("legislative_district", T.StringType()),
    ("dol_vehicle_id", T.StringType()),
    ("vehicle_location", T.StringType()),
    ("electric_utility", T.StringType()),
    ("census_tract_2020", T.StringType()),
    ("model_year", T.IntegerType()),
]

CURATED_COLUMNS = [name for name, _ in CURATED_FIELDS]
CURATED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CURATED_FIELDS])

SUMMARY_KEYS = ["state", "electric_vehicle_type", "model_year"]
SUMMARY_FIELDS: list[tuple[str, T.DataType]] = [
    ("state", T.StringType()),
    ("electric_vehicle_type", T.StringType()),
    ("total_vehicles", T.LongType()),
    ("avg_electric_range", T.DoubleType()),
    ("model_year", T.IntegerType()),
]
SUMMARY_COLUMNS = [name for name, _ in SUMMARY_FIELDS]
SUMMARY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SUMMARY_FIELDS])

# Delivered extract files, one row per physical line.
LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("extract_date", T.DateType(), True),
    T.StructField("arrived_at", T.TimestampNTZType(), True),
])

# The external record schema of the landing layer (Avro), all fields optional.
AVRO_TYPE_NAMES = {"string": "string", "int": "int", "bigint": "long"}


def avro_record_schema(record_name: str = "ELECTRIC_VEHICLE") -> str:
    """Avro record schema text for the 16 registration fields, each nullable."""
    import json

    fields = [
        {"name": name, "type": ["null", AVRO_TYPE_NAMES[dtype.simpleString()]], "default": None}
        for name, dtype in REGISTRATION_FIELDS
    ]
    return json.dumps({"name": record_name, "type": "record", "fields": fields}, indent=2)


def ddl_columns(fields: list[tuple[str, T.DataType]]) -> str:
    """Column list for CREATE TABLE, in declaration order."""
    return ", ".join(f"{name} {dtype.simpleString().upper()}" for name, dtype in fields)
