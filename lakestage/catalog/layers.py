"""Layer namespaces and table definitions, issued as Spark SQL catalog statements.

A pipeline deployment is one :class:`LayerConfig`: an environment prefix, a
user folder and a root path.  Every layer maps to the namespace
``{env}_{layer}`` stored at ``{base_path}/{username}/datalake/{env}_{layer}``
under one lower-case rule, and every identifier is validated before it is put
into SQL, with literals escaped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakestage.schemas import ddl_columns
from lakestage.sinks.files import exists

LAYERS = ("workload", "landing", "curated", "functional")
_IDENTIFIER = re.compile(r"[a-z][a-z0-9_]*")

# Storage formats of the layers.  Avro ships with Spark but is registered only
# under its class name unless the external module is on the class path.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# Options of the delimited raw table: a single header setting for both
# directions, quotes doubled inside quoted text, outer spaces kept.  Rows end in
# a record separator and null is a control character, so that line breaks and any
# printable text survive.
TEXT_TABLE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "lineSep": "\u001e",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def clean_identifier(value: str | None) -> str | None:
    """Trim U+0020 spaces and lower-case; ``None`` stays ``None``."""
    return None if value is None else value.strip(" ").lower()


def is_identifier(value: str | None) -> bool:
    """True for a safe lower-case SQL identifier (letter, then letters, digits, _)."""
    return value is not None and _IDENTIFIER.fullmatch(value) is not None


def clean_base_path(value: str | None) -> str | None:
    """Trim U+0020 spaces and drop trailing slashes."""
    return None if value is None else value.strip(" ").rstrip("/")


def sql_string(value: str) -> str:
    """A SQL string literal with quotes and backslashes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class LayerConfig:
    """Where one deployment's layers live."""

    env: str
    username: str
    base_path: str

    def __post_init__(self):
        env, user, base = (
            clean_identifier(self.env), clean_identifier(self.username),
            clean_base_path(self.base_path),
        )
        if not is_identifier(env):
            raise ValueError(f"unsafe environment prefix: {self.env!r}")
        if not is_identifier(user):
            raise ValueError(f"unsafe user folder: {self.username!r}")
        if not base:
            raise ValueError("empty base path")
        object.__setattr__(self, "env", env)
        object.__setattr__(self, "username", user)
        object.__setattr__(self, "base_path", base)

    @property
    def root(self) -> str:
        return f"{self.base_path}/{self.username}/datalake"

    def namespace(self, layer: str) -> str:
        layer = clean_identifier(layer)
        if not is_identifier(layer):
            raise ValueError(f"unsafe layer name: {layer!r}")
        return f"{self.env}_{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{self.namespace(layer)}"

    def table(self, layer: str, name: str) -> str:
        if not is_identifier(name):
            raise ValueError(f"unsafe table name: {name!r}")
        return f"{self.namespace(layer)}.{name}"

    def table_location(self, layer: str, name: str) -> str:
        return f"{self.location(layer)}/{name}"


def create_layer(spark: SparkSession, cfg: LayerConfig, layer: str) -> str:
    """Create the layer's namespace at its location if it is missing."""
    ns = cfg.namespace(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION {sql_string(cfg.location(layer))}")
    return ns


def reset_layer(spark: SparkSession, cfg: LayerConfig, layer: str) -> str:
    """Empty a layer of table definitions, then make sure it exists.

    Table files are not deleted here: every layer table is external, and the
    full-replace write that follows a reset swaps its content.  Dropping the
    namespace itself would delete its folder, which may hold another
    deployment's data, so it is never dropped.
    """
    ns = create_layer(spark, cfg, layer)
    for row in spark.sql(f"SHOW TABLES IN {ns}").collect():
        if not row.isTemporary:
            spark.sql(f"DROP TABLE IF EXISTS {ns}.{row.tableName}")
    return ns


def drop_table(spark: SparkSession, table: str) -> None:
    """Remove a table's definition; an external table keeps its files."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def _options(options: dict[str, str]) -> str:
    return ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in options.items())


def define_text_table(
    spark: SparkSession, table: str, fields: list[tuple[str, T.DataType]], location: str,
    options: dict[str, str] | None = None,
) -> None:
    """Define a delimited text table at a location (replacing any definition)."""
    opts = dict(TEXT_TABLE_OPTIONS, **(options or {}))
    drop_table(spark, table)
    spark.sql(
        f"CREATE TABLE {table} ({ddl_columns(fields)}) USING csv "
        f"OPTIONS ({_options(opts)}) LOCATION {sql_string(location)}"
    )


def define_avro_table(spark: SparkSession, table: str, record_schema: str, location: str) -> None:
    """Define an Avro table whose columns come only from an Avro record schema."""
    drop_table(spark, table)
    opts = {"avroSchema": record_schema, "compression": "snappy"}
    spark.sql(
        f"CREATE TABLE {table} USING {AVRO_CLASS} OPTIONS ({_options(opts)}) "
        f"LOCATION {sql_string(location)}"
    )


def define_parquet_table(
    spark: SparkSession, table: str, fields: list[tuple[str, T.DataType]],
    partition_by: list[str], location: str, overwrite_mode: str = "static",
    replace: bool = False,
) -> None:
    """Define a Snappy Parquet table partitioned by ``partition_by``.

    ``overwrite_mode`` is a table option, so it governs every overwrite of the
    table whatever the session says: ``static`` replaces all partitions,
    ``dynamic`` only those present in the written rows.
    """
    if overwrite_mode not in ("static", "dynamic"):
        raise ValueError(f"unknown overwrite mode: {overwrite_mode}")
    if replace:
        drop_table(spark, table)
    opts = {"compression": "snappy", "partitionOverwriteMode": overwrite_mode}
    parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns(fields)}) USING parquet "
        f"{parts}OPTIONS ({_options(opts)}) LOCATION {sql_string(location)}"
    )
    if partition_by and exists(spark, location):
        # Partitions already on disk (an earlier run) become visible again.
        spark.sql(f"MSCK REPAIR TABLE {table}")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of one namespace, temporary views excluded."""
    return (
        spark.sql(f"SHOW TABLES IN {namespace}")
        .filter("NOT isTemporary")
        .selectExpr("namespace", "tableName AS table_name")
    )


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Partition names of a table, such as ``model_year=2023``."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def describe_schema(df: DataFrame) -> list[tuple[int, str, str, bool]]:
    """(position, name, type, nullable) of each column, positions from 1."""
    return [
        (pos, f.name, f.dataType.simpleString().upper(), f.nullable)
        for pos, f in enumerate(df.schema.fields, start=1)
    ]
