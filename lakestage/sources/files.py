"""Readers: delimited files under a declared or inferred schema, and table scans."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.sinks.files import exists


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table of any storage (delimited text, Avro, Parquet).

    The table's own definition supplies the schema and reader options; for a
    partitioned table the partition column comes last and filters on it
    prune folders.
    """
    return spark.table(table)


class SourceMissing(RuntimeError):
    """The source of a load does not exist; its target was left untouched."""


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Column ``line``: every line of the text files at ``path`` after the first of each file.

    ``path`` is a file or a folder, whose folders may hold further files.  Large
    files are split between tasks.  The task that reads a file's beginning meets
    its first line first, and takes that one out.  Fails when there is no file.
    """
    if not exists(spark, path):
        raise SourceMissing(f"{path} does not exist")
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    if not files.inputFiles():
        raise SourceMissing(f"{path} holds no file")

    def without_first(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column("file")  # the file's hash in its first block, null in later ones
            before = pa.concat_arrays([pa.array([last], pa.int64()), own.slice(0, len(own) - 1)])
            last = own[-1].as_py()
            goes_on = pc.fill_null(pc.equal(own, before), False)
            yield pa.RecordBatch.from_arrays([batch.column("line")], ["line"]).filter(
                pc.or_(goes_on, pc.is_null(own)))

    start = F.col("_metadata.file_block_start") == 0
    return files.select(F.col("value").alias("line"), F.when(
        start, F.xxhash64("_metadata.file_path")).alias("file")).mapInArrow(without_first, "line string")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Delimited files with names from the header and types inferred from values.

    Inference costs a full extra pass over the input; loads that know the schema
    should use it.
    """
    return (
        spark.read.option("header", "true").option("inferSchema", "true")
        .option("quote", '"').option("escape", '"')
        .option("nullValue", "\u0001").option("emptyValue", "")  # quoted blank text is not null
        .csv(path)
    )


def read_partitioned_parquet(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet folder read by path under a known schema.

    Reading by path pins the files listed now, so the frame keeps its content
    even if the catalog entry is later redefined elsewhere.  Filters on the
    partition column prune folders before any file is opened.
    """
    return spark.read.schema(schema).option("basePath", location).parquet(location)


def read_delimited_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of delimited files written with a header, bound by position to ``schema``.

    Unlike the CSV reader, a quoted empty field reads as the empty string and
    only an unquoted empty field as null, so text survives a round trip
    exactly.  Each file is read whole (one row per file) and split into
    lines, which suits exports of bounded size such as a summary.
    """
    from lakestage.functions.csvline import parse_fields, strip_one_cr

    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    body = lines.filter((F.col("pos") > 0) & (strip_one_cr(F.col("line")) != F.lit("")))
    fields = parse_fields(strip_one_cr(F.col("line")))
    return body.select(*[
        F.get(fields, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)
    ])
