"""Merging the small files that repeated loads leave in a table's partitions.

Every partition whose files together are smaller than the target size ends with
one file.  A larger one is rewritten only while it has more than twice the files
it needs.  Files are merged whole: each new file takes some of the old ones, in
the order of their sizes, up to the target.  Only partitions with files to merge
are read and written, and Spark puts them in place when all new files are there.
Rows go straight from the shuffle into the new file, so a task's memory does not
grow with the file's rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestage.catalog.layers import define_parquet_table
from lakestage.sinks.tables import write_by_name
from lakestage.sources.files import read_partitioned_parquet

TARGET_BYTES = 128 * 1024 * 1024
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def stored_files(table: DataFrame, partition: str) -> DataFrame:
    """A row per data file: ``partition``, ``file``, ``bytes`` and ``rows``; columns are not read."""
    return table.groupBy(partition, F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_size").alias("bytes")).agg(F.count("*").alias("rows"))


def plan_merges(files: list[tuple[object, str, int]], target: int = TARGET_BYTES) -> dict[str, int]:
    """The number of the new file that each old file (partition, path, bytes) goes into.

    Files of partitions without anything to merge are absent.
    """
    by_partition = defaultdict(list)
    for partition, path, size in files:
        by_partition[partition].append((size, path))
    merged, number = {}, -1
    for own in by_partition.values():
        total = sum(size for size, _ in own)
        if len(own) == 1 or (total >= target and len(own) <= 2 * -(-total // target)):
            continue
        room = 0
        for size, path in sorted(own, reverse=True):
            if not room or (size > room and total >= target):
                number, room = number + 1, target
            merged[path] = number
            room = max(room - size, 0) if total >= target else target
    return merged


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Writes whose tasks each fill one partition do without a sort by the partition column."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "1")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def compact_partitions(
    spark: SparkSession, table: str, location: str, fields: list[tuple[str, T.DataType]],
    partition: str, target: int = TARGET_BYTES,
) -> DataFrame:
    """Merges small files of a Parquet table partitioned by one column.

    Returns a row per partition: its ``rows``, ``files_before`` and ``files_after``.
    Merged files can turn out so small that more of them fit together, so this
    goes on until a plan is empty; a second call then finds nothing to do.
    """
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields])

    def listed() -> list:  # a row per file of the table
        return stored_files(read_partitioned_parquet(spark, location, schema), partition).collect()

    files = listed()
    before = defaultdict(int)
    for f in files:
        before[f[partition]] += 1
    while merges := plan_merges([(f[partition], f["file"], f["bytes"]) for f in files], target):
        chosen = sorted({f[partition] for f in files if f["file"] in merges}, key=lambda v: (v is None, v))
        rows = read_partitioned_parquet(spark, location, schema)
        wanted = F.lit(False)
        for value in chosen:
            wanted = wanted | F.col(partition).eqNullSafe(F.lit(value))
        numbers = spark.createDataFrame(list(merges.items()), "file string, number int")
        merged = (rows.where(wanted).withColumn("file", F.col("_metadata.file_path")).join(numbers, "file")
                  .repartitionById(max(merges.values()) + 1, F.col("number")).select(*schema.names))
        define_parquet_table(spark, table, fields, [partition], location, overwrite_mode="dynamic", replace=True)
        with _unsorted_writes(spark):
            write_by_name(spark, merged, table)
        files = listed()
    after, rows = defaultdict(int), defaultdict(int)
    for f in files:
        after[f[partition]] += 1
        rows[f[partition]] += f["rows"]
    kind = schema[partition].dataType.simpleString()
    return spark.createDataFrame(
        [(value, rows[value], before[value], after[value]) for value in after],
        f"{partition} {kind}, rows bigint, files_before bigint, files_after bigint")
