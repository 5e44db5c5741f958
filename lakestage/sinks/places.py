"""A table whose files hold neighbouring places, and queries that open few of them.

Rows are sorted along a Z-order curve, which keeps most places that are close on
the map close on the curve, and cut into files.  A small list of each file's
lowest and highest coordinates tells which files an area can be in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.geo import point_lat, point_lon

CURVE_BITS = 20
FAR = 1_000  # degrees; cells further out than this are looked up together


def curve_key(lon: Column, lat: Column, bits: int = CURVE_BITS) -> Column:
    """Place of a point on the curve over longitudes -180 to 180 and latitudes -90 to 90.

    The key takes the bits of both coordinates in turn.  A coordinate's bits are
    spread by reading its binary digits as a number in base 4.
    """
    def spread(degrees: Column, reach: int) -> Column:
        part = F.floor((degrees + reach) / (2 * reach) * (1 << bits)).cast("bigint")
        inside = F.greatest(F.least(part, F.lit((1 << bits) - 1)), F.lit(0))
        return F.conv(F.bin(inside), 4, 10).cast("bigint")

    return F.when(lon.isNotNull() & lat.isNotNull(), 2 * spread(lon, 180) + spread(lat, 90))


def store_by_place(rows: DataFrame, location_col: str, folder: str, rows_per_file: int) -> None:
    """Writes ``rows`` along the curve, with at most ``rows_per_file`` in a file.

    Rows without a point come first.  There are at most twice as many files as
    needed, and one.  A place that very many rows share is spread over files.
    """
    spark = rows.sparkSession
    parts = min(rows.count() // rows_per_file, int(spark.conf.get("spark.sql.shuffle.partitions")))
    location = F.col(location_col)
    key, spread = curve_key(point_lon(location), point_lat(location)), F.xxhash64(*rows.columns)
    placed = rows.withColumn("_key", key).withColumn("_spread", spread)
    (placed.repartitionByRange(max(parts, 1), "_key", "_spread").sortWithinPartitions("_key", "_spread")
     .drop("_key", "_spread").write.option("maxRecordsPerFile", rows_per_file).option("compression", "snappy")
     .parquet(f"{folder}/rows"))
    stored = spark.read.parquet(f"{folder}/rows")
    lon, lat = point_lon(location), point_lat(location)
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(lon).alias("west"), F.max(lon).alias("east"), F.min(lat).alias("south"), F.max(lat).alias("north")
    ).coalesce(1).write.parquet(f"{folder}/bounds")


def read_area(spark: SparkSession, folder: str, location_col: str, west: float, south: float,
              east: float, north: float) -> DataFrame:
    """Rows with a point in the area, its borders included; opens only files that can hold some."""
    files = [r["file"] for r in spark.read.parquet(f"{folder}/bounds").where(
        (F.col("west") <= east) & (F.col("east") >= west) & (F.col("south") <= north)
        & (F.col("north") >= south)).select("file").collect()]
    location = F.col(location_col)
    whole = spark.read.parquet(f"{folder}/rows")
    rows = spark.read.schema(whole.schema).parquet(*files) if files else whole.limit(0)
    return rows.where(point_lon(location).between(west, east) & point_lat(location).between(south, north))


def files_per_cell(spark: SparkSession, folder: str, location_col: str) -> DataFrame:
    """Per cell of one degree its ``vehicles``, and how many files a query for it opens, of all."""
    location = F.col(location_col)
    cells = spark.read.parquet(f"{folder}/rows").groupBy(
        F.floor(point_lon(location)).alias("cell_lon"), F.floor(point_lat(location)).alias("cell_lat")).agg(
        F.count("*").alias("vehicles")).where("cell_lon is not null")
    bounds = spark.read.parquet(f"{folder}/bounds")

    def near(degrees: Column) -> Column:
        return F.greatest(F.least(degrees, F.lit(FAR)), F.lit(-FAR)).cast("int")

    reached = bounds.where("west is not null").select(
        *(F.floor(c).alias(c) for c in ("west", "east", "south", "north")),
        F.explode(F.sequence(near(F.floor("west")), near(F.floor("east")))).alias("lon")).select(
        "*", F.explode(F.sequence(near(F.col("south")), near(F.col("north")))).alias("lat"))
    found = cells.join(reached, (near(F.col("cell_lon")) == F.col("lon")) & (near(F.col("cell_lat")) == F.col("lat"))
                       & F.col("cell_lon").between(F.col("west"), F.col("east"))
                       & F.col("cell_lat").between(F.col("south"), F.col("north")))
    return found.groupBy("cell_lon", "cell_lat").agg(
        F.first("vehicles").alias("vehicles"), F.count("*").alias("files_read")).withColumn(
        "files_total", F.lit(bounds.count()))
