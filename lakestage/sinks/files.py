"""File-system steps that the DataFrame API does not offer.

Spark names its output files itself.  Giving the single file of an export a
stable name needs a rename through Hadoop's ``FileSystem``, which PySpark
reaches only through the JVM gateway (not available under Spark Connect);
that access is kept in this one module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path, jvm


def rename_single_output(
    spark: SparkSession, folder: str, suffix: str, file_name: str | None
) -> str:
    """Rename the one data file Spark wrote in ``folder`` to ``file_name``.

    Returns the final path.  Fails when the folder does not hold exactly one
    data file, rather than guessing which one to keep.
    """
    fs, base, jvm = _filesystem(spark, folder)
    parts = [
        st.getPath() for st in fs.listStatus(base)
        if st.isFile() and st.getPath().getName().startswith("part-")
        and st.getPath().getName().endswith(suffix)
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one {suffix} file in {folder}, found {len(parts)}")
    if not file_name:
        return parts[0].toString()
    if "/" in file_name:
        raise ValueError(f"file name must not contain a folder: {file_name!r}")
    target = jvm.org.apache.hadoop.fs.Path(base, file_name)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not rename {parts[0].toString()} to {file_name}")
    return target.toString()


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p, _ = _filesystem(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a schema definition."""
    fs, p, _ = _filesystem(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Content of a small text file on any Hadoop file system."""
    fs, p, jvm = _filesystem(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
