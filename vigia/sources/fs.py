"""Small file-system checks through the cluster's Hadoop file system (works for HDFS, S3, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path for ``path``: a folder as is, a single file as a one-name glob
    (file sources require a folder as their base)."""
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder that the calling job made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file (metadata such as a table schema) from the driver."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its final name, which must be free."""
    fs, p = _fs_path(spark, source)
    _, q = _fs_path(spark, target)
    if fs.exists(q) or not fs.rename(p, q):
        raise FileExistsError(f"{target} was written by another job")
