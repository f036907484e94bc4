"""File access from Python tasks, for the paths that Spark's own readers and writers take."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority that Spark gives it.

    A path without a scheme belongs to the cluster's default file system, which
    only the session's Hadoop settings name, so this is resolved before a path
    is handed to tasks.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).makeQualified(hadoop_path).toString()


def split_scheme(path: str) -> tuple[str, str, str]:
    """Scheme, authority and plain path of a qualified path.

    Hadoop writes paths as they are, without percent escapes, so blanks and
    non-ASCII letters stay as they stand.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return "file", "", path
    if not rest.startswith("//"):
        return scheme, "", rest
    authority, slash, tail = rest[2:].partition("/")
    return scheme, authority, slash + tail


def open_file_system(path: str):
    """The pyarrow file system of a qualified path, and the path within it."""
    from pyarrow import fs

    scheme, authority, plain = split_scheme(path)
    if scheme == "file":
        return fs.LocalFileSystem(), plain
    if scheme in ("s3", "s3a", "s3n"):
        return fs.S3FileSystem(), authority + plain
    if scheme in ("gs", "gcs"):
        return fs.GcsFileSystem(), authority + plain
    if scheme in ("hdfs", "viewfs"):
        host, _, port = authority.partition(":")
        host = host if scheme == "hdfs" and host else "default"
        return fs.HadoopFileSystem(host, int(port or 0)), plain
    return fs.FileSystem.from_uri(path)
