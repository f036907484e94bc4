"""Data writers and single-file outputs.

Data is written by Spark's own writers (or the Arrow IPC data source in
``sinks.arrow_ipc``) from the executors, as folders of part files under the
output name.  The summary and the manifest are small, bounded records; they
are written as single files through the cluster file system from the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeflows.paths import qualified
from tradeflows.schema import SUMMARY_HEADER

# CSV options that keep text exactly: doubled quotes, no trimming.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""', "lineSep": "\n",
}
# Text in quotes may hold line breaks, so a CSV file is read by one task; longer output goes to more files.
CSV_FILE_ROWS = 500_000
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": ""}
# Spark reads both an empty field and a quoted empty text as null; a quoted
# empty text is first read as this marker, then turned back into ''.
_EMPTY_MARK = "\u0000"


def publish_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new hidden folder beside ``path``, then rename it to ``path``.

    Readers see the earlier output, for a moment none, or the whole new one,
    never a part of either.  Earlier output is not deleted: it moves to a hidden
    folder ``.<name>.<id>.replaced`` beside it, for the folder's owner to remove.
    """
    jvm, target, fs = _hadoop_path(spark, path)
    parent, name = target.getParent(), f".{target.getName()}.{uuid.uuid4().hex[:12]}"
    fresh, replaced = (jvm.org.apache.hadoop.fs.Path(parent, f"{name}.{end}") for end in ("new", "replaced"))
    fs.mkdirs(parent)
    write(fresh.toString())
    if fs.exists(target) and not fs.rename(target, replaced):
        raise OSError(f"cannot move earlier output aside: {path}")
    if not fs.rename(fresh, target):
        raise OSError(f"cannot publish {path}")
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    return publish_folder(df.sparkSession, path, lambda fresh: df.write.parquet(fresh))


def write_csv(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``df`` as CSV part files with a header line, values untrimmed."""
    writer = df.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS)
    return publish_folder(df.sparkSession, path, lambda fresh: writer.csv(fresh, compression=compression))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with the given schema.

    Empty fields become null and quoted empty texts become ''.
    """
    from pyspark.sql import functions as F
    df = spark.read.options(**CSV_READ_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def write_feather(df: DataFrame, path: str) -> str:
    """Write ``df`` as Arrow IPC files under ``path``, replacing earlier output."""
    from tradeflows.sinks.arrow_ipc import register
    spark = df.sparkSession
    register(spark)
    return publish_folder(
        spark, path, lambda fresh: df.write.format("arrow_ipc").mode("overwrite").save(qualified(spark, fresh)))


def read_feather(spark: SparkSession, path: str) -> DataFrame:
    """Read Arrow IPC output written by ``write_feather``."""
    from tradeflows.sinks.arrow_ipc import register
    register(spark)
    return spark.read.format("arrow_ipc").load(qualified(spark, path))


def write_data(df: DataFrame, path: str, file_format: str, csv_compression: str = "none") -> str:
    """Write ``df`` at ``path`` in ``file_format`` (parquet, feather or csv); the first two are always compressed."""
    writers = {"parquet": write_parquet, "feather": write_feather, "csv": write_csv}
    if file_format not in writers:
        raise ValueError(f"unsupported format: {file_format!r}")
    if file_format == "csv":
        return write_csv(df, path, csv_compression)
    return writers[file_format](df, path)


def read_data(spark: SparkSession, path: str, file_format: str, schema: T.StructType) -> DataFrame:
    """Read data written by ``write_data`` back, columns in ``schema`` order."""
    if file_format == "parquet":
        df = spark.read.parquet(path)
    elif file_format == "feather":
        df = read_feather(spark, path)
    elif file_format == "csv":
        return read_csv(spark, path, schema)
    else:
        raise ValueError(f"unsupported format: {file_format!r}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path`` on the cluster file system."""
    _, target, fs = _hadoop_path(spark, path)
    return fs.exists(target)


def write_text_file(spark: SparkSession, path: str, text: str) -> str:
    """Publish ``text`` as the single file ``path`` on the cluster file system.

    The text goes to a hidden file beside the target, which is then renamed
    over the target in one step, so readers see the old or the new file,
    never a partial one.
    """
    jvm, target, fs = _hadoop_path(spark, path)
    parent = target.getParent()
    fs.mkdirs(parent)
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    ctx.rename(fs.makeQualified(tmp), fs.makeQualified(target), opts)
    return path


def _csv_field(value) -> str:
    """One CSV field: nulls empty, '' as a quoted empty text, quotes doubled when needed."""
    if value is None:
        return ""
    text = repr(value) if isinstance(value, float) else str(value)
    if text == "" or any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def summary_csv_text(rows: list) -> str:
    """The summary file: the fixed header line, then one line per position."""
    lines = [",".join(_csv_field(h) for h in SUMMARY_HEADER)]
    lines += [",".join(_csv_field(v) for v in r) for r in rows]
    return "\n".join(lines) + "\n"


def write_summary(report: DataFrame, path: str) -> str:
    """Write the summary report as one CSV file with the summary's fixed headers.

    The report holds one row per rank of its largest block (the top tens, the
    years and three metrics), so it is gathered to the driver and published
    as a single file.
    """
    cols = ["country", "exporter_total", "product_code", "product_description", "product_total",
            "year", "year_total", "metric", "value"]
    rows = [tuple(r[c] for c in cols) for r in report.orderBy("position").collect()]
    return write_text_file(report.sparkSession, path, summary_csv_text(rows))


SUMMARY_FILE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("exporter_total", T.DoubleType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_total", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("year_total", T.DoubleType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary file's data lines by column position, numbered from 1."""
    from pyspark.sql import functions as F
    from pyspark.sql import Window
    df = read_csv(spark, path, SUMMARY_FILE_SCHEMA)
    # The file is one small partition read in order; number its lines as read.
    df = df.withColumn("_i", F.monotonically_increasing_id())
    return df.select(F.row_number().over(Window.orderBy("_i")).cast("bigint").alias("line_no"),
                     *SUMMARY_FILE_SCHEMA.fieldNames())


def write_json_record(spark: SparkSession, path: str, record: dict) -> str:
    """Publish one JSON object as the single file ``path``, null fields kept."""
    return write_text_file(spark, path, json.dumps(record, ensure_ascii=False) + "\n")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    _, p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))
