"""Read a release folder of CSV files directly.

``list_folder`` lists every file below a folder with Spark's binary-file
source, which reads only file metadata when the content column is not
selected, and adds each CSV file's header line.  ``read_flow_records`` turns
flow CSV files into raw flow rows: every field as text exactly as written,
bound to its column by the header's names (files may order their columns
differently or lack one), with the file name and line number of each row.

Spark's CSV reader binds columns by position and does not report line numbers,
so files are read as lines, large ones in many tasks.  A small table of line counts
per block of a file gives each line its number.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflows import paths
from tradeflows.functions.text import csv_fields, ends_inside_quotes, header_columns
from tradeflows.runtime import materialize, small_side, stage_table
from tradeflows.schema import FLOW_COLUMNS, FLOW_KEYS, ROLE_FLOWS, ROW_ID, check_names
from tradeflows.sources.catalog import file_listing, input_folder

_HEADER_SCHEMA = "path string, header string"

# Quoted fields of product lookups and notes hold a few lines; no record has this many.
MAX_RECORD_LINES = 10_000


def _first_lines(batches):
    import pandas as pd
    for pdf in batches:
        headers = []
        for p in pdf["path"]:
            header = None
            if p.lower().endswith((".csv", ".csv.bak")):
                fs, local = paths.open_file_system(p)
                head = b""
                with fs.open_input_stream(local) as f:
                    while b"\n" not in head and (piece := f.read(1 << 16)):
                        head += piece
                header = head.split(b"\n")[0].decode("utf-8", errors="replace").removesuffix("\r").lstrip("\ufeff") if head else None
            headers.append(header)
        yield pd.DataFrame({"path": pdf["path"], "header": headers})


def with_headers(files: DataFrame) -> DataFrame:
    """``files`` (with a ``path`` column) plus each CSV file's first line as ``header``."""
    n = max(1, files.count())
    headers = files.select("path").repartition(min(n, 1024)).mapInPandas(_first_lines, _HEADER_SCHEMA)
    return files.drop("header").join(headers, "path", "left")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive listing of ``folder``: path, size_bytes, modified_at, header."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    return with_headers(files)


def _numbered_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """``path, line_no, value`` of every line of ``files``."""
    # Names are taken as they are, not as patterns.
    names = [re.sub(r"([\\\[\]{}*?])", r"\\\1", name) for name in files]
    # The metadata column writes paths with percent escapes, the listing as they are.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(names).select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    # Stored once, so that blocks and places stay the same in every later pass.
    lines = stage_table(lines, "csv-lines")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines")).select(
        "path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(small_side(blocks), ["path", "block"]).select(
        "path", "block", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def _states(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """``rows`` with ``closed`` and ``opened`` telling the state after each row, for a start with no open quote and with one.

    Before, they tell what that row alone makes of either state: it keeps it, swaps it or
    sets it.  So the state is what was set last, swapped as often as the rows since then say.
    """
    so_far = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_odd", F.count_if(F.col("closed") & ~F.col("opened")).over(so_far) % 2 == 1)
    was_set = F.when(F.col("closed") == F.col("opened"), F.col("closed") != F.col("_odd"))
    rows = rows.withColumn("_set", F.last(was_set, ignorenulls=True).over(so_far))
    return rows.withColumns({name: F.coalesce(F.col("_set"), F.lit(start)) != F.col("_odd")
                             for name, start in (("closed", False), ("opened", True))}).drop("_odd", "_set")


def _long_records(lines: DataFrame) -> DataFrame:
    """``path, first, last``: the lines at which records with line breaks inside quotes begin and end.

    Only lines with quotes are looked at: first within each block of a file, then
    from block to block, so that no task holds a whole file.
    """
    quoted = lines.where(F.col("value").contains('"')).select(
        "path", "block", "line_no", ends_inside_quotes("value").alias("closed"),
        ends_inside_quotes(F.concat(F.lit('"'), F.col("value"))).alias("opened"))
    if quoted.where("closed").isEmpty():
        return quoted.select("path", F.col("line_no").alias("first"), F.col("line_no").alias("last")).limit(0)
    quoted = stage_table(_states(quoted, ["path", "block"], "line_no"), "quoted-lines")
    ends = quoted.groupBy("path", "block").agg(F.max_by(F.struct("closed", "opened"), "line_no").alias("end")).select("path", "block", "end.*")
    blocks = Window.partitionBy("path").orderBy("block")
    starts = _states(ends, ["path"], "block").select("path", "block", F.coalesce(F.lag("closed").over(blocks), F.lit(False)).alias("start"))
    state = quoted.join(small_side(starts), ["path", "block"]).withColumn("after", F.when(F.col("start"), F.col("opened")).otherwise(F.col("closed")))
    before = F.coalesce(F.lag("after").over(Window.partitionBy("path", "block").orderBy("line_no")), F.col("start"))
    state = state.withColumn("before", before).where("before != after")
    # Such lines take turns in opening and closing a field.
    order = Window.partitionBy("path").orderBy("line_no")
    return state.select("path", F.col("line_no").alias("first"), F.lead("line_no").over(order).alias("last"), "after").where(
        "after and last is not null").drop("after")


def _csv_records(lines: DataFrame) -> DataFrame:
    """Lines joined into records: a line break inside a quoted field does not end its record.

    A record of more than ``MAX_RECORD_LINES`` lines comes from a stray quote: its
    lines stay apart, and the first, whose quote is left open, makes the file unreadable.
    """
    spans = _long_records(lines).where(F.col("last") - F.col("first") < MAX_RECORD_LINES)
    inside = stage_table(spans.select("path", "first", F.explode(F.sequence("first", "last")).alias("line_no")), "record-lines")
    lines = lines.select("path", "line_no", "value")
    if inside.isEmpty():
        return lines
    placed = lines.join(small_side(inside), ["path", "line_no"], "left")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda line: line["value"]), "\n")
    joined = placed.where("first is not null").groupBy("path", "first").agg(text.alias("value"))
    return placed.where("first is null").select("path", "line_no", "value").unionAll(joined)


def parse_csv_files(listing: DataFrame, columns: list[str]) -> DataFrame:
    """``path, line_no`` and the given columns of every record of the listed files, and ``readable``.

    ``listing`` needs ``path`` and ``header``.  Columns are bound by the names in each file's
    header; a field that its record or the header lacks is null.  A record with more fields than
    the header, or with a quote that is never closed, is not readable.  Empty
    lines give no row but count as lines.
    """
    spark = listing.sparkSession
    files = [row["path"] for row in listing.select("path").distinct().collect()]
    if not files:
        schema = ", ".join(f"`{name}` string" for name in columns)
        return spark.createDataFrame([], f"path string, line_no long, {schema}, readable boolean")
    headers = listing.select("path", header_columns("header").alias("_names"))
    records = _csv_records(_numbered_lines(spark, files)).where("line_no > 1").withColumn("value", F.regexp_replace("value", r"\r\z", ""))
    rows = records.where("value != ''").join(small_side(headers), "path").select(
        "path", "line_no", "_names", csv_fields("value").alias("_fields"), ends_inside_quotes("value").alias("_open"))

    def field(name: str) -> Column:
        at = F.array_position("_names", F.lit(name)).cast("int")
        return F.when(at > 0, F.get("_fields", at - 1)).alias(name)

    return rows.select("path", "line_no", *map(field, columns),
                       (~F.col("_open") & (F.size("_fields") <= F.size("_names"))).alias("readable"))


def parse_flow_files(listing: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Raw flow rows of the listed files, with ``others`` as further columns, and ``readable`` (see ``parse_csv_files``)."""
    rows = parse_csv_files(listing, [*FLOW_COLUMNS, *others])
    file_name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    return rows.select(file_name, "line_no", *[F.col(f"`{c}`") for c in (*FLOW_COLUMNS, *others)], "readable")


def other_columns(listing: DataFrame) -> tuple[str, ...]:
    """Names in the headers of the listed flow files besides the flow columns, in code-point order.

    Headers without the key columns don't count, as their files hold no flows.  Names that
    differ only in case from one another or from a column that every flow has can't stand side by side; the
    error names them.
    """
    names = listing.select(header_columns("header").alias("names")).where(
        F.size(F.array_intersect("names", F.array(*map(F.lit, FLOW_KEYS)))) == len(FLOW_KEYS))
    found = sorted(row["name"] for row in names.select(F.explode("names").alias("name")).distinct().collect()
                   if row["name"] and row["name"] not in FLOW_COLUMNS)
    check_names((*ROW_ID, *FLOW_COLUMNS, *found))
    return tuple(found)


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """A lookup CSV file with every field as text, read like the flow files; only empty fields are null.

    A file that can't be read whole is an error, as labels would be missing without notice.
    """
    listing = materialize(with_headers(spark.createDataFrame([(path,)], "path string")))
    header = listing.select(F.explode(header_columns("header")).alias("name")).collect()
    names = [row["name"] for row in header if row["name"]]
    check_names(("path", "line_no", "readable", *names))
    rows = stage_table(parse_csv_files(listing, names), "lookup-rows")
    bad = rows.where("not readable").agg(F.min("line_no")).first()[0]
    if not names or bad is not None:
        raise ValueError(f"lookup file can't be read, line {bad or 1}: {path}")
    return rows.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in names])


def read_flow_records(listing: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Raw flow rows of the listed files (see ``parse_flow_files``), stored so that they are parsed once.

    A record that is not readable stays as a row without values, which no flow
    schema can hold, so that its file is rejected.
    """
    rows = parse_flow_files(listing, others)
    values = [F.when(F.col("readable"), F.col(f"`{c}`")).alias(c) for c in (*FLOW_COLUMNS, *others)]
    return stage_table(rows.select("file_name", "line_no", *values), "flow-records")


def read_release_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Raw rows of the flow files in ``folder`` that can be read whole, and the others' names.

    The second table has ``file_name`` and ``line_no``, the first line that is not readable.
    """
    listing = list_folder(spark, folder)
    files = file_listing(listing, input_folder(listing)).where((F.col("role") == ROLE_FLOWS) & F.col("selected"))
    rows = stage_table(parse_flow_files(files), "flow-records")
    unreadable = rows.where("not readable").groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return rows.join(small_side(unreadable.select("file_name")), "file_name", "left_anti").drop("readable"), unreadable


def register_for_workers() -> None:
    """Ship this module's task functions by value, so workers need no install."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(paths)
