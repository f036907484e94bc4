"""Ingest flow files as they arrive, exactly once, across restarts.

The stream's source is a folder of file-arrival notices: one small Parquet
file per landed input file, carrying the listing entry (path, size,
modification time, header line) -- what a storage event feed or a periodic
listing produces.  Spark's file source picks up new notices in modification
order and records in its checkpoint which notices each micro-batch took, so
a file already taken is never read again.

Each micro-batch judges its flow files whole, by the same rules as the batch
job, because a file's rows arrive together with its notice:

* accepted files append their clean flows to the target table,
* rejected files are added to the quarantine list with their reason,
* with lookups given, accepted flows are labelled and appended to the
  enriched output, and their yearly value is added to the yearly totals.

Every output of micro-batch ``n`` is written to a ``batch=n`` folder in
overwrite mode.  A batch that is replayed after a crash therefore replaces
what its first attempt wrote, and nothing is counted twice.  Yearly totals
are kept as per-batch deltas and summed when read, so a late revision simply
adds to its own year whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflows.operators import clean as C
from tradeflows.operators.enrich import enrich_flows
from tradeflows.schema import ENRICHED_SCHEMA, ROLE_FLOWS
from tradeflows.sources.catalog import file_listing

# Spark's file source passes over files older than this, counted back from the
# newest one seen.  Files keep their dates when they are copied, so a late file may
# be of any age; a century takes them all.
MAX_FILE_AGE = "36500d"

# One file-arrival notice: the listing entry of a landed file.
LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
])

CLEAN_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("k", T.StringType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("q", T.DoubleType()),
])

REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("bad_rows", T.LongType()),
    T.StructField("first_bad_line", T.LongType()),
])

YEARLY_SCHEMA = T.StructType([
    T.StructField("year", T.LongType()),
    T.StructField("total_trade_value", T.DoubleType()),
])


@dataclass
class FlowIngest:
    """A restartable stream from arrival notices to clean, labelled flows.

    ``records_for`` maps a DataFrame of ``file_name`` values to the raw rows
    of those files (text bound by header name, as ``flow_records``).
    ``countries`` and ``products`` are read once when the stream starts and
    held fixed; without them only the clean flows and the quarantine list
    are kept.
    """
    spark: SparkSession
    notices_dir: str
    input_dir: str
    output_dir: str
    checkpoint_dir: str
    records_for: Callable[[DataFrame], DataFrame] | None
    countries: DataFrame | None = None
    products: DataFrame | None = None
    max_files_per_trigger: int = 1
    watch_csv_files: bool = False

    @classmethod
    def watching_folder(cls, spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                        countries: DataFrame | None = None, products: DataFrame | None = None,
                        max_files_per_trigger: int = 1) -> "FlowIngest":
        """A stream over a landing folder of CSV files themselves.

        New files in ``landing_dir`` (not its sub-folders) are the notices;
        each micro-batch reads its flow files' header lines and rows straight
        from the files, as the batch reader does.
        """
        from tradeflows.paths import qualified
        folder = qualified(spark, landing_dir)
        return cls(spark, folder, folder, output_dir, checkpoint_dir, None, countries, products,
                   max_files_per_trigger, watch_csv_files=True)

    # Output folders.
    @property
    def target_dir(self) -> str:
        return self.output_dir.rstrip("/") + "/clean_flows"

    @property
    def quarantine_dir(self) -> str:
        return self.output_dir.rstrip("/") + "/rejected_files"

    @property
    def enriched_dir(self) -> str:
        return self.output_dir.rstrip("/") + "/enriched_flows"

    @property
    def yearly_dir(self) -> str:
        return self.output_dir.rstrip("/") + "/yearly_deltas"

    def notices(self) -> DataFrame:
        """The stream of arrival notices, oldest first."""
        if self.watch_csv_files:
            files = (
                self.spark.readStream.format("binaryFile")
                .schema("path string, modificationTime timestamp, length long, content binary")
                .option("maxFilesPerTrigger", self.max_files_per_trigger)
                .option("latestFirst", "false")
                .option("maxFileAge", MAX_FILE_AGE)
                .load(self.notices_dir)
            )
            return files.select(
                "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
                F.lit(None).cast("string").alias("header"),
            )
        return (
            self.spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .option("latestFirst", "false")
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(self.notices_dir)
        )

    def process_batch(self, notices: DataFrame, batch_id: int) -> None:
        """Judge, clean and write the flow files of one micro-batch."""
        files = file_listing(notices, self.input_dir).where(F.col("role") == ROLE_FLOWS)
        if self.watch_csv_files:
            from tradeflows.sources import folder as D
            D.register_for_workers()
            files = D.with_headers(files)
        files = files.persist()
        try:
            if self.watch_csv_files:
                rows = D.read_flow_records(files).persist()
            else:
                rows = self.records_for(files.select("file_name"))
            status = C.flow_file_status(files, rows).persist()
            try:
                clean = C.clean_flows(rows, status)
                part = f"batch={batch_id}"
                clean.write.mode("overwrite").parquet(f"{self.target_dir}/{part}")
                C.skip_bad_files(status).write.mode("overwrite").parquet(f"{self.quarantine_dir}/{part}")
                if self.countries is not None and self.products is not None:
                    enriched = enrich_flows(self.spark.read.parquet(f"{self.target_dir}/{part}"),
                                            self.countries, self.products)
                    enriched.write.mode("overwrite").parquet(f"{self.enriched_dir}/{part}")
                    (self.spark.read.parquet(f"{self.enriched_dir}/{part}")
                     .groupBy(F.col("t").alias("year")).agg(F.sum("v").alias("total_trade_value"))
                     .write.mode("overwrite").parquet(f"{self.yearly_dir}/{part}"))
            finally:
                status.unpersist()
                if self.watch_csv_files:
                    rows.unpersist()
        finally:
            files.unpersist()

    def start(self, available_now: bool = True):
        """Start the stream; with ``available_now`` it takes every waiting notice and stops."""
        if self.countries is not None:
            self.countries = self.countries.persist()
        if self.products is not None:
            self.products = self.products.persist()
        writer = self.notices().writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_available(self) -> None:
        """Process every waiting notice, then return."""
        q = self.start(available_now=True)
        try:
            q.awaitTermination()
        finally:
            for lookup in (self.countries, self.products):
                if lookup is not None:
                    lookup.unpersist()
        if q.exception() is not None:
            raise q.exception()

    # Readers of the outputs.
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        from tradeflows.sinks.files import folder_exists
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(path)
        return df.select(*schema.fieldNames())

    def clean_flows(self) -> DataFrame:
        """The target table: clean flows of every accepted file taken so far."""
        return self._read(self.target_dir, CLEAN_SCHEMA)

    def rejected_files(self) -> DataFrame:
        """The quarantine list: every rejected file taken so far, with its reason."""
        return self._read(self.quarantine_dir, REJECTED_SCHEMA)

    def enriched_flows(self) -> DataFrame:
        """Labelled flows of every accepted file taken so far."""
        return self._read(self.enriched_dir, ENRICHED_SCHEMA)

    def yearly_totals(self) -> DataFrame:
        """Running yearly totals: the per-batch deltas summed per year."""
        deltas = self._read(self.yearly_dir, YEARLY_SCHEMA)
        return deltas.groupBy("year").agg(F.sum("total_trade_value").alias("total_trade_value"))


def table_records(records: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """``records_for`` over a table of raw rows: the rows of the given files.

    A micro-batch names at most ``max_files_per_trigger`` files, so their
    names are gathered and applied as a filter on ``file_name``; when the
    table is partitioned by file name, the scan reads only those files'
    folders instead of the whole table.
    """
    def rows_of(names: DataFrame) -> DataFrame:
        wanted = sorted({r["file_name"] for r in names.select("file_name").distinct().collect()})
        return records.where(F.col("file_name").isin(wanted))
    return rows_of
