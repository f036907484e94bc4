"""One trade-data release as Spark DataFrames, with its cleaning steps wired up.

A release is a file listing of the input folder, the raw flow rows of its
flow files (text bound to columns by header name), and the two lookups.  The
class builds the shared intermediate results once -- the file catalog, the
per-file verdicts, the clean flows, the enriched flows -- so that every job
reads the same definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflows.operators import clean as C
from tradeflows.operators.enrich import enrich_flows
from tradeflows.operators.sampling import sample_enriched
from tradeflows.runtime import materialize, stage_table
from tradeflows.schema import RECORD_SCHEMA
from tradeflows.sources.catalog import file_listing, input_folder, require_lookups
from tradeflows.sources.folder import other_columns
from tradeflows.sources.lookups import load_countries, load_products

# Table files of a release folder, stored as Parquet.
TABLES = ("flow_records", "flow_files", "countries", "products", "run_requests")


def read_tables(spark: SparkSession, data_dir: str, names=TABLES) -> dict[str, DataFrame]:
    """The release tables stored as ``<data_dir>/<name>.parquet``."""
    return {n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in names}


def _snapshot(spark: SparkSession, data_dir: str, names) -> tuple:
    """Size, file count and modification time of each table, to notice a changed table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{n}.parquet")
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        out.append((n, summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return tuple(out)


# Releases opened from tables in this process, by session, folder and table snapshot.
_OPENED: dict = {}


class NoAcceptedFile(ValueError):
    """Every flow file of the release was rejected, or there is none."""


@dataclass
class Release:
    listing: DataFrame
    records: DataFrame
    raw_countries: DataFrame
    raw_products: DataFrame
    input_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, input_dir: str | None = None) -> "Release":
        """The release stored as tables in ``data_dir``.

        Opening the same unchanged tables again in one session returns the same
        release, so its per-file verdicts are computed once for all jobs.
        """
        names = ("flow_records", "flow_files", "countries", "products")
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_dir, _snapshot(spark, data_dir, names))
        if key not in _OPENED:
            t = read_tables(spark, data_dir, names)
            folder = input_dir if input_dir is not None else input_folder(t["flow_files"])
            _OPENED[key] = cls(t["flow_files"], t["flow_records"], t["countries"], t["products"], folder)
        return _OPENED[key]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Release":
        """A release read straight from a folder of CSV files, with all columns that its files have."""
        from tradeflows.sources import folder as D
        from tradeflows.schema import ROLE_FLOWS
        D.register_for_workers()
        listing = materialize(D.list_folder(spark, folder))
        root = input_folder(listing)
        files = file_listing(listing, root)
        lookups = require_lookups(files.select("path", "file_name", "role", "selected"))
        flow_paths = files.where((F.col("role") == ROLE_FLOWS) & F.col("selected")).select("path", "header")
        records = D.read_flow_records(flow_paths, D.other_columns(flow_paths))
        return cls(listing, records, D.read_lookup_file(spark, lookups["countries"]),
                   D.read_lookup_file(spark, lookups["products"]), root)

    def _once(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def files(self) -> DataFrame:
        """Top-level CSV files with role, selection and header."""
        return file_listing(self.listing, self.input_dir)

    def catalog(self) -> DataFrame:
        return self.files().select("path", "file_name", "role", "selected")

    def check_lookups(self) -> dict[str, str]:
        """Fail unless both lookup files are present; their paths by role."""
        return self._once("lookups", lambda: require_lookups(self.catalog()))

    def countries(self) -> DataFrame:
        return load_countries(self.raw_countries)

    def products(self) -> DataFrame:
        return load_products(self.raw_products)

    def status(self) -> DataFrame:
        """Per-file verdicts, computed once and kept in the shared folder."""
        return self._once("status", lambda: materialize(C.flow_file_status(self.files(), self.records)))

    def require_accepted(self) -> None:
        """Fail when no flow file is accepted."""
        def check():
            if self.status().where(F.col("accepted")).limit(1).count() == 0:
                raise NoAcceptedFile("no flow file was accepted")
            return True
        self._once("accepted", check)

    def union(self) -> DataFrame:
        """Typed rows of the accepted files; fails when no file is accepted."""
        self.require_accepted()
        return C.union_flows(self.records, self.status())

    def others(self) -> tuple[str, ...]:
        """Columns of the accepted flow files besides the flow columns."""
        def find():
            known = [c for c in self.records.columns if c not in RECORD_SCHEMA.fieldNames()]
            if not known:
                return ()
            return tuple(c for c in other_columns(self.status().where("accepted")) if c in known)
        return self._once("others", find)

    def clean(self) -> DataFrame:
        """Clean flows: file_name, line_no, t, i, j, k, v, q and other columns; fails when no file is accepted."""
        self.require_accepted()
        return C.clean_flows(self.records, self.status(), self.others())

    def enriched(self, keep: tuple = ()) -> DataFrame:
        """Enriched flows, with ``keep`` columns of the clean flows appended."""
        return enrich_flows(self.clean(), self.countries(), self.products(), keep)

    def sample(self, fraction: float, seed: int) -> DataFrame:
        """The stratified sample of the enriched flows."""
        # The sample passes over the flows three times; their text is parsed and stored once, for all samples.
        clean = self._once("parsed", lambda: stage_table(self.clean(), "clean-flows"))
        return sample_enriched(clean, self.countries(), self.products(), fraction, seed)
