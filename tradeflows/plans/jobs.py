"""Named jobs over a folder of release tables.

Each job takes a Spark session and a folder holding the release tables as
``<name>.parquet`` (``flow_records``, ``flow_files``, ``countries``,
``products``, ``run_requests``) and returns a DataFrame.  Jobs that write
files place them under ``runtime.output_root(spark)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflows.operators import clean as C
from tradeflows.operators import enrich as E
from tradeflows.operators import exchange as T
from tradeflows.operators import profile as P
from tradeflows.operators import sampling as S
from tradeflows.operators import specialisation as X
from tradeflows.operators import summary as M
from tradeflows.operators.quantities import repair_quantities as repair_flow_quantities
from tradeflows.plans import batch as B
from tradeflows.plans.options import RunOptions
from tradeflows.plans.options import validate_run_options as validate_options_table
from tradeflows.plans.release import Release, read_tables
from tradeflows.plans.submissions import run_submitted_jobs as run_all_submitted
from tradeflows.runtime import output_root, under
from tradeflows.schema import DEFAULT_FRACTION, ENRICHED_COLUMNS, ENRICHED_SCHEMA, ROW_ID, SAMPLE_HASH_COLUMNS
from tradeflows.sinks import files as W
from tradeflows.sources.lookups import read_table as read_table_file

# Seed of the repeatable samples drawn by the named jobs.
SAMPLE_SEED = 42


def _release(spark: SparkSession, data_dir: str) -> Release:
    return Release.from_tables(spark, data_dir)


# --- files and raw rows -----------------------------------------------------

def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each top-level CSV file of the release folder."""
    r = _release(spark, data_dir)
    r.check_lookups()
    return r.catalog()


def scan_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw flow row typed, with ``row_ok`` flagging rows the schema cannot hold."""
    return C.scan_flows(read_tables(spark, data_dir, ("flow_records",))["flow_records"])


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes and measures trimmed, with missing tokens as nulls."""
    return C.normalize_missing(read_tables(spark, data_dir, ("flow_records",))["flow_records"])


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the flow schema cannot hold, with the columns at fault."""
    return C.quarantine_bad_rows(read_tables(spark, data_dir, ("flow_records",))["flow_records"])


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow files rejected whole, with the reason."""
    r = _release(spark, data_dir)
    r.require_accepted()
    return C.skip_bad_files(r.status())


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing measures, bad and late rows and the verdict of each flow file."""
    return C.file_quality_report(_release(spark, data_dir).status())


def union_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of all accepted flow files, missing measures still null."""
    r = _release(spark, data_dir)
    r.require_accepted()
    return r.union()


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flows: accepted rows with missing measures set to zero."""
    r = _release(spark, data_dir)
    r.require_accepted()
    return r.clean()


def cast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes of clean flows, padded and unpadded, and whether each finds a product."""
    r = _release(spark, data_dir)
    return C.cast_keys(r.clean(), r.products())


# --- lookups ------------------------------------------------------------------

def load_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup with an integer key."""
    return _release(spark, data_dir).countries()


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product lookup with text codes."""
    return _release(spark, data_dir).products()


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table read through the suffix-dispatching table reader."""
    return read_table_file(spark, f"{data_dir.rstrip('/')}/products.parquet")


def role_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup in its exporter and importer roles."""
    return E.role_columns(_release(spark, data_dir).countries())


def duplicate_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys listed more than once."""
    r = _release(spark, data_dir)
    return E.duplicate_lookup_keys(r.countries(), r.products())


# --- enrichment -----------------------------------------------------------------

def join_exporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flows with exporter labels."""
    r = _release(spark, data_dir)
    return E.join_exporter(r.clean().select("file_name", "line_no", "i"), r.countries())


def join_importer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flows with importer labels."""
    r = _release(spark, data_dir)
    return E.join_importer(r.clean().select("file_name", "line_no", "j"), r.countries())


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flows with product descriptions."""
    r = _release(spark, data_dir)
    return E.join_product(r.clean().select("file_name", "line_no", "k"), r.products())


def enrich_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen-column enriched flows."""
    r = _release(spark, data_dir)
    r.require_accepted()
    return r.enriched()


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of clean flows missing from the lookups, with rows and value."""
    r = _release(spark, data_dir)
    return E.unmatched_codes(r.clean(), r.countries(), r.products())


# --- summaries ------------------------------------------------------------------

def top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten exporter names with the largest total trade value."""
    return M.top_exporters(_release(spark, data_dir).enriched())


def top_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten importer names with the largest total trade value."""
    return M.top_importers(_release(spark, data_dir).enriched())


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports, imports and balance per year and country code."""
    return M.trade_balance(_release(spark, data_dir).enriched())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (code, description) pairs with the largest total trade value."""
    return M.top_products(_release(spark, data_dir).enriched())


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trade value per year, the summary's time series."""
    return M.yearly_totals(_release(spark, data_dir).enriched())


def top_exporters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest exporter names within each year, ranked."""
    return M.top_exporters_by_year(_release(spark, data_dir).enriched())


def total_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trade value of all enriched flows (0.0 when there are none)."""
    return M.total_trade(_release(spark, data_dir).enriched())


def unique_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exporters plus distinct importers, and the true distinct country count."""
    return M.unique_countries(_release(spark, data_dir).enriched())


def unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct product codes, compared as text."""
    return M.unique_products(_release(spark, data_dir).enriched())


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three headline figures of the summary as (metric, value) rows."""
    return M.summary_metrics(_release(spark, data_dir).enriched())


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report of all enriched flows, from one aggregation pass."""
    return M.summarize(_release(spark, data_dir).enriched())


def approx_unique_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct exporters, importers and countries."""
    return M.approx_unique_countries(_release(spark, data_dir).enriched())


def approx_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct product codes."""
    return M.approx_unique_products(_release(spark, data_dir).enriched())


def approx_top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest exporters from per-code-pair totals, without labelling every flow."""
    r = _release(spark, data_dir)
    return M.approx_top_exporters(r.clean(), r.countries())


def comparative_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each exporter specialises in each product, per year."""
    return X.comparative_advantage(_release(spark, data_dir).clean())


def country_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitness of each exporter per year, by how many and how demanding products it exports competitively."""
    return X.country_fitness(X.comparative_advantage(_release(spark, data_dir).clean()))


def export_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per exporter and year that lie closest to what it exports competitively."""
    return X.export_opportunities(X.comparative_advantage(_release(spark, data_dir).clean()))


def expected_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade of each pair of countries per year, beside what their totals alone would suggest."""
    return T.expected_trade(_release(spark, data_dir).clean())


def export_growth_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exporter's trade won, lost and continued from the year before."""
    return T.export_growth_margins(_release(spark, data_dir).clean())


def top_trade_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest lanes of each year: who sells what to whom."""
    return T.top_trade_lanes(_release(spark, data_dir).clean())


def repair_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows with quantities in the wrong unit corrected and missing ones estimated."""
    return repair_flow_quantities(_release(spark, data_dir).union())


# --- sampling -------------------------------------------------------------------

def sample_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stratum and how many the sample keeps at 0.01 and at 0.25."""
    return S.sample_plan(_release(spark, data_dir).enriched())


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact stratified sample of the enriched flows at the default fraction."""
    return _release(spark, data_dir).sample(DEFAULT_FRACTION, SAMPLE_SEED)


def approx_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-row Bernoulli sample of the enriched flows at the default fraction."""
    enriched = _release(spark, data_dir).enriched(keep=ROW_ID)
    return S.bernoulli_sample(enriched, DEFAULT_FRACTION, SAMPLE_SEED, output_columns=ENRICHED_COLUMNS,
                              hash_columns=SAMPLE_HASH_COLUMNS)


def sampled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report of the default stratified sample."""
    return M.summarize(stratified_sample(spark, data_dir))


# --- profiling ------------------------------------------------------------------

def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, narrowest types and first examples of the raw flow rows."""
    records = read_tables(spark, data_dir, ("flow_records",))["flow_records"]
    return P.profile_table(records, order_by=ROW_ID)


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and quartiles of trade values and quantities in each year, missing ones counted."""
    return P.value_distributions(_release(spark, data_dir).union().select("t", "v", "q"), by=["t"])


def shared_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names shared by each pair of distinct CSV headers of the folder."""
    listing = read_tables(spark, data_dir, ("flow_files",))["flow_files"]
    return P.shared_key_columns(listing.select("header"))


def estimate_key_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of flows, countries and products that could join, estimated without comparing their values."""
    left, lookups = _key_tables(spark, data_dir)
    return P.estimate_key_overlaps({"flows": left, **dict(lookups)})


def _key_tables(spark, data_dir):
    r = _release(spark, data_dir)
    left = r.clean().select("t", "i", "j", "k", "v", "q")
    return left, [("countries", r.countries()), ("products", r.products())]


def renamed_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column pairs of the flows and a lookup whose values overlap."""
    left, rights = _key_tables(spark, data_dir)
    return P.renamed_key_columns(left, rights)


def discover_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed merge keys between the flows and each lookup."""
    left, rights = _key_tables(spark, data_dir)
    return P.discover_join_keys(left, rights)


# --- options, batch runs and outputs ---------------------------------------------

# Output names of the named batch runs, placed below ``runtime.output_root``.
RUN_OUTPUT = "/out/run/flows.parquet"
SAMPLED_RUN_OUTPUT = "/out/run_sampled/flows.parquet"
WRITE_OUTPUT = "/out/write/flows"


def validate_run_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted option set checked, with its output paths."""
    requests = read_tables(spark, data_dir, ("run_requests",))["run_requests"]
    return validate_options_table(requests)


def run_submitted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted option set run on its own folder, and how each run ended."""
    requests = read_tables(spark, data_dir, ("run_requests",))["run_requests"]
    return run_all_submitted(requests, lambda folder: Release.from_tables(spark, data_dir, folder),
                             under(output_root(spark), "run_submitted_jobs"), SAMPLE_SEED)


def _run(spark: SparkSession, data_dir: str, output_file: str, use_sample: bool, job: str):
    # Each named job has its own output folder, so none replaces what another returned.
    r = _release(spark, data_dir)
    opts = RunOptions(r.input_dir, output_file, "parquet", use_sample, DEFAULT_FRACTION, SAMPLE_SEED)
    return B.run_trade_job(r, opts, under(output_root(spark), job))


def run_trade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch with sampling off; returns the data it wrote."""
    return B.read_output(spark, _run(spark, data_dir, RUN_OUTPUT, False, "run_trade_job"), "parquet")


def run_trade_job_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch with the default stratified sample; returns the data it wrote."""
    return B.read_output(spark, _run(spark, data_dir, SAMPLED_RUN_OUTPUT, True, "run_trade_job_sampled"), "parquet")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of a batch run with sampling off, read back from its file."""
    return B.read_manifest(spark, _run(spark, data_dir, RUN_OUTPUT, False, "run_manifest").metadata_path)


def _write(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    r = _release(spark, data_dir)
    r.require_accepted()
    path = under(output_root(spark), f"{WRITE_OUTPUT}.{file_format}")
    W.write_data(r.enriched(), path, file_format)
    return W.read_data(spark, path, file_format, ENRICHED_SCHEMA)


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flows written as Parquet and read back."""
    return _write(spark, data_dir, "parquet")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flows written as CSV and read back."""
    return _write(spark, data_dir, "csv")


def write_feather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flows written as Arrow IPC files and read back."""
    return _write(spark, data_dir, "feather")


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report written as the single summary file and read back by position."""
    path = under(output_root(spark), WRITE_OUTPUT + "_summary.csv")
    W.write_summary(M.summarize(_release(spark, data_dir).enriched()), path)
    return W.read_summary(spark, path)


def convert_flows_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flows converted to one Parquet table, rejected files listed beside it."""
    root = output_root(spark)
    return B.convert_flows_to_parquet(
        _release(spark, data_dir), under(root, "/out/convert/clean_flows.parquet"),
        under(root, "/out/convert/rejected_files.parquet"))


def export_enriched_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched flows written as Parquet partitioned by year, read back whole."""
    return B.export_enriched_by_year(_release(spark, data_dir), under(output_root(spark), "/out/by_year/flows.parquet"))
