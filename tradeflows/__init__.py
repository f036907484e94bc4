"""Spark jobs for bilateral trade-flow data.

The package turns a yearly trade-data release -- a folder of flow CSV files,
a country lookup and a product lookup -- into clean, labelled flows, exact
stratified samples, summary reports and run manifests.  Every step is a
function from DataFrames to DataFrames, so the whole batch is one lazy Spark
plan that Catalyst optimises and the cluster executes.

Modules:

* ``tradeflows.functions``  -- column expressions (missing tokens, typed parsing).
* ``tradeflows.sources``    -- file catalog, lookup loaders, CSV folder reader.
* ``tradeflows.operators``  -- cleaning, enrichment, sampling, summaries, profiling.
* ``tradeflows.sinks``      -- Parquet, CSV, Arrow IPC, summary file, run manifest.
* ``tradeflows.plans``      -- the batch job and the named jobs over a table folder.
* ``tradeflows.streaming``  -- incremental ingestion of arriving flow files.
"""

__version__ = "0.1.0"
