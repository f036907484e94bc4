"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

from tradeflows.operators import summary as M
from tradeflows.plans import jobs
from tradeflows.plans.release import Release


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(text: str, name: str) -> int:
    """How many plan nodes called ``name`` the formatted plan describes."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def test_enrichment_never_shuffles_the_flows(spark, data_root):
    text = plan(Release.from_tables(spark, f"{data_root}/sf0.001").enriched())
    assert nodes(text, "BroadcastHashJoin") == 4  # accepted files, exporter, importer, product
    assert "Exchange hashpartitioning" not in text
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.normalize_missing(spark, f"{data_root}/sf0.001")
    text = plan(df)
    assert "ReadSchema: struct<file_name:string,line_no:bigint,k:string,v:string,q:string>" in text


def test_summary_is_one_aggregation_pass(spark, data_root):
    e = Release.from_tables(spark, f"{data_root}/sf0.001").enriched()
    text = plan(M.summary_aggregate(e))
    assert nodes(text, "Scan parquet") == 4  # flow rows and the three lookups, each once
    assert nodes(text, "Expand") == 1
    assert nodes(text, "Exchange") == 1


def test_top_exporters_is_a_partial_aggregate_and_top_k(spark, data_root):
    text = plan(jobs.top_exporters(spark, f"{data_root}/sf0.001"))
    assert "partial_sum" in text
    assert "TakeOrderedAndProject" in text


def test_sample_shuffles_only_candidate_rows(spark, data_root):
    from tradeflows.operators.sampling import stratified_sample
    from tradeflows.schema import ENRICHED_COLUMNS, ROW_ID
    e = Release.from_tables(spark, f"{data_root}/sf0.001").enriched(keep=ROW_ID)
    text = plan(stratified_sample(e, 0.25, 1, output_columns=ENRICHED_COLUMNS))
    # The stratum sizes and boundaries arrive as broadcasts; only the rows at or
    # below each stratum's boundary bucket are exchanged, by (stratum, bucket).
    assert nodes(text, "Exchange") == 1
    assert re.search(r"Arguments: hashpartitioning\(t#\d+L, i#\d+L, j#\d+L, _b#\d+L", text)


def test_scan_joins_and_partial_aggregate_share_one_generated_stage(spark, data_root):
    df = jobs.top_exporters(spark, f"{data_root}/sf0.001")
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString()
    partial = re.search(r"\*\((\d+)\) HashAggregate\(keys=\[exporter_name#\d+\], functions=\[partial_sum", executed)
    assert partial, executed
    stage = partial.group(1)
    # Every lookup join runs inside the same generated stage as the partial aggregate.
    assert len(re.findall(rf"\*\({stage}\) BroadcastHashJoin", executed)) == 4
