"""Incremental ingestion of flow files as they land in the input folder."""

from tradeflows.streaming.ingest import FlowIngest, LISTING_SCHEMA, table_records

__all__ = ["FlowIngest", "LISTING_SCHEMA", "table_records"]
