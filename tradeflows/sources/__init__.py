"""Inputs: the file catalog, the two lookups, table files and CSV folders."""

from tradeflows.sources.catalog import catalog_files, file_listing, input_folder, require_lookups
from tradeflows.sources.folder import list_folder, read_flow_records, read_lookup_file, read_release_folder
from tradeflows.sources.lookups import load_countries, load_products, read_table

__all__ = [
    "catalog_files", "file_listing", "input_folder", "require_lookups",
    "list_folder", "read_flow_records", "read_release_folder",
    "load_countries", "load_products", "read_lookup_file", "read_table",
]
