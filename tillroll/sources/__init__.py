"""Readers for the transaction table and its raw deliveries."""

from tillroll.sources.catalog import scan_catalog
from tillroll.sources.json_lines import scan_json
from tillroll.sources.tables import read_table, register_tables
from tillroll.sources.tsv import TsvScan, classify_lines, scan_tsv

__all__ = [
    "read_table", "register_tables", "scan_catalog", "scan_tsv", "classify_lines", "TsvScan",
    "scan_json",
]
