"""Sources and sinks: landed JSON pages, Parquet tables and CSV snapshots."""

from panelspark.sources.tables import Tables
from panelspark.sources.pages import (
    BAD_REASONS,
    classify_pages,
    page_records,
    parse_pages,
)

__all__ = [
    "BAD_REASONS",
    "Tables",
    "classify_pages",
    "page_records",
    "parse_pages",
]
