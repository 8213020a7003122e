"""Readers with declared schemas, for batch and Structured Streaming use."""

from salesflow.sources.tables import (
    SCHEMAS, read_table, read_table_stream,
)
