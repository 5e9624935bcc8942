"""Typed scans of the store's tables and readers for logged requests and bus messages."""

from ledgerline.sources.tables import read_table, read_stream

__all__ = ["read_table", "read_stream"]
