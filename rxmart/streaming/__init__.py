"""Structured Streaming jobs over sales extracts arriving as files."""

from rxmart.streaming.sales import market_share_stream, sales_ingest_stream

__all__ = ["market_share_stream", "sales_ingest_stream"]
