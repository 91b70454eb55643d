"""Spark jobs for a public-sector job board: feed ingestion, data cleaning, search and email digests."""

__version__ = "0.1.0"
