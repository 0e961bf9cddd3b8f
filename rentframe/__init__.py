"""Lease analytics on Spark: feed ingestion, cleaning, spatial enrichment and rent models."""

__version__ = "0.1.0"
