"""Ingest a news archive from a JSON content API with Spark, keep it up to date and analyse it."""

__version__ = "0.1.0"
