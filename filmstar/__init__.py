"""A film-catalogue warehouse on Spark: ingestion, a star schema, reports, history and models."""

__version__ = "0.1.0"
