"""A retail sales warehouse on Spark: ingest flat sales exports, validate them, and build reports."""

__version__ = "0.1.0"
