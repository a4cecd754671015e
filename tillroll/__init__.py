"""Point-of-sale ingestion, reporting and analytics for a restaurant chain, built on PySpark."""

__version__ = "0.1.0"
