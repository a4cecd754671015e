"""Data quality checks for missing, corrupt, duplicate or anomalous data in uploads and tables."""
