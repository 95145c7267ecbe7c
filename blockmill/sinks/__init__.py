"""Data sinks: the landing zone, sorted Parquet tables and their audit records."""
