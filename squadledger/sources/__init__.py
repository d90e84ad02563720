"""Data sources and sinks: CSV files, JSON lookups and Parquet stores."""
