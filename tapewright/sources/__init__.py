"""Data sources and sinks: buckets of CSV files, snapshots and databases."""
