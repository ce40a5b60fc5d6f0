"""Output sinks: SQL databases, text reports and crash-safe Parquet tables."""
