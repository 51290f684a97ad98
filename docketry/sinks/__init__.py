"""Output sinks: keyed Parquet tables, named files and external services."""
