"""Sources and sinks: raw tables, raw files, Parquet layers and databases."""
