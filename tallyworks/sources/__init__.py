"""Data sources and sinks: source files, CSV, and the Parquet warehouse."""
