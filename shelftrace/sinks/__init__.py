"""Parquet and CSV sinks that support overwriting individual runs."""
