"""Keyed Parquet tables with atomic writes, and the stores built on them."""
