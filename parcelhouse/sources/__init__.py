"""Readers for table snapshots, change feeds and landing zone files."""
