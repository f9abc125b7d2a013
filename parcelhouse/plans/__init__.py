"""Batch jobs and reports.

Each function that takes ``(spark, data_dir)`` runs a job end to end on one data directory, in a fresh work
directory, and returns the result. The matching ``*_sql`` module defines the equivalent DuckDB SQL query.
"""
