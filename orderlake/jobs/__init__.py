"""Batch jobs that write tables: the daily pipeline stages and incremental updates between runs."""
