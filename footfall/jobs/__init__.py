"""Batch jobs that write tables: ingestion, backfills, merges and repairs."""
