"""Sinks for topics, Parquet tables and relational databases."""
