"""Sources for Parquet tables, file streams and Kafka topics."""
