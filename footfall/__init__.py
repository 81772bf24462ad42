"""Route, monitor and ingest web-log event streams with Spark."""

__version__ = "0.1.0"
