"""Structured Streaming jobs and their lifecycle management."""
