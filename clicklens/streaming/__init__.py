"""Structured Streaming jobs and their exactly-once file sinks."""
