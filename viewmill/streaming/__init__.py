"""Structured Streaming jobs: exactly-once sinks, windows, stateful queries and medallion layers."""
