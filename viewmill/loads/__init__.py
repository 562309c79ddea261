"""Batch steps that each update a message log or stored table atomically."""
