"""Shared test helpers: row factories, result assertions and Python reference implementations."""
