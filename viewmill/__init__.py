"""Product-view analytics on Spark: a medallion pipeline from message log to serving tables."""

__version__ = "0.1.0"
