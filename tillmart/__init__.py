"""Retail sales marts on Spark: from raw point-of-sale files to published, reconciled tables."""

__version__ = "0.1.0"
