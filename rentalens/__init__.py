"""Rental-chain analytics on Spark: catalogue rankings, customer value,
film similarity, recommendations and an incrementally maintained customer
lifecycle table, all as DataFrame jobs."""

__version__ = "0.1.0"
