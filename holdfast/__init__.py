"""Subscription retention and revenue analytics on Spark."""

__version__ = "0.2.0"
