"""Explain and predict flight departure delays on Spark."""

__version__ = "0.2.0"
