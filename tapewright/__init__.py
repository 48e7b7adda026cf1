"""Tapewright turns lenders' CSV deliveries into typed, tested loan tables on Apache Spark."""

__version__ = "0.1.0"
