"""Keyword extraction and trend analysis for forum pages and short messages, built on Apache Spark."""

__version__ = "0.1.0"
