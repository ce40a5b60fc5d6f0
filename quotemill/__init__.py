"""Spark jobs that turn wholesale market price quotes into tables, reports and alerts."""

__version__ = "0.1.0"
