"""Sluiceway turns landed application data into typed, current and historical tables on Apache Spark."""

__version__ = "0.1.0"
