"""Starwright: dimensional warehouse loading, validation and serving on Apache Spark."""

__version__ = "0.1.0"
