"""Halfstar: load, split, explore, model and monitor movie ratings on Apache Spark."""

__version__ = "0.1.0"
