"""Cabstand: load, model, validate and analyse taxi and for-hire trip records on Spark."""

__version__ = "0.1.0"
