"""Load, validate, secure and report on location-level health indicators with Spark."""

__version__ = "0.1.0"
