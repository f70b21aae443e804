"""Spark analytics for film catalogues and their cast and crew credits."""

__version__ = "0.1.0"
