"""Incremental order loading, exact currency conversion and data mart maintenance on PySpark."""

__version__ = "0.1.0"
