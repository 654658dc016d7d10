"""Clustering, graph partitioning, rankings, joins and averages on PySpark."""

__version__ = "0.1.0"
