"""Spark query plan helpers: lineage truncation, size-checked broadcasts and hot-key salting."""
