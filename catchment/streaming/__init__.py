"""Structured Streaming versions of the batch jobs.

Each stream stores its checkpoint and tables under one directory and resumes from there on restart. No watermarks
are used, so late data is never dropped.
"""
