"""Incremental jobs built on Structured Streaming.

Each job stores its checkpoint and tables under one root. ``writer`` takes the input streams and
leaves the trigger to the caller; ``drain`` runs a writer until all available data is processed.
Data can arrive days late, so the jobs use no watermarks and never drop late rows.
"""
