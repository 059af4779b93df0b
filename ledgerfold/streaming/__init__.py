"""Materialized views maintained by Structured Streaming.

Each view is a class backed by a directory. ``follow`` consumes any streaming DataFrame, resuming from its checkpoint.
With a trigger interval such as ``every="1 minute"``, it runs until stopped; otherwise it processes the available data
and returns. ``read`` returns the latest committed result and may be called from another application at any time.
"""
