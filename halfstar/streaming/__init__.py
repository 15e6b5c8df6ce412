"""Structured Streaming jobs. Each starts a query that incrementally updates tables in an output folder.

When restarted on the same folder, a job resumes from its checkpoint with exactly-once semantics.
"""
