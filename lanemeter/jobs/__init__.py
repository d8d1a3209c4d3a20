"""Batch jobs that read from and write to storage paths. Each is safe to rerun after a failure.

Each `<name>_job` has a companion query that runs it on the tables in a data directory, writes to a
new path in the shared directory, and returns the result.
"""
