"""Streaming jobs.

Each job stores its checkpoints and results under one `output` directory and resumes from there. By
default a job processes the available data and stops; with `follow` it runs continuously.

Late rows are never dropped, and deduplication state never expires.
"""
