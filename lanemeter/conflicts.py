"""Reject input that conflicts with data a job has already stored."""

from pyspark.sql import DataFrame

_MAX_REPORTED_CONFLICTS = 20


class ConflictError(Exception):
    """New input reuses a stored name or ID with different data. None of the input was written."""


def raise_on_conflicts(conflicts: DataFrame, message: str) -> None:
    """Raise a `ConflictError` listing the first rows of `conflicts` if it is not empty."""
    rows = (
        conflicts.distinct()
        .orderBy(*conflicts.columns)
        .take(_MAX_REPORTED_CONFLICTS + 1)
    )
    if rows:
        details = [
            " ".join(f"{k}={v}" for k, v in row.asDict().items())
            for row in rows[:_MAX_REPORTED_CONFLICTS]
        ]
        raise ConflictError(
            f"{message}: {', '.join(details)}{' and more' * (len(rows) > _MAX_REPORTED_CONFLICTS)}."
        )
