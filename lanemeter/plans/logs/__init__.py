"""Analyses of the consumer and queue logs."""
