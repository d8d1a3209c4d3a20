"""Readers for the input tables, log files, report files and streams."""
