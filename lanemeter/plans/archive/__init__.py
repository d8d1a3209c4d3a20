"""Analyses of completed reports, from archived tables and uploaded files."""
