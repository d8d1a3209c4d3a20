"""Analyses of topic test settings and their effect on latency."""
