"""Append-only writers for tables, text logs, CSV reports and topics."""
