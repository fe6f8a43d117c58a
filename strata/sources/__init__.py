"""Connectors: file scans with format detection, the landing manifest,
JDBC extraction, sinks and catalog registration."""
