"""Scans, sinks and connectors: CSV, file listings, managed tables and
views, and SQL databases over JDBC."""
