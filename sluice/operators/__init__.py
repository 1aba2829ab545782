"""Relational and table operators built from DataFrame calls: latest row
per key, versioned tables, file layout, change-feed merges and
parent-pointer hierarchies."""
