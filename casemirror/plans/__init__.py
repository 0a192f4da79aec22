"""Replication planning: each table's strategy, keys, watermark and changed records."""
