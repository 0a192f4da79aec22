"""Spark-based replication, extracts, surveillance and validation for a death investigation case database."""
