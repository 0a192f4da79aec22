"""Replicate source tables to analytics targets and keep them in sync."""
