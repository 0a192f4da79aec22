"""Operational replication reports on the health of replicated tables and the behaviour of the audit feed."""
