"""Table sources and sinks: folders, stored tables, dated snapshots and databases."""
