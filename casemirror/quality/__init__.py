"""Data quality checks for source records and source-to-target consistency."""
