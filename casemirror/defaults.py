"""Default settings for the predefined queries. The underlying jobs accept each one as an argument."""

from datetime import datetime

# Fixed run timestamp that keeps the results of the predefined queries reproducible.
REFERENCE_TIME = datetime(2022, 9, 1, 6, 0, 0)

# Years covered by the extracts. Case numbers start with the two-digit year of entry.
CASE_YEARS = ("18", "19", "20", "21")

# Keyword stems for ongoing surveillance of deaths after COVID vaccination.
KEYWORDS = ("cov", "vac")

# Source schema whose changes are tracked by ID in the audit feed.
AUDITED_SCHEMA = "dbo"

# Incremental refreshes look back this many hour boundaries from the last load to catch late-arriving audit rows.
LOOKBACK_HOURS = 12

# Rows per insert batch or appended file.
BATCH_ROWS = 10_000

# Declared length of a standard text column.
TEXT_LIMIT = 255

# Tables in the case database.
CASE_TABLES = (
    "cases",
    "person_names",
    "addresses",
    "death_certificates",
    "death_causes",
    "tox_results",
    "code_items",
)
