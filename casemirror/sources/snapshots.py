"""Daily snapshots stored in one folder and named by date."""

import re
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from casemirror.sources.published import PublishedFolder

# Snapshot names end in day, month and year, so they do not sort chronologically.
DATE_FORMAT = "%d%m%Y"


class SnapshotSeries:
    """Parquet snapshots in subfolders named `<prefix>_<ddMMyyyy>`. Rewriting a day replaces only that snapshot."""

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self._published = PublishedFolder(spark, path)
        self._prefix = prefix

    def name_of(self, day: date) -> str:
        """Return the snapshot name for `day`."""
        return f"{self._prefix}_{day.strftime(DATE_FORMAT)}"

    def date_of(self, name: str) -> date | None:
        """Parse the date from a snapshot name. Return None if the name is not in this series or the date is invalid."""
        match = re.fullmatch(re.escape(self._prefix) + r"_([0-9]{8})", name)
        try:
            return (
                datetime.strptime(match.group(1), DATE_FORMAT).date() if match else None
            )
        except ValueError:
            return None

    def read(self, day: date) -> DataFrame:
        """Read the snapshot for `day`."""
        return self._published.read(self.name_of(day))

    def save(self, day: date, df: DataFrame) -> DataFrame:
        """Write `df` as the snapshot for `day` and read it back."""
        return self._published.publish(self.name_of(day), df)

    def latest_before(self, day: date) -> date | None:
        """Return the date of the latest complete snapshot before `day`, if any."""
        self._published.recover()
        dates = (self.date_of(name) for name in self._published.folder.names())
        earlier_dates = sorted(
            (candidate for candidate in dates if candidate and candidate < day),
            reverse=True,
        )
        return next(
            (
                candidate
                for candidate in earlier_dates
                if self._published.has(self.name_of(candidate))
            ),
            None,
        )
