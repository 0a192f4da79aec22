"""Maintenance operations for stored tables, to be run between writes."""

import re

from casemirror.sources.store import StoredTable

# By default, batch runs and streams compact a table once it exceeds this many folders. A merge adds up to two.
MAX_FOLDERS = 40


def find_unused_folders(table: StoredTable) -> list[str]:
    """Return folders from superseded and failed writes for a retention policy to expire, excluding in-flight writes."""
    latest = table.latest()
    paths = latest.contents.paths if latest.contents else ()
    in_use = {path.removeprefix(f"{table.path}/").partition("/")[0] for path in paths}
    matches = filter(
        None,
        (re.fullmatch(r"v([0-9]+)-[0-9a-f]+", name) for name in table.folder.names()),
    )
    candidates = {
        match.group() for match in matches if int(match.group(1)) <= latest.number
    }
    return [table.folder.path_of(name) for name in sorted(candidates - in_use)]


def compact(
    table: StoredTable, max_folders: int | None, if_merged: bool = False
) -> bool:
    """Compact a table that exceeds `max_folders` or, when `if_merged` is set, has delete layers.

    Tables that have received merges are bucketed for future merges; others are written as evenly sized files.
    Compaction rewrites all rows, so `max_folders` trades write cost against read cost. None means no limit.
    Return whether the table was compacted.
    """
    contents = table.latest().contents
    if contents is None:
        return False
    should_compact = (
        max_folders is not None and len(contents.layers) > max_folders
    ) or (if_merged and bool(contents.deletions))
    if should_compact:
        table.fold()
    return should_compact


def compact_if_needed(table: StoredTable, max_folders: int | None) -> bool:
    """Compact a table after a run or batch if it exceeds `max_folders` or every read would require a shuffle.

    The shuffle affects files registered with `adopt`, tables that have grown large, and tables whose merge column
    has changed. One compaction buckets them for future merges. Setting `max_folders` to None disables compaction.
    Return whether the table was compacted.
    """
    if max_folders is None or not table.exists():
        return False
    return compact(
        table, max_folders, if_merged=table.contents().needs_buckets(table.spark)
    )
