"""Convert tables stored as text files to a columnar format."""

from casemirror.sources.formats import detect_format, read_files
from casemirror.sources.store import StoredTable


def ensure_columnar(table: StoredTable) -> bool:
    """Rewrite a CSV or JSON table as Parquet and return whether a conversion was needed.

    The files are read with the table's declared schema, and the table is replaced only if the row counts
    match.
    """
    contents = table.contents()
    file_format = detect_format(table.spark, contents.paths)
    if file_format == "parquet":
        return False
    table.replace(
        read_files(table.spark, contents.paths, file_format, contents.schema),
        expected_rows=contents.rows,
    )
    return True
