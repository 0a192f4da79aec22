"""Read and write Parquet, CSV and JSON Lines with options that preserve string values exactly."""

from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from casemirror.files import Folder, escape_glob
from casemirror.functions.columns import observe_metrics
from casemirror.sources.tables import literal_rows

# Quotes are escaped by doubling and whitespace is not trimmed. An explicit lineSep preserves CR and CRLF in values.
_CSV = {"header": True, "escape": '"', "lineSep": "\n"}

# Spark's default formats truncate timestamps to milliseconds.
_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMES,
    "csv": {
        **_CSV,
        **_TIMES,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable, so cap the file size.
        "maxRecordsPerFile": 1_000_000,
    },
}
READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**_CSV, "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"},
}

PARQUET_MAGIC = b"PAR1"


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    max_rows_per_file: int | None = None,
) -> int:
    """Write a DataFrame to a new directory, optionally capping the rows per file, and return the row count."""
    df, observation = observe_metrics(df, rows=count("*"))
    writer = df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.save(path)
    return observation.get["rows"]


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | None,
) -> DataFrame:
    """Read files or directories. CSV and JSON require a schema and fail on records that do not match it."""
    if schema is None and file_format != "parquet":
        raise ValueError(
            f"Reading {file_format} files needs a declared schema: {', '.join(paths)}"
        )
    if not paths:
        return literal_rows(spark, [], schema)
    return spark.read.load(
        [escape_glob(path) for path in paths],
        file_format,
        schema,
        **READ_OPTIONS[file_format],
    )


def file_uris(df: DataFrame) -> list[str]:
    """Return the input file URIs as a scan reports them: file:/x rather than the file:///x from `inputFiles`."""
    return [uri.replace(":///", ":/", 1) for uri in df.inputFiles()]


def detect_format(spark: SparkSession, paths: Sequence[str]) -> str:
    """Detect the file format from the file extensions, falling back to the first file's leading bytes."""
    files = (
        spark.read.text([escape_glob(path) for path in paths]).inputFiles()
        if paths
        else []
    )
    if not files:
        return "parquet"
    formats = {
        suffix[1:].lower() for file in files for suffix in PurePosixPath(file).suffixes
    } & READ_OPTIONS.keys()
    if len(formats) > 1:
        raise ValueError(
            f"Files of several formats ({', '.join(sorted(formats))}) in {', '.join(paths)}"
        )
    if formats:
        return formats.pop()
    directory, _, file_name = unquote(files[0]).rpartition("/")
    header = Folder(spark, directory).first_bytes(file_name, len(PARQUET_MAGIC))
    if header == PARQUET_MAGIC:
        return "parquet"
    return "json" if header.lstrip().startswith(b"{") else "csv"
