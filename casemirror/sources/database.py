"""JDBC source and target for relational databases.

Data is transferred between the database and the executors. The Spark driver connects only for catalog lookups,
SQL statements and a small histogram, so the JDBC jar must be on the driver's classpath too.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from casemirror.defaults import BATCH_ROWS
from casemirror.functions.columns import named
from casemirror.operators.digests import ROW_COUNT_COLUMN
from casemirror.operators.key_sets import KeySet
from casemirror.operators.stacking import union_by_name
from casemirror.sources.key_filters import choose_filter_column, build_key_filter
from casemirror.sources.key_ranges import ROW_COUNT, build_partition_predicates
from casemirror.sources.products import PRODUCTS, STANDARD, Product
from casemirror.sources.schemas import SQL_DIALECT, SQL_TYPE, mark_keys, with_metadata
from casemirror.sources.tables import Tables, literal_rows
from casemirror.sources.targets import RowCountError

TYPE_COLUMNS = "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int"
CATALOG_COLUMNS = (
    f"table_schema string, table_name string, column_name string, ordinal_position int, {TYPE_COLUMNS}, "
    "constraint_name string"
)

# JDBC reports the length of unbounded text types as roughly this value or twice it.
UNLIMITED_LENGTH = 2**30 - 1

# String keys are compared as VARCHAR, and this is the maximum length that all common databases support.
MAX_KEY_LENGTH = 4_000


class KeyTooLongError(ValueError):
    """Raised when a string key is too long for the database to compare without truncation."""

    def __init__(self, column: str):
        super().__init__(
            f"The key column {column} holds a text of over {MAX_KEY_LENGTH} characters"
        )


class Database(Tables):
    """Tables and views in one schema, defaulting to the connection's schema. Names are case-insensitive.

    `properties` are JDBC connection properties, such as `user` and `password`. Writes use at most `connections`
    connections. Reads use roughly that many partitions, or more to keep each near `task_rows` rows.
    Pass `product` to describe a database that is not listed in `PRODUCTS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str | None = None,
        connections: int = 8,
        task_rows: int = 2_000_000,
        product: Product | None = None,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._options = {
            **self._properties,
            "preferTimestampNTZ": "true",
            "fetchsize": str(BATCH_ROWS),
        }
        self._connections = connections
        self._task_rows = task_rows
        with self._connect() as connection:
            self._quote_mark = (
                connection.getMetaData().getIdentifierQuoteString().strip()
            )
            self.dialect = connection.getMetaData().getDatabaseProductName()
            requested_schema = schema or connection.getSchema()
        self.product = product or PRODUCTS.get(self.dialect, STANDARD)
        schemas = [
            name
            for (name,) in self._metadata(
                lambda metadata: metadata.getSchemas(), "TABLE_SCHEM"
            )
        ]
        self.schema = requested_schema and (
            _resolve_name(requested_schema, schemas) or requested_schema
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.read_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter({name.lower(): name for name in self._table_names()})

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return (
            isinstance(name, str)
            and _resolve_name(name, self._table_names()) is not None
        )

    def read_table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or the given columns of it, with SQL types and key flags in the field metadata.

        The read is split into roughly equal partitions on an integer column, preferably a key.
        """
        keys = self._key_constraints(self._stored_name(name))
        df = mark_keys(
            self._with_sql_types(
                self._read(name, self._parts(name, self._task_rows)), name
            ),
            keys,
        )
        return self._unshifted(df.select(*map(named, columns)) if columns else df)

    def read_keys(self, name: str, keys: KeySet) -> DataFrame:
        """Read a superset of the rows matching `keys`, each row once, pushing the filter down to the database.

        Keys with no integer or string column cannot be expressed in every dialect and fall back to a full table scan.
        """
        column = choose_filter_column(keys)
        if column is None:
            return self.read_table(name)
        predicates, belongs_to_partition = build_key_filter(
            keys, column, self.quoted(column)
        )
        return (
            self._unshifted(self._read(name, predicates))
            .filter(belongs_to_partition)
            .coalesce(self._connections)
        )

    def key_counts(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Count rows per key in the database, transferring only the keys and their counts (`ROW_COUNT_COLUMN`).

        Each connection aggregates one partition, so a key can appear once per partition. Strings are compared exactly,
        and a key that is too long for an exact comparison raises `KeyTooLongError`.
        """
        table = self.sql_name(name)
        schema = self.schema_of(name)
        string_keys = [
            key for key in keys if isinstance(schema[key].dataType, StringType)
        ]
        length_exprs = {
            key: self.product.text_length.format(self.quoted(key))
            for key in string_keys
        }
        for key in filter(lambda key: _is_long_text(schema[key]), string_keys):
            [(max_length,)] = self.fetch(
                f"SELECT MAX({length_exprs[key]}) FROM {table}"
            )
            if int(max_length or 0) > MAX_KEY_LENGTH:
                raise KeyTooLongError(key)

        group_exprs = [
            *(self.comparable(self.quoted(key), schema[key]) for key in keys),
            *length_exprs.values(),
        ]
        aliases = [self.quoted(f"key_{index}") for index in range(len(group_exprs))]
        select_list = ", ".join(
            f"{expr} AS {alias}"
            for expr, alias in zip(group_exprs, aliases, strict=True)
        )
        counts_df = union_by_name(
            self.query(
                f"SELECT {', '.join(aliases[: len(keys)])}, {ROW_COUNT} AS key_rows "
                f"FROM (SELECT {select_list} FROM {table} WHERE {predicate}) keyed GROUP BY {', '.join(aliases)}"
            )
            for predicate in self._parts(name, task_rows=2**63) or ["1 = 1"]
        )
        return counts_df.toDF(*keys, ROW_COUNT_COLUMN).withColumn(
            ROW_COUNT_COLUMN, named(ROW_COUNT_COLUMN).cast("bigint")
        )

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect.

        Pass an integer result column as `partition_column` to read in parallel instead of in a single task.
        """
        subquery = f"({sql}) query_result"
        partition_sizing = (self._connections, self._task_rows)
        predicates = (
            build_partition_predicates(
                self.fetch, subquery, self.quoted(partition_column), *partition_sizing
            )
            if partition_column
            else None
        )
        return self._unshifted(
            self.spark.read.jdbc(
                self._url, subquery, predicates=predicates, properties=self._options
            )
        )

    def catalog(self) -> DataFrame:
        """Return one catalog row per column in the schema, with its primary, foreign or unique key name, if any."""
        constraints = {
            table: self._key_constraints(table) for table in self._table_names()
        }
        rows = [
            (
                self.schema,
                table,
                column,
                int(position),
                type_name,
                *_type_sizes(type_name, *sizes),
                constraints[table].get(column),
            )
            for table, column, position, type_name, *sizes in self._columns("%")
            if table in constraints
        ]
        return literal_rows(self.spark, rows, CATALOG_COLUMNS)

    def schema_of(self, name: str) -> StructType:
        """Return a table's Spark schema, with the full SQL types in the field metadata."""
        return self._with_sql_types(self._read(name), name).schema

    def quoted(self, name: str) -> str:
        """Quote an identifier for the database's SQL dialect."""
        quote_char = self._quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def sql_name(self, name: str) -> str:
        """Return the quoted, schema-qualified table name, using the stored casing if the table exists."""
        return self._qualified(_resolve_name(name, self._table_names()) or name)

    def comparable(self, expr: str, column: StructField) -> str:
        """Wrap a column's SQL expression so that the database can compare it case-sensitively.

        String equality must also check lengths: SQL pads the shorter value with spaces, and text types that do not
        support comparison are truncated here to `MAX_KEY_LENGTH` characters.
        """
        if not isinstance(column.dataType, StringType):
            return expr
        bounded_expr = (
            f"CAST({expr} AS {self.product.varchar}({MAX_KEY_LENGTH}))"
            if _is_long_text(column)
            else expr
        )
        return self.product.exact_text.format(bounded_expr)

    def types_for(self, schema: StructType) -> dict[str, str] | None:
        """Map each source column to its SQL type in this database, including length, precision and scale.

        Return None if the source has no SQL type metadata or this product has no type mapping. Raise `ValueError`
        if a column from another product has no compatible type.
        """
        dialects = {field.metadata.get(SQL_DIALECT) for field in schema}
        if dialects == {self.dialect}:
            return {field.name: field.metadata[SQL_TYPE] for field in schema}
        if None in dialects or not self.product.types:
            return None
        catalog_df = literal_rows(
            self.spark, map(_catalog_row, schema), f"column_name string, {TYPE_COLUMNS}"
        )
        types = dict(
            catalog_df.select("column_name", self.product.target_type()).collect()
        )
        if unsupported := [
            f"{name} {schema[name].metadata[SQL_TYPE]}"
            for name, sql_type in types.items()
            if sql_type is None
        ]:
            raise ValueError(
                f"{self.dialect} has no type that holds {', '.join(unsupported)}"
            )
        return types

    def fetch(self, query: str, *params: object) -> list[tuple[str | None, ...]]:
        """Fetch a small query result to the driver as strings, binding `params` to the `?` placeholders."""
        with self._connect() as connection, _prepare_statement(
            connection, query, *params
        ) as statement:
            result_set = statement.executeQuery()
            return _fetch(
                result_set, range(1, result_set.getMetaData().getColumnCount() + 1)
            )

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., int]]:
        """Yield a function that runs a parameterized statement and returns its affected row count. Commit atomically."""
        with self._connect() as connection:

            def execute_update(sql: str, *params: object) -> int:
                with _prepare_statement(connection, sql, *params) as statement:
                    return statement.executeLargeUpdate()

            connection.setAutoCommit(False)
            try:
                yield execute_update
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def execute(self, sql: str) -> None:
        """Execute a statement written in the database's SQL dialect."""
        with self.transaction() as execute_update:
            execute_update(sql)

    def drop_table(self, name: str) -> None:
        """Drop the table if it exists."""
        if name in self:
            self.execute(f"DROP TABLE {self.sql_name(name)}")

    def create_table(
        self,
        name: str,
        schema: StructType,
        overwrite: bool = True,
        types: Mapping[str, str] | None = None,
    ) -> None:
        """Create an empty table using the per-column SQL `types` if given, otherwise Spark's mapping of `schema`.

        Drop an existing table first, or raise `ValueError` if it exists and `overwrite` is false.
        """
        if name in self and not overwrite:
            raise ValueError(f"Table {name} exists already")
        empty_df = self._unshifted(literal_rows(self.spark, [], schema))
        self.drop_table(name)
        if types:
            columns_ddl = ", ".join(
                f"{self.quoted(column)} {sql_type}"
                for column, sql_type in types.items()
            )
            self.execute(f"CREATE TABLE {self._qualified(name)} ({columns_ddl})")
        else:
            empty_df.write.jdbc(
                self._url, self._qualified(name), properties=self._options
            )

    def append(self, df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> None:
        """Insert rows by column name, in batches of at most `batch_rows`."""
        options = {
            **self._options,
            "batchsize": str(batch_rows),
            "numPartitions": str(self._connections),
        }
        self._unshifted(df).write.jdbc(
            self._url, self.sql_name(name), "append", options
        )

    def load(
        self,
        df: DataFrame,
        name: str,
        batch_rows: int = BATCH_ROWS,
        max_attempts: int = 3,
        types: Mapping[str, str] | None = None,
    ) -> int:
        """Create or replace the table from the DataFrame's schema or `types`, insert all rows and return the row count.

        Each task inserts in one transaction, but if its executor is lost just after the commit, the task is retried
        and inserts duplicates. A row count check detects this and restarts the load.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self.create_table(name, df.schema, types=types)
            self.append(df, name, batch_rows)
            if self.row_count(name) == expected_count:
                return expected_count
        raise RowCountError(
            f"{name} holds {self.row_count(name)} rows instead of {expected_count}"
        )

    def row_count(self, name: str) -> int:
        """Return the table's row count, computed in the database."""
        [(count,)] = self.fetch(f"SELECT {ROW_COUNT} FROM {self.sql_name(name)}")
        return int(count or 0)

    def _parts(self, name: str, task_rows: int) -> list[str] | None:
        """Build balanced partition predicates on an integer column, preferably a key. Return None if there is none."""
        integer_columns = [
            field.name
            for field in self._read(name).schema
            if isinstance(field.dataType, IntegralType)
        ]
        candidates = (*self._key_constraints(self._stored_name(name)), *integer_columns)
        partition_column = next(
            (self.quoted(column) for column in candidates if column in integer_columns),
            None,
        )
        return partition_column and build_partition_predicates(
            self.fetch,
            self.sql_name(name),
            partition_column,
            self._connections,
            task_rows,
        )

    def _read(self, name: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self._url,
            self.sql_name(name),
            predicates=predicates,
            properties=self._options,
        )

    def _with_sql_types(self, df: DataFrame, name: str) -> DataFrame:
        stored_name = self._stored_name(name)
        metadata = {
            column: {
                SQL_DIALECT: self.dialect,
                SQL_TYPE: _format_ddl_type(self.dialect, type_name, *sizes),
            }
            for table, column, _, type_name, *sizes in self._columns(stored_name)
            if table == stored_name
        }
        return with_metadata(df, metadata)

    def _columns(self, table_pattern: str) -> list[list[str]]:
        """Return the table, name, position, type, size and decimal digits of each column in the matching tables."""
        column_rows = self._metadata(
            lambda metadata: metadata.getColumns(
                metadata.getConnection().getCatalog(), self.schema, table_pattern, "%"
            ),
            *"TABLE_SCHEM TABLE_NAME COLUMN_NAME ORDINAL_POSITION TYPE_NAME COLUMN_SIZE DECIMAL_DIGITS".split(),
        )
        return [column for schema, *column in column_rows if schema == self.schema]

    def _unshifted(self, df: DataFrame) -> DataFrame:
        """Reject TimestampNTZ columns unless the JVM runs in UTC, since Spark's JDBC code shifts them by its offset."""
        java = self.spark._jvm.java
        is_utc = (
            java.time.ZoneId.systemDefault()
            .normalized()
            .equals(java.time.ZoneOffset.UTC)
        )
        if not is_utc and any(
            isinstance(field.dataType, TimestampNTZType) for field in df.schema
        ):
            raise RuntimeError(
                "Times would be shifted: run the application and its executors with -Duser.timezone=UTC"
            )
        return df

    def _key_constraints(self, table: str) -> dict[str, str]:
        """Map each key column to the name of one of its constraints, with primary key columns first."""
        table_ref = (None, self.schema, table)
        primary = self._metadata(
            lambda metadata: metadata.getPrimaryKeys(*table_ref),
            "COLUMN_NAME",
            "PK_NAME",
        )
        foreign = self._metadata(
            lambda metadata: metadata.getImportedKeys(*table_ref),
            "FKCOLUMN_NAME",
            "FK_NAME",
        )
        unique = self._metadata(
            lambda metadata: metadata.getIndexInfo(*table_ref, True, True),
            "COLUMN_NAME",
            "INDEX_NAME",
        )
        return {
            column: constraint
            for column, constraint in primary + foreign + unique
            if column
        }

    def _table_names(self) -> list[str]:
        tables = self._metadata(
            lambda metadata: metadata.getTables(
                metadata.getConnection().getCatalog(), self.schema, "%", None
            ),
            "TABLE_SCHEM",
            "TABLE_NAME",
            "TABLE_TYPE",
        )
        return [
            name
            for schema, name, table_type in tables
            if schema == self.schema and table_type.endswith(("TABLE", "VIEW"))
        ]

    def _stored_name(self, name: str) -> str:
        stored_name = _resolve_name(name, self._table_names())
        if stored_name is None:
            raise KeyError(f"No table {name!r} in schema {self.schema}")
        return stored_name

    def _qualified(self, table: str) -> str:
        return ".".join(self.quoted(part) for part in (self.schema, table) if part)

    def _metadata(
        self, lookup: Callable[[JavaObject], JavaObject], *columns: str
    ) -> list[tuple[str, ...]]:
        with self._connect() as connection:
            return _fetch(lookup(connection.getMetaData()), columns)

    def _connect(self) -> closing:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, str(value))
        return closing(jvm.java.sql.DriverManager.getConnection(self._url, properties))


def _type_sizes(
    type_name: str, size: str | None, digits: str | None
) -> tuple[int | None, int | None, int | None]:
    """Return a column's length (-1 if unbounded), precision and scale."""
    if any(
        keyword in type_name.upper() for keyword in ("CHAR", "BINARY", "TEXT", "LOB")
    ):
        return (int(size) if size and int(size) < UNLIMITED_LENGTH else -1), None, None
    if type_name.upper() in ("DECIMAL", "NUMERIC"):
        return None, int(size), int(digits or 0)
    return None, None, None


def _format_ddl_type(
    dialect: str, type_name: str, size: str | None, digits: str | None
) -> str:
    """Format a column's full DDL type for its dialect. IDENTITY is stripped because a copy does not generate IDs."""
    base_type = type_name.upper().removesuffix(" IDENTITY")
    length, precision, scale = _type_sizes(base_type, size, digits)
    if precision:
        return f"{base_type}({precision},{scale})"
    if length == -1:
        return (
            f"{base_type}(MAX)"
            if dialect == "Microsoft SQL Server" and "VAR" in base_type
            else base_type
        )
    if length is None or "TEXT" in base_type or "LONG" in base_type:
        return base_type
    return (
        base_type.replace("()", f"({length})")
        if "()" in base_type
        else f"{base_type}({length})"
    )


def _catalog_row(column: StructField) -> tuple:
    """Return the name and `TYPE_COLUMNS` values of a column read from a database."""
    product = PRODUCTS.get(column.metadata[SQL_DIALECT], STANDARD)
    sql_type = column.metadata[SQL_TYPE]
    base_type, size, digits = re.fullmatch(
        r"(.*?)(?:\((?:([0-9]+)|MAX)(?:,([0-9]+))?\))?", sql_type
    ).groups()
    return (
        column.name,
        product.catalog_type(base_type),
        *_type_sizes(base_type, size or "0", digits),
    )


def _is_long_text(column: StructField) -> bool:
    return bool(re.search("LOB|LONG|TEXT|MAX", column.metadata[SQL_TYPE]))


def _prepare_statement(connection: JavaObject, sql: str, *params: object) -> closing:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(params, start=1):
        statement.setObject(position, value)
    return closing(statement)


def _fetch(
    result_set: JavaObject, columns: Sequence[str | int]
) -> list[tuple[str, ...]]:
    rows = []
    with closing(result_set):
        while result_set.next():
            rows.append(tuple(result_set.getString(column) for column in columns))
    return rows


def _resolve_name(name: str, stored_names: Sequence[str]) -> str | None:
    """Resolve a name case-insensitively against the stored names, preferring an exact match."""
    return (
        name
        if name in stored_names
        else next(
            (
                candidate
                for candidate in stored_names
                if candidate.lower() == name.lower()
            ),
            None,
        )
    )
