"""JDBC sinks for warehouse rows and a replica of the orders table."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import is_finite
from orderflow.session import new_temp_path, is_local_mode
from orderflow.sources.table import BatchId

URL_SETTING = "spark.orderflow.jdbc.url"
DEFAULT_BATCH_SIZE = 50
DEFAULT_CONNECTIONS = 8
ROWS_PER_TRANSACTION = 100_000

_STRING_COLUMNS = ("order_id", "customer_id", "status")


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the JDBC URL from the session config. Local mode defaults to a new embedded Derby database."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    db_location = (
        urlsplit(new_temp_path(spark, "database")) if is_local_mode(spark) else None
    )
    if db_location is None or db_location.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:{db_location.path};create=true"


def quote_identifiers(*names: str) -> str:
    """Return comma-separated, ANSI-quoted column names. Quoting preserves case and allows reserved words."""
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)


class Database:
    """A JDBC client that writes over at most ``connections`` connections, ``batch_size`` rows at a time.

    Strings map to the unbounded ``text_type``, which defaults to ``CLOB`` on Derby, DB2 and H2 and ``TEXT`` elsewhere.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        batch_size: int = DEFAULT_BATCH_SIZE,
        connections: int = DEFAULT_CONNECTIONS,
        text_type: str | None = None,
    ):
        self.spark = spark
        self.url = url
        self.batch_size = batch_size
        self.connections = connections
        self.properties = dict(properties or {})
        text_type = text_type or (
            "CLOB" if url.startswith(("jdbc:derby", "jdbc:db2", "jdbc:h2")) else "TEXT"
        )
        # Serialize writes to respect the connection limit. Concurrent table creation can also deadlock the catalog.
        self.writing = threading.Lock()
        self._types = {
            "string": text_type,
            "double": "DOUBLE PRECISION",
            "timestamp_ntz": "TIMESTAMP",
        }

    def column_definitions(self, dtypes: Sequence[tuple[str, str]]) -> str:
        """Convert (name, Spark type) pairs to ``CREATE TABLE`` column definitions."""
        return ", ".join(
            f"{quote_identifiers(name)} {self._types.get(dtype, dtype.upper())}"
            for name, dtype in dtypes
        )

    def create_if_absent(self, table: str, definitions: str) -> None:
        """Create the table if it does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            schema, _, name = normalized_name.rpartition(".")
            if not metadata.getTables(
                None, schema or connection.getSchema(), name, None
            ).next():
                connection.createStatement().executeUpdate(
                    f"CREATE TABLE {table} ({definitions})"
                )

    def transact(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def finds(self, query: str) -> bool:
        """Return whether the query produces any rows."""
        with self._connection() as connection:
            return connection.createStatement().executeQuery(query).next()

    def read(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Read a table with one task per predicate. Every row must match exactly one of the ``predicates``."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=list(predicates), properties=properties
        )

    @contextmanager
    def staged(self, df: DataFrame, key_expr: str, target_table: str) -> Iterator[str]:
        """Load ``df`` into a staging table and yield ``FROM ... WHERE`` clauses that select its deduplicated rows.

        ``key_expr`` is a SQL string expression that uniquely identifies a row; its SHA-256 is stored as ``row_key``.
        Duplicates inserted by task retries are filtered out. The staging table is dropped on exit.
        """
        staging_table = f"{target_table}_{uuid.uuid4().hex[:12]}"
        if self.url.startswith(("jdbc:derby", "jdbc:db2")):
            # These databases do not support NaN or infinity.
            double_columns = (name for name, dtype in df.dtypes if dtype == "double")
            df = df.withColumns(
                {name: F.when(is_finite(name), F.col(name)) for name in double_columns}
            )
        self.transact(
            f"""CREATE TABLE {staging_table} (row_key CHAR(64) NOT NULL, copy_id CHAR(36) NOT NULL,
                {self.column_definitions(df.dtypes)}, PRIMARY KEY (row_key, copy_id))"""
        )
        try:
            # Unlike Spark's seeded uuid(), randomUUID changes on a task retry, so duplicates get distinct copy ids.
            key_exprs = (
                f"sha2({key_expr}, 256) AS row_key",
                "reflect('java.util.UUID', 'randomUUID') AS copy_id",
            )
            writer = df.selectExpr(*key_exprs, "*").write.option(
                "numPartitions", self.connections
            )
            writer.option("batchsize", self.batch_size).jdbc(
                self.url, staging_table, "append", self.properties
            )
            yield f"""FROM {staging_table} own WHERE NOT EXISTS (
                SELECT 1 FROM {staging_table} other WHERE other.row_key = own.row_key AND other.copy_id < own.copy_id)"""
        finally:
            self.transact(f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self) -> Iterator[object]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class DatabaseTable:
    """An idempotent micro-batch sink for an existing table. ``columns`` maps source columns to target columns.

    Writes are append-only. Committed batches are tracked in ``<name>_batches``, and each batch is
    recorded there in the same transaction that inserts its rows.
    """

    def __init__(self, database: Database, name: str, columns: Mapping[str, str]):
        self.database = database
        self.name = name
        self.columns = columns
        batch_log_ddl = "writer VARCHAR(64) NOT NULL, batch_no BIGINT NOT NULL, PRIMARY KEY (writer, batch_no)"
        database.create_if_absent(f"{name}_batches", batch_log_ddl)

    def append(self, df: DataFrame, batch: BatchId, key_columns: Sequence[str]) -> None:
        """Insert rows uniquely identified by ``key_columns``, unless ``batch`` is already committed."""
        writer = batch.writer.replace("'", "''")
        batch_log = f"{self.name}_batches"
        selected_df = df.select(*dict.fromkeys([*key_columns, *self.columns]))
        target_columns = quote_identifiers(*self.columns.values())
        with self.database.writing:
            if self.database.finds(
                f"SELECT 1 FROM {batch_log} WHERE writer = '{writer}' AND batch_no = {batch.number}"
            ):
                return
            with self.database.staged(
                selected_df, f"to_json(struct({', '.join(key_columns)}))", self.name
            ) as source:
                self.database.transact(
                    f"INSERT INTO {batch_log} VALUES ('{writer}', {batch.number})",
                    f"INSERT INTO {self.name} ({target_columns}) SELECT {quote_identifiers(*self.columns)} {source}",
                )


class OrderDatabase:
    """An orders table in a relational database.

    The primary key is the SHA-256 of the order id, because databases limit key length and differ in
    how string comparisons treat case and trailing spaces.
    """

    def __init__(self, database: Database, table: str = "orders"):
        self.database, self.table = database, table

    def upsert(
        self, orders: DataFrame, rows_per_transaction: int = ROWS_PER_TRANSACTION
    ) -> None:
        """Upsert ``orders``, creating the table if needed. The input must have one row per order id.

        Executors load a staging table, which is merged into the target with one bounded transaction per
        key range. Readers never see an order disappear, and an interrupted write is safe to retry.
        """
        column_defs = (
            f"{self.database.column_definitions([(name, 'string')])} NOT NULL"
            for name in _STRING_COLUMNS
        )
        self.database.create_if_absent(
            self.table,
            f"order_key CHAR(64) NOT NULL PRIMARY KEY, {', '.join(column_defs)}",
        )
        not_null_exprs = (
            f"coalesce({name}, raise_error('{name} cannot be NULL')) AS {name}"
            for name in _STRING_COLUMNS
        )
        columns = quote_identifiers(*_STRING_COLUMNS)
        num_transactions = math.ceil(orders.count() / rows_per_transaction)
        with self.database.staged(
            orders.selectExpr(*not_null_exprs), "order_id", self.table
        ) as source:
            for target_range, source_range in zip(
                _hash_range_predicates("order_key", num_transactions),
                _hash_range_predicates("row_key", num_transactions),
            ):
                self.database.transact(
                    f"DELETE FROM {self.table} WHERE {target_range} AND order_key IN (SELECT row_key {source} AND {source_range})",
                    f"INSERT INTO {self.table} (order_key, {columns}) SELECT row_key, {columns} {source} AND {source_range}",
                )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ranges of its uniformly distributed hash key."""
        predicates = _hash_range_predicates("order_key", self.database.connections)
        return self.database.read(self.table, predicates).select(*_STRING_COLUMNS)


def _hash_range_predicates(column: str, num_ranges: int) -> list[str]:
    """Build predicates that split a hexadecimal hash column into equal-width ranges."""
    bounds = [f"{16**8 * i // num_ranges:08x}" for i in range(1, num_ranges)]
    lower = ["1 = 1", *(f"{column} >= '{bound}'" for bound in bounds)]
    upper = [*(f"{column} < '{bound}'" for bound in bounds), "1 = 1"]
    return [f"{low} AND {high}" for low, high in zip(lower, upper)]
