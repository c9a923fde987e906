"""JDBC reads and writes for the catalog tables in a relational database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ludex.operators.constraints import require_valid_keys
from ludex.operators.tables import split_tables
from ludex.schemas import (
    CATALOG_KEY_COLUMNS,
    CATALOG_SCHEMAS,
    CATALOG_VALUE_COLUMNS,
    CHILD_TABLES,
    PARENT_TABLE,
    PRIMARY_KEYS,
)
from ludex.scratch import materialize, scratch_scope
from ludex.session import is_local
from ludex.sources.folders import create_empty_df

KEY_TYPE = "VARCHAR(64)"
SETTINGS_PREFIX = "spark.ludex.database."

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection ``properties`` such as ``user`` and ``password``.

    ``connections`` is the maximum number of concurrent connections for a read or write.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5000

    def load_catalog(self, df: DataFrame) -> None:
        """Append keyed catalog rows to the four tables and enforce their primary and foreign keys.

        Executors write to a staging table in parallel. A single transaction then inserts from it, parent
        table first, and adds any missing key constraints, so a failed load raises and appends nothing.
        Missing tables are created, and games that already exist are skipped.
        """
        spark = df.sparkSession
        for table_name, schema in CATALOG_SCHEMAS.items():
            fields = [
                StructField(f.name, f.dataType, f.name != PRIMARY_KEYS.get(table_name))
                for f in schema
            ]
            self.append(table_name, create_empty_df(spark, StructType(fields)))
        existing_ids_df = self.read(spark, PARENT_TABLE).select("game_id")
        new_games_df = (
            df
            if existing_ids_df.isEmpty()
            else df.join(existing_ids_df, "game_id", "left_anti")
        )
        with scratch_scope(spark):
            insert_df = materialize(
                new_games_df.select(*CATALOG_KEY_COLUMNS, *CATALOG_VALUE_COLUMNS)
            )
            require_valid_keys(split_tables(insert_df))
            with self._staged(insert_df) as staging_table, self._transaction(
                spark
            ) as transaction:
                transaction.append_from(staging_table)
                transaction.add_missing_keys()

    def append(self, table_name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist. Each task commits independently."""
        key_types = ", ".join(
            f"{key} {KEY_TYPE}" for key in CATALOG_KEY_COLUMNS if key in df.columns
        )
        writer = df.write.options(
            numPartitions=self.connections,
            batchsize=self.batch_size,
            createTableColumnTypes=key_types,
        )
        writer.jdbc(self.url, table_name, "append", dict(self.properties))

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a catalog table in parallel, partitioned into ``game_id`` ranges with equal row counts."""
        with self._transaction(spark) as transaction:
            key = transaction.quoted("game_id")
            boundaries = transaction.quantiles(table_name, key, self.connections) or [
                ""
            ]
        literals = ["'" + boundary.replace("'", "''") + "'" for boundary in boundaries]
        predicates = [
            f"{key} IS NULL OR {key} < {literals[0]}",
            *(f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(literals)),
            f"{key} >= {literals[-1]}",
        ]
        return spark.read.jdbc(
            self.url,
            table_name,
            predicates=predicates,
            properties=dict(self.properties),
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield the name of a unique staging table that holds each row exactly once, and drop it on exit.

        A task whose executor is lost just after committing is retried and writes duplicates. The row
        count check detects this, and the rows are then staged again.
        """
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex[:20]}"
            self.append(staging_table, create_empty_df(spark, df.schema))
            try:
                self.append(staging_table, df)
                with self._transaction(spark) as transaction:
                    staged_count = transaction.count(staging_table)
                if staged_count == expected_count:
                    yield staging_table
                    return
            finally:
                with self._transaction(spark) as transaction:
                    transaction.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"The database received {staged_count} rows in place of {expected_count}."
        )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator["_Transaction"]:
        with closing(_connect(spark, self.url, self.properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class _Transaction:
    """Runs the SQL statements that Spark's JDBC source cannot issue. No bulk data passes through it."""

    def __init__(self, connection):
        self._statement = connection.createStatement()
        self._catalog = connection.getMetaData()
        self._place = (connection.getCatalog(), connection.getSchema())

    def execute(self, statement: str) -> None:
        self._statement.execute(statement)

    def quoted(self, column: str) -> str:
        quote = self._catalog.getIdentifierQuoteString()
        return f"{quote}{column}{quote}"

    def count(self, table_name: str) -> int:
        with closing(
            self._statement.executeQuery(f"SELECT COUNT(*) FROM {table_name}")
        ) as result:
            result.next()
            return result.getLong(1)

    def quantiles(self, table_name: str, column: str, n_partitions: int) -> list[str]:
        """Return the distinct boundaries that split a text column into equal partitions, in database collation order."""
        n_rows, boundaries = self.count(table_name), []
        for partition in range(1, n_partitions if n_rows else 0):
            query = f"SELECT {column} FROM {table_name} ORDER BY {column} OFFSET {n_rows * partition // n_partitions} ROWS"
            with closing(
                self._statement.executeQuery(f"{query} FETCH FIRST 1 ROWS ONLY")
            ) as result:
                boundaries += [result.getString(1)] if result.next() else []
        return list(dict.fromkeys(filter(None, boundaries)))

    def append_from(self, staging_table: str) -> None:
        for table_name, schema in CATALOG_SCHEMAS.items():
            columns = ", ".join(map(self.quoted, schema.names))
            self.execute(
                f"INSERT INTO {table_name} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    def add_missing_keys(self) -> None:
        game_id = self.quoted("game_id")
        for table_name, key in PRIMARY_KEYS.items():
            if not self._has(self._catalog.getPrimaryKeys, table_name):
                self.execute(
                    f"ALTER TABLE {table_name} ADD PRIMARY KEY ({self.quoted(key)})"
                )
        for table_name in CHILD_TABLES:
            if not self._has(self._catalog.getImportedKeys, table_name):
                self.execute(
                    f"ALTER TABLE {table_name} ADD FOREIGN KEY ({game_id}) REFERENCES {PARENT_TABLE} ({game_id})"
                )

    def _has(self, list_keys, table_name: str) -> bool:
        stored_name = (
            table_name.upper()
            if self._catalog.storesUpperCaseIdentifiers()
            else table_name
        )
        with closing(list_keys(*self._place, stored_name)) as keys:
            return keys.next()


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Provide the database configured by ``spark.ludex.database.{url,user,password}``, or fall back to an embedded one."""
    settings = {
        name: spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in ("url", "user", "password")
    }
    if url := settings.pop("url"):
        return nullcontext(
            Database(url, {name: value for name, value in settings.items() if value})
        )
    return private_database(spark)


@contextmanager
def private_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database embedded in this process, and drop it on exit."""
    if not is_local(spark):
        raise RuntimeError(
            "Executors cannot reach an embedded database; supply the address of a real one."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:ludex_{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield Database(url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{url};drop=true", {})
