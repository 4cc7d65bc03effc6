"""JDBC sources and targets for PostgreSQL and Derby tables."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple, Self
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tunemill.errors import PublishError, SettingsError
from tunemill.runtime import materialize

SETTINGS_PREFIX = "spark.tunemill.database"
_REQUIRED_SETTINGS = ("url", "user", "password")
_DEFAULT_MAX_CONNECTIONS = 8
_JDBC_BATCH_SIZE = 10_000


class _Dialect(NamedTuple):
    jdbc_class: str
    rename: str


_DIALECTS = {
    "postgresql": _Dialect("org.postgresql.Driver", "ALTER TABLE {} RENAME TO {}"),
    "derby": _Dialect("org.apache.derby.jdbc.EmbeddedDriver", "RENAME TABLE {} TO {}"),
}


@dataclass(frozen=True)
class JdbcDatabase:
    """Database connection settings. ``connections`` limits Spark's concurrent connections."""

    spark: SparkSession = field(repr=False)
    url: str
    user: str
    password: str = field(repr=False)
    connections: int = _DEFAULT_MAX_CONNECTIONS

    def __post_init__(self) -> None:
        if self.product not in _DIALECTS:
            supported_prefixes = " or ".join(f"jdbc:{name}:" for name in _DIALECTS)
            raise SettingsError(f"A database url must start with {supported_prefixes}")

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> Self:
        """Read the ``spark.tunemill.database.<name>.*`` settings, or fail listing missing keys."""
        prefix = f"{SETTINGS_PREFIX}.{name}"
        settings = {
            key: spark.conf.get(f"{prefix}.{key}", None) for key in _REQUIRED_SETTINGS
        }
        missing_keys = [
            f"{prefix}.{key}" for key, value in settings.items() if not value
        ]
        if missing_keys:
            raise SettingsError(f"Absent database settings: {', '.join(missing_keys)}")
        max_connections = spark.conf.get(
            f"{prefix}.connections", str(_DEFAULT_MAX_CONNECTIONS)
        )
        return cls(spark, **settings, connections=int(max_connections))

    @property
    def product(self) -> str:
        """The database type, taken from the JDBC URL's subprotocol."""
        return self.url.removeprefix("jdbc:").partition(":")[0]

    def options(self) -> Mapping[str, str]:
        """Return the connection options for Spark's JDBC reader and writer."""
        driver_class = _DIALECTS[self.product].jdbc_class
        return {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": driver_class,
        }

    def create_if_absent(self) -> None:
        """Create the database if it does not exist."""
        if self.product == "derby":
            with self.connect(f"{self.url};create=true"):
                return
        parsed_url = urlsplit(self.url.removeprefix("jdbc:"))
        name = unquote(parsed_url.path.lstrip("/"))
        with self.connect(
            "jdbc:" + parsed_url._replace(path="/postgres").geturl()
        ) as connection:
            statement = connection.prepareStatement(
                "SELECT datname FROM pg_database WHERE datname = ?"
            )
            statement.setString(1, name)
            if not statement.executeQuery().next():
                connection.createStatement().execute(
                    f"CREATE DATABASE {_quote_identifier(name)}"
                )

    @contextmanager
    def connect(self, url: str | None = None) -> Iterator[JavaObject]:
        """Open a ``java.sql.Connection`` for statements that Spark's writer cannot issue."""
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        properties.setProperty("user", self.user)
        properties.setProperty("password", self.password)
        driver = getattr(jvm, _DIALECTS[self.product].jdbc_class)()
        connection = driver.connect(url or self.url, properties)
        try:
            yield connection
        finally:
            if not connection.getAutoCommit():
                connection.rollback()
            connection.close()


@dataclass(frozen=True)
class JdbcTable:
    """A database table identified by its exact, case-sensitive name.

    ``split_by`` names an integer column used to range-partition reads across the connections.
    """

    database: JdbcDatabase
    name: str
    split_by: str | None = None

    def read(self) -> DataFrame:
        """Read the table, failing fast if the database is unreachable or the table is missing."""
        reader = self._reader().option("dbtable", _quote_identifier(self.name))
        if self.split_by:
            column = _quote_identifier(self.split_by)
            lower_bound, upper_bound = self._summary(
                f"min({column}) AS low_end, max({column}) AS high_end"
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=self.split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.database.connections,
                )
        return reader.load()

    def replace(self, df: DataFrame) -> int:
        """Overwrite data and schema, creating the database if needed, and return the row count.

        Each task commits independently, so a task retried after its commit would insert duplicates.
        Rows are therefore written to a staging table, which replaces the target in a single
        transaction only if its row count matches the input.
        """
        self.database.create_if_absent()
        materialized_df = materialize(df)
        staging_table = JdbcTable(self.database, f"draft_{uuid.uuid4().hex}")
        try:
            materialized_df.write.format("jdbc").options(
                **self.database.options(),
                dbtable=_quote_identifier(staging_table.name),
                numPartitions=self.database.connections,
                batchsize=_JDBC_BATCH_SIZE,
            ).save()
            expected_count, (actual_count,) = (
                materialized_df.count(),
                staging_table._summary("count(*) AS row_count"),
            )
            if actual_count != expected_count:
                raise PublishError(
                    f"{self.name} received {actual_count} rows instead of {expected_count}."
                )
            self._take_over(staging_table)
        finally:
            with self.database.connect() as connection:
                staging_table._drop_if_present(connection)
        return expected_count

    def _reader(self) -> DataFrameReader:
        return self.database.spark.read.format("jdbc").options(
            **self.database.options(),
            fetchsize=_JDBC_BATCH_SIZE,
            preferTimestampNTZ=True,
        )

    def _summary(self, aggregates: str) -> tuple:
        query = f"SELECT {aggregates} FROM {_quote_identifier(self.name)}"
        summary_df = self._reader().option("query", query).load()
        return tuple(
            summary_df.select(
                [F.col(name).cast("long") for name in summary_df.columns]
            ).first()
        )

    def _take_over(self, staging_table: Self) -> None:
        rename_template = _DIALECTS[self.database.product].rename
        with self.database.connect() as connection:
            connection.setAutoCommit(False)
            self._drop_if_present(connection)
            statement = rename_template.format(
                _quote_identifier(staging_table.name), _quote_identifier(self.name)
            )
            connection.createStatement().execute(statement)
            connection.commit()

    def _drop_if_present(self, connection: JavaObject) -> None:
        matching_tables = connection.getMetaData().getTables(
            None, connection.getSchema(), self.name, None
        )
        exists = False
        while matching_tables.next():
            exists = exists or matching_tables.getString("TABLE_NAME") == self.name
        if exists:
            connection.createStatement().execute(
                f"DROP TABLE {_quote_identifier(self.name)}"
            )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
