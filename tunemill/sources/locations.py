"""Resolve command-line location strings to sources and targets."""

from pyspark.sql import SparkSession

from tunemill.errors import SettingsError
from tunemill.sources.catalog import CatalogTable
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.jdbc import JdbcDatabase, JdbcTable
from tunemill.sources.stored import StoredTable
from tunemill.sources.tables import FileSource, Source, Target


def resolve_source(
    spark: SparkSession,
    location: str,
    *,
    is_delivery: bool = False,
    split_by: str | None = None,
) -> Source:
    """Resolve a location string to a source.

    CSV files are only supported for record deliveries. ``split_by`` parallelises a JDBC read.
    """
    scheme, _, address = location.partition(":")
    match scheme:
        case "csv":
            if not is_delivery:
                raise SettingsError(
                    f"Only deliveries of records can be CSV files: {location}"
                )
            return CsvFiles(spark, address)
        case "json":
            return FileSource(spark, address, "json")
        case "table":
            return CatalogTable(spark, *_parse_table_address(address))
        case "jdbc":
            return _resolve_jdbc_table(spark, address, split_by)
    table = StoredTable(spark, location)
    return table if table.exists() else FileSource(spark, location)


def resolve_target(spark: SparkSession, location: str, warehouse: str) -> Target:
    """Resolve a location string to a target. Catalog tables store files under ``warehouse``."""
    scheme, _, address = location.partition(":")
    match scheme:
        case "csv" | "json":
            return StoredTable(spark, address, scheme)
        case "table":
            database, name = _parse_table_address(address)
            return CatalogTable(spark, database, name, f"{warehouse}/{database}")
        case "jdbc":
            return _resolve_jdbc_table(spark, address)
    return StoredTable(spark, location)


def _resolve_jdbc_table(
    spark: SparkSession, address: str, split_by: str | None = None
) -> JdbcTable:
    database, name = _parse_table_address(address)
    return JdbcTable(JdbcDatabase.from_settings(spark, database), name, split_by)


def _parse_table_address(address: str) -> tuple[str, str]:
    database, _, name = address.partition(".")
    if not database or not name:
        raise SettingsError(f"A table is named DATABASE.NAME, not {address!r}.")
    return database, name
