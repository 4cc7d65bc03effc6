"""Tests for catalog tables and for JDBC tables in an embedded, process-local Derby database."""

from unittest.mock import MagicMock

import pytest

from tests.support import assert_matches_reference_sql, collect_sorted_rows, settings
from tunemill.errors import PublishError, SettingsError, SourceError
from tunemill.plans.etl import extract
from tunemill.sources.datasets import AWARD_CSV, AWARDS
from tunemill.sources.jdbc import JdbcDatabase, JdbcTable
from tunemill.sources.stored import create_scratch_table


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    # Dummy credentials; embedded Derby accepts any login.
    jdbc_conf = {
        "spark.tunemill.database.music.url": f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/music",
        "spark.tunemill.database.music.user": "app",
        "spark.tunemill.database.music.password": "made-up",
    }
    with settings(spark, jdbc_conf):
        return JdbcDatabase.from_settings(spark, "music")


def test_error_lists_all_missing_settings(spark):
    with settings(spark, {"spark.tunemill.database.half.user": "app"}):
        with pytest.raises(SettingsError, match=r"half\.url, .*half\.password"):
            JdbcDatabase.from_settings(spark, "half")


def test_repr_omits_password(database):
    assert database.password not in repr(JdbcTable(database, "awards"))


@pytest.mark.parametrize("present", [True, False])
def test_creates_missing_postgresql_database_via_maintenance_database(
    spark, monkeypatch, present
):
    # The URL and credentials are dummy values, and the connection is mocked.
    mock_connect = MagicMock()
    mock_connection = mock_connect.return_value.__enter__.return_value
    mock_connection.prepareStatement().executeQuery().next.return_value = present
    monkeypatch.setattr(JdbcDatabase, "connect", mock_connect)
    url = "jdbc:postgresql://db.invalid:5432/myMusic?ssl=true"
    JdbcDatabase(spark, url, "app", "made-up").create_if_absent()
    mock_connect.assert_called_once_with(
        "jdbc:postgresql://db.invalid:5432/postgres?ssl=true"
    )
    executed_sql = [
        call.args[0]
        for call in mock_connection.createStatement().execute.call_args_list
    ]
    assert executed_sql == ([] if present else ['CREATE DATABASE "myMusic"'])


def test_extracts_mixed_case_table_with_partitioned_read(spark, database, awkward_dir):
    table = JdbcTable(database, "musicAwards", "year")
    output = create_scratch_table(spark, "out", "csv")
    table.replace(AWARDS.read(spark, awkward_dir))
    assert table.read().selectExpr("spark_partition_id()").distinct().count() > 1
    extract.extract_awards(table, output)
    assert_matches_reference_sql(output.read(), "extract_awards", awkward_dir)
    with pytest.raises(SourceError, match="Cannot read awards"):
        extract.extract_awards(JdbcTable(database, "MUSICAWARDS"), output)


def test_duplicate_inserts_abort_table_replacement(spark, database, monkeypatch):
    table = JdbcTable(database, "guarded")
    table.replace(spark.range(2))
    monkeypatch.setattr(JdbcTable, "_summary", lambda *_: (10,))
    with pytest.raises(PublishError, match="10 rows instead of 5"):
        table.replace(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    with database.connect() as connection:
        assert not connection.getMetaData().getTables(None, None, "draft%", None).next()
