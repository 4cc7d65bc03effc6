"""Tests for stored tables: atomic writes and lossless CSV round trips."""

import subprocess
import sys
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows, settings
from tunemill import runtime
from tunemill.errors import SettingsError, SourceError
from tunemill.folder import Folder
from tunemill.operators.reshape import create_local_df
from tunemill.sources.stored import (
    CompactingTable,
    MergeOnReadTable,
    MergeRule,
    StoredTable,
)


def test_replace_updates_rows_and_schema_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    writer = StoredTable(spark, str(tmp_path))
    reader = StoredTable(spark, str(tmp_path))
    assert writer.replace(spark.range(3)) == 3
    previous_df = reader.read()
    assert writer.replace(spark.range(1).selectExpr("'a' AS text"), origin="test") == 1
    assert (collect_sorted_rows(reader.read()), reader.note("origin")) == (
        [("a",)],
        "test",
    )
    assert previous_df.count() == 3
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(SourceError, match="no finished output"):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_append_requires_matching_columns(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert [table.append(spark.range(size)) for size in (2, 0, 1)] == [2, 0, 1]
    assert table.read().count() == 3
    with pytest.raises(ValueError, match="Cannot append"):
        table.append(spark.range(1).toDF("other"))


def test_compaction_preserves_rows_and_limits_folder_count(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    expected = []
    folder_counts = []
    for size in (2, 1, 3, 0, 0, 0, 2, 4, 1):
        assert (
            CompactingTable(spark, str(tmp_path), fan_in=2).append(spark.range(size))
            == size
        )
        expected += [(number,) for number in range(size)]
        assert collect_sorted_rows(reader.read()) == sorted(expected)
        assert reader.version().row_count == len(expected)
        folder_counts.append(len(reader.live_folders()))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1, 2]


def test_failed_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    table = CompactingTable(spark, str(tmp_path), fan_in=2)
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.append(spark.range(2, 4).filter("assert_true(id < 3) IS NULL"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert table.append(create_local_df(spark, [], "id LONG")) == 0
    assert (
        collect_sorted_rows(table.read()) == [(0,), (1,)]
        and len(table.live_folders()) == 1
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    alphabet = 'a,"\\\n\r \t#é\ufeff\x00'
    texts = [
        "".join(chars) for size in (1, 2, 3) for chars in product(alphabet, repeat=size)
    ]
    timestamp = datetime(2025, 3, 9, 2, 0, 0, 1)
    rows = [(text, 0.1 + 0.2, date(1, 1, 1), timestamp, text) for text in texts]
    schema = "first STRING, number DOUBLE, day DATE, moment TIMESTAMP_NTZ, last STRING"
    df = create_local_df(spark, [*rows, (None,) * 5], schema)
    table = StoredTable(spark, str(tmp_path), "csv")
    table.replace(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    file_contents = [
        part.read_bytes() for part in Path(table.live_folders()[0]).glob("*.csv")
    ]
    assert all(
        text.startswith(b"first,number,day,moment,last\n") for text in file_contents
    )
    assert any(text.endswith(b"\n,,,,\n") for text in file_contents)


def test_merge_on_read_results_are_unchanged_by_compaction(spark, tmp_path):
    rule = MergeRule(["id"], totals={"n": "sum(n)"})
    table = MergeOnReadTable(spark, str(tmp_path), rule, 2)
    reader = StoredTable(spark, str(tmp_path))
    folder_counts = []
    for size in range(1, 6):
        table.merge(spark.range(size).selectExpr("id", "1L AS n"))
        expected = [(key, size - key) for key in range(size)]
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(reader.read())
            == expected
        )
        folder_counts.append(len(reader.version().folders))
    assert folder_counts == [1, 2, 3, 1, 2]
    with pytest.raises(SourceError, match="is a keyed table"):
        reader.live_folders()


@pytest.fixture
def session_on(spark, monkeypatch):
    """Return a factory for fake sessions that record the checkpoint directories set on them."""
    monkeypatch.setattr(runtime, "Folder", lambda _, path: Folder(spark, path))

    def make_session(master, conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs

    return make_session


def test_shared_folder_uses_configured_checkpoint_dir(session_on):
    session, checkpoint_dirs = session_on(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [runtime.shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(session_on):
    assert Path(
        urlparse(runtime.shared_folder(session_on("local[2]", {})[0])).path
    ).is_dir()
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        runtime.shared_folder(session_on("yarn", {})[0])


def test_checkpoints_and_scratch_outputs_are_deleted_on_exit(tmp_path):
    (tmp_path / "someone else's").touch()
    script = f"""
from tunemill import runtime, session
spark = session.local_session(1, "1g", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
kept = runtime.materialize(spark.range(3))
runtime.scratch_folder(spark, "test")
spark.stop()
spark.sparkContext._gateway.proc.stdin.close()
spark.sparkContext._gateway.proc.wait()
"""
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[1]
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "someone else's"
    ]


@pytest.mark.parametrize(("session_bound", "longest"), [(0, 100_000), (90_000, 90_000)])
def test_large_partition_is_split_into_csv_files_for_parallel_reads(
    spark, tmp_path, session_bound, longest
):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('a,\\n', id) AS text"
    )
    table = StoredTable(spark, str(tmp_path), "csv")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": str(session_bound)}):
        assert table.replace(df) == 250_000
    rows_per_task = (
        table.read().selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        max(row_count for _, row_count in collect_sorted_rows(rows_per_task)) == longest
    )
    assert table.read().toArrow().sort_by("id").to_pydict() == df.toArrow().to_pydict()
