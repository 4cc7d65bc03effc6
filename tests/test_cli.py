"""Test the CLI end to end, from raw files to published tables."""

import json
from pathlib import Path

import pytest

from tests.builders import award, lookup_response, page_response, track_record
from tests.support import assert_matches_reference_sql, collect_sorted_rows
from tunemill import cli
from tunemill.registry import QUERIES
from tunemill.sources.csv_records import AWARD_LAYOUT, TRACK_LAYOUT
from tunemill.sources.stored import StoredTable


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "command_session", lambda: spark)


def write_lines(path: Path, *lines: str) -> Path:
    path.write_text("\n".join(lines))
    return path


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(QUERIES)
    assert all(line.endswith(".") for line in lines[1::2])


def test_query_accepts_options_and_writes_result(spark, awkward_dir, tmp_path):
    io_args = ["--data", awkward_dir, "--out", str(tmp_path), "--format", "csv"]
    assert cli.main(["query", "head_rows", "rows=2", *io_args]) == 0
    assert StoredTable(spark, str(tmp_path)).read().count() == 2
    assert cli.main(["query", "head_rows", *io_args]) == 0
    assert_matches_reference_sql(
        StoredTable(spark, str(tmp_path)).read(), "head_rows", awkward_dir
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["head_rows", "lines=2"], "takes rows=VALUE"),
        (["head_rows", "rows=few"], "a value like 5"),
        (["parse_datetime_strict", "strict=true"], "is no yyyy-MM-dd date"),
    ],
)
def test_failures_exit_with_error_message(awkward_dir, capsys, arguments, message):
    assert cli.main(["query", *arguments, "--data", awkward_dir]) == 1
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("mode_type", [None, "STRING"])
def test_seed_and_refresh_from_raw_files_with_extra_columns(spark, tmp_path, mode_type):
    nomination = ",".join(map(str, award(2001, "ANA").values()))
    quoted_header = ",".join(f'"{name}"' for name in ["votes", *AWARD_LAYOUT.headings])
    awards = write_lines(tmp_path / "awards.csv", quoted_header, f"2.5,{nomination}")
    header = f"{TRACK_LAYOUT.header},mode,year,a.b"
    track_line = track_record(0, "T1")["line"]
    tracks = write_lines(tmp_path / "tracks.csv", header, f"{track_line},1,1999,TRUE")
    pages, details = (
        write_lines(tmp_path / name, json.dumps(response, default=str))
        for name, response in (
            ("p", page_response(0, "a")),
            ("d", lookup_response(0, "a", country="SE")),
        )
    )
    seed_cmd = (
        f"seed --records csv:{awards} --table table:shop.awards --out {tmp_path}/out"
    )
    refresh_cmd = f"""refresh --tracks csv:{tracks} --awards table:shop.awards --run-id first
        --artist-pages json:{pages} --artist-details json:{details}
        --table table:shop.enriched --out {tmp_path}/out"""
    assert cli.main(seed_cmd.split()) == 0
    assert collect_sorted_rows(spark.sql("SELECT artist, votes FROM shop.awards")) == [
        ("ANA", 2.5)
    ]
    schema_args = ["--track-fields", f"{TRACK_LAYOUT.fields.toDDL()}, mode {mode_type}"]
    assert cli.main(refresh_cmd.split() + (schema_args if mode_type else [])) == 0
    columns = "track_id, mode, year_track, a_b, year, winner, country"
    published_df = spark.sql(f"SELECT {columns} FROM shop.enriched")
    assert collect_sorted_rows(published_df) == [
        ("t1", "1" if mode_type else 1, 1999, True, 2001, True, "se")
    ]


def test_load_infers_schema_and_compare_diffs_tables(spark, tmp_path):
    for name, lines in {"old": ["a,1", "b,2"], "new": ["a,1", "b,3"]}.items():
        csv_path = write_lines(tmp_path / f"{name}.csv", "track_id,popularity", *lines)
        io_args = f"--files {csv_path} --table {tmp_path}/{name} --out {tmp_path}/out"
        assert cli.main(["load", *io_args.split()]) == 0
    io_args = f"--table {tmp_path}/result --out {tmp_path}/out"
    result_table = StoredTable(spark, f"{tmp_path}/result")
    assert (
        cli.main(f"compare --old {tmp_path}/old --new {tmp_path}/new {io_args}".split())
        == 0
    )
    assert collect_sorted_rows(result_table.read()) == [
        ("b", 2, "removed", 1),
        ("b", 3, "added", 1),
    ]
    assert cli.main(f"tracks --files {tmp_path}/old.csv {io_args}".split()) == 0
    assert collect_sorted_rows(
        result_table.read().select("record_no", "popularity")
    ) == [(0, 1), (1, 2)]
