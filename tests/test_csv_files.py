"""Tests for CSV file ingestion. Malformed records are synthetic test data."""

import csv
import random

import pytest

from tests.support import collect_sorted_rows, settings
from tunemill.errors import SourceError
from tunemill.operators.reshape import create_local_df
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.csv_records import CsvLayout, load_records
from tunemill.sources.datasets import BIGINT, CSV_RECORDS, TEXT, schema_of
from tunemill.sources.stored import create_scratch_table

LAYOUT = CsvLayout("play", schema_of(name=TEXT, plays=BIGINT, note=TEXT))


def load(spark, folder):
    """Load a CSV folder and return the valid rows and rejection reasons, both in line order."""
    output = create_scratch_table(spark, "rows")
    rejects = create_scratch_table(spark, "rejects")
    load_records(CsvFiles(spark, str(folder)).read(), LAYOUT, output, rejects)
    rejects_df = rejects.read().select("line_id", "verdict")
    return sorted(collect_sorted_rows(output.read())), sorted(
        collect_sorted_rows(rejects_df)
    )


def test_rejects_only_malformed_records_and_numbers_lines_across_files(spark, tmp_path):
    first_lines = [
        'x,1,"unclosed',
        "NA,2, back\\slash ",
        '"two',
        'lines",3,',
        'x,4,"unclosed again',
    ]
    second_lines = ['would close",5,', "short,6", "x,many,"]
    (tmp_path / "b.csv").write_bytes("\n".join([LAYOUT.header, *second_lines]).encode())
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join([LAYOUT.header, *first_lines, ""]).encode("utf-8-sig")
    )
    valid_rows, rejected_rows = load(spark, tmp_path)
    assert valid_rows == [(2, None, 2, " back\\slash "), (3, "two\r\nlines", 3, None)]
    assert rejected_rows == [
        *((line_id, "bad_shape") for line_id in (1, 5, 7, 8)),
        (9, "bad_type"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_reads_records_spanning_partition_boundaries(spark, tmp_path):
    rng = random.Random(4)

    def random_text():
        return "".join(rng.choices('é,"\n\r', k=rng.randint(1, 5)))

    rows = [(random_text(), i, random_text()) for i in range(3000)] + [
        ("\n", 0, "\n")
    ] * 200
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([LAYOUT.fields.names, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        valid_rows, rejected_rows = load(spark, tmp_path)
    assert ([row[1:] for row in valid_rows], rejected_rows) == (rows, [])


def test_preserves_records_between_two_unmatched_quotes(spark, tmp_path):
    valid_lines = [f'"n, {i}",{i},ok' for i in range(1000)]
    lines = [LAYOUT.header, 'x,1,"unclosed', *valid_lines, 'y,2,single 12"', "z,3,ok"]
    (tmp_path / "stray.csv").write_text("\n".join(lines))
    valid_rows, rejected_rows = load(spark, tmp_path)
    assert len(valid_rows) == 1001 and rejected_rows == [
        (1, "bad_shape"),
        (1002, "bad_shape"),
    ]


def test_resolves_columns_by_name_and_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text('"note",plays,name,own,shared\na,1,b,x,2\n')
    (tmp_path / "usual.csv").write_text("name,plays,note,shared\nc,2,d,2.5\n")
    assert load(spark, tmp_path) == ([(1, "b", 1, "a"), (3, "c", 2, "d")], [])
    widened_layout = CsvFiles(spark, str(tmp_path)).widen(LAYOUT)
    assert widened_layout.fields.simpleString().endswith("note:string,shared:double>")
    (tmp_path / "short.csv").write_text("name,note\na,b\n")
    with pytest.raises(SourceError, match="lacks the columns plays"):
        CsvFiles(spark, str(tmp_path)).widen(LAYOUT)


@pytest.mark.parametrize("content", ["", "\n\r\n\n", f"{LAYOUT.header}\n\n"])
def test_raises_on_empty_or_header_only_file(spark, tmp_path, content):
    (tmp_path / "empty.csv").write_text(content)
    with pytest.raises(SourceError, match="empty"):
        load(spark, tmp_path)


def test_raises_on_empty_or_header_only_stored_records(spark):
    records_df = create_local_df(
        spark, [(0, "a", LAYOUT.header), (1, "a", "")], CSV_RECORDS.toDDL()
    )
    target = create_scratch_table(spark, "rows")
    with pytest.raises(SourceError, match="empty"):
        load_records(records_df, LAYOUT, target, create_scratch_table(spark, "rejects"))
    assert not target.exists()
