"""Edge-case tests for column expressions. Malformed strings are synthetic test data."""

import json
from datetime import date, datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tunemill.functions import free_dates, times
from tunemill.functions.csv_text import parse_record, try_cast_sql
from tunemill.functions.fingerprint import fingerprint
from tunemill.functions.json_text import parse_json_object
from tunemill.functions.missing import NULL_MARKERS, nullify_markers
from tunemill.functions.numbers import bucketize, floor_div, percentage
from tunemill.functions.text import WHITE_SPACE, name_key, stripped_pieces
from tunemill.operators.reshape import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def assert_maps(spark, expression, cases, data_type="STRING"):
    """Assert that ``expression`` on column ``x`` maps each key of ``cases`` to its value."""
    input_df = create_local_df(spark, [(case,) for case in cases], f"x {data_type}")
    assert dict(collect_sorted_rows(input_df.select("x", expression))) == cases


def test_null_markers_require_exact_case_sensitive_match(spark):
    non_markers = ["Nan", "N/a", " NA", "none", " ", "NAN", "null\n"]
    assert_maps(
        spark,
        nullify_markers("x"),
        dict.fromkeys(NULL_MARKERS) | {x: x for x in non_markers},
    )


def test_name_key_normalization(spark):
    padded = f"{WHITE_SPACE}A  B{WHITE_SPACE}"
    cases = {
        padded: "a  b",
        "ΟΔΟΣ": "οδος",
        "İ": "i̇",
        "Nan": "nan",
        "NA": None,
        "\t\xa0": None,
    }
    assert_maps(spark, name_key("x"), cases)


def test_separators_are_literal(spark):
    assert_maps(spark, stripped_pieces("x", "|"), {"a| b\t||": ["a", "b"], "": []})


def test_buckets_include_upper_bounds_and_lowest_bound(spark):
    cases = {
        -0.5: None,
        0.0: "a",
        20.0: "a",
        20.5: "b",
        100.0: "b",
        100.5: None,
        None: None,
    }
    assert_maps(spark, bucketize("x", [0, 20, 100], ["a", "b"]), cases, "DOUBLE")
    with pytest.raises(ValueError, match="ascending"):
        bucketize("x", [0, 20, 10], ["a", "b"])


def test_percentage_rounds_half_up(spark):
    cases = {
        n: int(Fraction(1000 * n, 2000) + Fraction(1, 2)) / 10 for n in range(2001)
    }
    assert_maps(spark, percentage("x", F.lit(2000)), cases, "BIGINT")


def test_floor_division_of_negative_and_large_numbers(spark):
    cases = {n: n // 7 for n in (-8, -7, -1, 0, 6, 2**62 + 5)}
    assert_maps(spark, floor_div(F.col("x"), F.lit(7)), cases, "BIGINT")


def test_fingerprint_is_consistent_with_row_equality(spark):
    distinct_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    rows = [(*pair, number) for pair in distinct_pairs for number in (0.0, -0.0, None)]
    df = create_local_df(spark, rows, "a STRING, b STRING, c DOUBLE")
    assert (
        df.select(fingerprint(df.columns)).distinct().count()
        == df.distinct().count()
        == 12
    )


def test_parses_partial_and_full_dates(spark):
    invalid = [
        "0000",
        "2021-02-30",
        "1970-13",
        "1970-5",
        "1970-05-17 junk",
        " 1970",
        "1970\n",
        "١٩٧٠",
    ]
    full_cases = {
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    } | dict.fromkeys(invalid)
    partial_cases = {"1970": date(1970, 1, 1), "1970-05": date(1970, 5, 1)}
    assert_maps(spark, times.parse_partial_date("x"), full_cases | partial_cases)
    assert_maps(
        spark, times.parse_full_date("x"), full_cases | dict.fromkeys(partial_cases)
    )


def test_parses_utc_timestamps(spark):
    invalid = [
        "2021-03-04T22:15:00",
        "2021-03-04t22:15:00Z",
        "2021-03-04T22:15:60Z",
        "2021-03-04",
    ]
    cases = {"2021-03-04T22:15:00-07:00": datetime(2021, 3, 5, 5, 15)} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, times.parse_utc_timestamp("x"), cases)


def test_preserves_local_timestamps_in_session_timezone_dst_gap(spark):
    cases = {
        "2025-03-09t02:30:00": "2025-03-09T02:30:00.000000",
        "2025-03-09 02:30:00.05": "2025-03-09T02:30:00.050000",
        "2025-03-09T02:30:00.1234567": None,
        "2025-03-09T02:30:00Z": None,
    }
    assert_maps(
        spark, times.format_iso_timestamp(times.parse_local_timestamp("x")), cases
    )
    epoch_seconds = times.local_epoch_seconds(times.parse_local_timestamp("x"))
    assert_maps(
        spark,
        epoch_seconds,
        {"2025-03-09T02:30:00.9": 1741487400, "1969-12-31T23:59:59.5": -1},
    )


def test_parses_free_form_dates(spark):
    day_inputs = [
        *(
            "1970-05-23",
            "1970/5/23",
            "19700523",
            "23.05.1970",
            "5/23/1970",
            "23-May-1970",
        ),
        *(
            "Saturday, May 23rd, 1970",
            "the 23rd of MAY 1970",
            "1970年5月23日",
            " 1970-05-23\xa0",
        ),
        *(
            "1970-05-23T22:10:00+02:00",
            "May 23, 1970 9:30 pm",
            "1970-05-23 or so",
            "1970 May 23",
        ),
    ]
    month_inputs = [
        "Sept. 1970",
        "September 1970",
        "9/1970",
        "1970-09",
        "1970-09-??",
        "1970-09-1?",
    ]
    year_inputs = ["1970", "c. 1970", "1970?", "1970-??-17"]
    invalid = [
        "????-05-17",
        "197?",
        "30 February 1970",
        "13/13/1970",
        "5/23/70",
        "Mud 1970",
        "soon",
    ]
    cases = {
        **dict.fromkeys(day_inputs, {"date": date(1970, 5, 23), "precision": "day"}),
        **dict.fromkeys(month_inputs, {"date": date(1970, 9, 1), "precision": "month"}),
        **dict.fromkeys(year_inputs, {"date": date(1970, 1, 1), "precision": "year"}),
        **dict.fromkeys(invalid),
    }
    assert_maps(
        spark,
        free_dates.parse_normalized_date(free_dates.normalize_date_text("x")),
        cases,
    )


def reference_parse_fields(line):
    """Parse a CSV record character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (char != '"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else [field or None for field in fields]


def test_parse_record_matches_reference_parser_on_short_inputs(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('\\,"\n', repeat=length)
    ]
    expected = {
        line: reference_parse_fields(line) for line in [*lines, "a\r,b", '"a\r\n", b ']
    }
    cases = {
        line: fields if fields and len(fields) == 2 else None
        for line, fields in expected.items()
    }
    assert_maps(spark, parse_record("x", 2), cases)


def test_parses_long_fields_without_truncation(spark):
    text = 'a"b,\n' * 100_000
    field = '"' + text.replace('"', '""') + '"'
    assert_maps(
        spark,
        parse_record("x", 2),
        {f"{field},z": [text, "z"], f"{field[:-1]},z": None},
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            "bigint",
            {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1.0", " 1", "1\n"],
        ),
        (
            "double",
            {"1": 1.0, "1.": 1.0, "-.5": -0.5, "2E+2": 200.0},
            ["1d", "inf", ".", "1e", "0x1"],
        ),
        ("boolean", {"TRUE": True, "fAlSe": False}, ["t", "yes", "1", "true "]),
    ],
)
def test_field_casts_are_strict(spark, data_type, fitting, misfits):
    assert_maps(
        spark, F.expr(try_cast_sql("x", data_type)), fitting | dict.fromkeys(misfits)
    )


def test_accepts_only_a_single_well_formed_json_object(spark):
    payload = json.dumps({"other": [{"deep": [1.5e3, None]}], "id": "é🎵"})
    invalid = [
        *(payload[:length] for length in range(len(payload))),
        *(
            payload + suffix
            for suffix in (" x", "}", "]}", ",", payload, f",{payload}", '],"more":[{}')
        ),
        *(
            f"[{payload}]",
            "null",
            "1",
            '"text"',
            "{'id':'a'}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1,}',
        ),
        *('{"a":"\t"}', '{"a":"\\q"}', '{id:"a"}', '{"a":1/**/}', None),
        '{"id":"a"},{"_seal":true}]} junk',
    ]
    valid_cases = {
        payload: {"id": "é🎵"},
        f"\r\n {payload}\t": {"id": "é🎵"},
        "{}": {"id": None},
    }
    valid_cases |= {
        f'{{"id":"a","_seal":{value}}}': {"id": "a"}
        for value in ('"x"', "true", "[{}]")
    }
    assert_maps(
        spark, parse_json_object("x", "id STRING"), valid_cases | dict.fromkeys(invalid)
    )
