"""Strict parsing of CSV records and their field values.

Spark's ``from_csv`` silently repairs stray and unclosed quotes, and its casts accept padded
numbers, ``1d`` and ``yes``. Input validation needs to reject these.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted
from tunemill.functions.missing import nullify_markers_sql

# Unnamed columns get this prefix, followed by their index in the header.
UNNAMED_PREFIX = "Unnamed: "

# Possessive quantifiers give linear-time matching and constant stack depth for any field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"\r\n]*+)'

# The pattern a field must match to be cast to each type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
}


def parse_record(name: str, field_count: int | str) -> Column:
    """Parse the CSV record in the named column into unquoted fields. Null markers become null.

    Returns null if the record is malformed or does not have ``field_count`` fields.
    ``field_count`` may be an integer or a SQL expression.
    """
    count_check = f"IF(array_size(found) = {field_count}, found, NULL)"
    fields = f"transform(array({_split_fields_sql(quoted(name))}), found -> {count_check})[0]"
    return F.expr(f"transform({fields}, f -> {nullify_markers_sql('f')})")


def parse_header(name: str) -> Column:
    """Parse the CSV header in the named column into unique column names, or null if malformed.

    Empty names become ``Unnamed: i``. Duplicate names get the first suffix (``.1``, ``.2``, ...)
    that does not collide with another name in the header.
    """
    header_names = f"transform({_split_fields_sql(quoted(name))}, (f, i) -> IF(f = '', '{UNNAMED_PREFIX}' || i, f))"
    candidates = "transform(sequence(1, size(given)), n -> f || '.' || n)"
    unique_name = f"IF(array_contains(done, f), array_except({candidates}, concat(given, done))[0], f)"
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    deduplicated = f"aggregate(given, {empty_array}, (done, f) -> concat(done, array({unique_name})))"
    return F.expr(f"transform(array({header_names}), given -> {deduplicated})[0]")


def has_odd_quotes(name: str) -> Column:
    """Check whether the named column has an odd number of quotes. Complete records never do."""
    text = quoted(name)
    return F.expr(
        f"""(octet_length({text}) - octet_length(replace({text}, '"'))) % 2 = 1"""
    )


def count_delimiters(line: Column) -> Column:
    """Count the field delimiters in a line that is a complete record or ends in an open quote.

    Returns null if the line cannot be the start of a well-formed record.
    """
    is_valid_prefix = line.rlike(rf'\A(?:{_FIELD},)*+(?:"{_QUOTED_TEXT}|{_FIELD}\r?)\z')
    return F.when(
        is_valid_prefix, F.length(F.regexp_replace(line, r'"[^"]*+"?|[^,"]++', ""))
    )


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a string to string, bigint, double or boolean, or null if invalid."""
    if data_type == "string":
        return expr
    matches_pattern = rf"rlike({expr}, r'\A{_TYPE_PATTERNS[data_type]}\z')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({expr} AS {data_type}) END"


def _split_fields_sql(line: str) -> str:
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    no_special_chars = " AND ".join(
        f"NOT contains({line}, '{char}')" for char in ('"', r"\r", r"\n")
    )
    return rf"""
        CASE WHEN {no_special_chars} THEN split({line}, ',')
             WHEN rlike({line}, r'\A{_FIELD}(?:,{_FIELD})*+\z') THEN
                 transform(regexp_extract_all({line} || ',', r'({_FIELD}),', 1), f -> {unquoted})
        END"""
