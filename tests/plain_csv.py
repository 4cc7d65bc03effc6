"""Pure Python reference CSV parser for validating the distributed reader."""

import re
from itertools import count

from tunemill.functions.missing import NULL_MARKERS

_FIELD = r'"(?:[^"]|"")*+"|[^,"\r\n]*+'
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": "(?i)true|false",
    "string": "(?s).*",
}
_PARSERS = {
    "bigint": int,
    "double": float,
    "boolean": lambda t: t.lower() == "true",
    "string": str,
}


def parse_csv(content: str) -> tuple[list[str], list[dict[str, str | None]], list[int]]:
    """Return the column names, the records as dicts, and the 1-based numbers of malformed lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", content.removeprefix("\ufeff"))
    nonempty_indices = [i for i, line in enumerate(lines) if line not in ("\n", "\r\n")]
    header = _fields(lines[nonempty_indices[0]]) if nonempty_indices else None
    if header is None:
        return [], [], [i + 1 for i in nonempty_indices]
    header, columns = [name or f"Unnamed: {i}" for i, name in enumerate(header)], []
    for name in header:
        suffixed_names = (
            f"{name}.{n}" for n in count(1) if f"{name}.{n}" not in header + columns
        )
        columns.append(next(suffixed_names) if name in columns else name)

    records, malformed_lines, next_start = [], [], 0
    for start in (i for i in nonempty_indices[1:] if i >= next_start):
        for end in range(start + 1, len(lines) + 1):
            text = "".join(lines[start:end])
            if text.count('"') % 2 == 0:
                break
        if len(fields := _fields(text) or []) == len(columns):
            values = [None if field in NULL_MARKERS else field for field in fields]
            records.append(dict(zip(columns, values, strict=True)))
            next_start = end
        else:
            malformed_lines.append(start + 1)
    return columns, records, malformed_lines


def is_castable(text: str | None, data_type: str) -> bool:
    """Return whether a field can be cast to ``data_type``."""
    if text is None:
        return True
    matches_pattern = re.fullmatch(_TYPE_PATTERNS[data_type], text) is not None
    return matches_pattern and (data_type != "bigint" or -(2**63) <= int(text) < 2**63)


def cast_value(text: str | None, data_type: str) -> object:
    """Cast a field to ``data_type``. The field must be castable."""
    return None if text is None else _PARSERS[data_type](text)


def parse_track_rows(content: str, schema: dict[str, str]) -> list[tuple]:
    """Return each valid record's index, typed values, and extra column names and values."""
    columns, records, _ = parse_csv(content)
    extra_cols = [name for name in columns if name not in {*schema, "Unnamed: 0"}]
    valid_records = [
        r
        for r in records
        if all(is_castable(r.get(name), dtype) for name, dtype in schema.items())
    ]
    rows = []
    for record_no, record in enumerate(valid_records):
        values = (cast_value(record.get(name), dtype) for name, dtype in schema.items())
        rows.append(
            (record_no, *values, extra_cols, [record[name] for name in extra_cols])
        )
    return rows


def compute_column_stats(contents: list[str]) -> list[tuple]:
    """Profile each column across files: name, type, row/non-null/distinct counts, and total."""
    parsed_files = [parse_csv(content) for content in contents]
    records = [record for _, file_records, _ in parsed_files for record in file_records]
    stats = []
    for name in {name for columns, *_ in parsed_files for name in columns}:
        texts = [text for record in records if (text := record.get(name)) is not None]
        candidate_types = (
            dtype
            for dtype in _TYPE_PATTERNS
            if all(is_castable(text, dtype) for text in texts)
        )
        dtype = next(candidate_types) if texts else "double"
        values = [cast_value(text, dtype) for text in texts]
        total = float(sum(map(len, values) if dtype == "string" else values))
        stats.append((name, dtype, len(records), len(values), len(set(values)), total))
    return stats


def _fields(text: str) -> list[str] | None:
    record = re.sub(r"\r?\n\Z", "", text)
    if not re.fullmatch(f"(?:{_FIELD})(?:,(?:{_FIELD}))*", record):
        return None
    fields = re.findall(f"({_FIELD}),", record + ",")
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in fields
    ]
