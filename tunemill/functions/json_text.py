"""Strict parsing of JSON objects."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomly generated per application so that stored data cannot spoof it.
_SENTINEL = secrets.token_hex(8)


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields``. Any other input becomes null.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array and followed by a sentinel. The sentinel is parsed as the second
    element only if the text contains exactly one value.
    """
    envelope = F.concat(
        F.lit('{"_enveloped":['), text, F.lit(f',{{"_seal":"{_SENTINEL}"}}]}}')
    )
    schema = f"_enveloped ARRAY<STRUCT<{fields}, _seal STRING>>, damage STRING"
    parsed = F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    # Bind the result to a lambda variable so that repeated references do not re-parse the JSON.
    return F.transform(F.array(parsed), _unwrap_envelope)[0]


def _unwrap_envelope(envelope: Column) -> Column:
    values = envelope["_enveloped"]
    has_sentinel = (F.size(values) == 2) & (F.get(values, 1)["_seal"] == _SENTINEL)
    is_valid = envelope["damage"].isNull() & has_sentinel
    return F.when(is_valid, F.get(values, 0).dropFields("_seal"))
