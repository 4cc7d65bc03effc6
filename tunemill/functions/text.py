"""Text normalisation for matching names across sources."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.columns import ColumnOrName
from tunemill.functions.missing import nullify_markers

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def name_key(name: str) -> Column:
    """Lowercase and trim the named column as a join key. Null markers and blanks become null."""
    return F.nullif(strip(F.lower(nullify_markers(name))), F.lit(""))


def pieces(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator without trimming or dropping any elements."""
    return F.split(text, re.escape(separator))


def stripped_pieces(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, trim each element and drop empty ones."""
    return F.array_remove(F.transform(pieces(text, separator), strip), "")
