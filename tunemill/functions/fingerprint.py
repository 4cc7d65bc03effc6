"""Row hashes for comparing rows without shuffling or storing their full contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of ``columns``, split across the two ``FINGERPRINT_COLUMNS``.

    For a trillion distinct rows, the probability of any collision is below one in 10^14.
    """
    values = ", ".join(map(quoted, columns))
    # Spark's hash skips nulls, so include a null flag for each column.
    null_flags = ", ".join(f"{quoted(name)} IS NULL" for name in columns)
    return [
        F.expr(f"xxhash64({seed}, {values}, {null_flags}) AS {name}")
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
