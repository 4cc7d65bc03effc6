"""A fixed-size Bloom filter for pruning non-matching rows before a shuffle.

Most operators here affect a small fraction of the corpus that is still too large to broadcast. The
filter's size is set by configuration and is independent of the number of members. It is only an
optimization: it allows false positives but no false negatives, and an exact join always follows.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.runtime import materialize

WORDS_SETTING = "spark.tunemill.llm.sieveWords"
DEFAULT_WORDS = 1 << 18


@dataclass(frozen=True)
class BitmapFilter:
    """A sparse bitmap of at most ``size`` rows, each a ``_word`` index and its 64 ``_bits``."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, members: DataFrame, key_hash: Column) -> Self:
        """Build a filter from the 64-bit hash of each row in ``members``."""
        size = int(members.sparkSession.conf.get(WORDS_SETTING, str(DEFAULT_WORDS)))
        words = members.groupBy(_word_index(key_hash, size).alias("_word"))
        return cls(
            materialize(words.agg(F.bit_or(_bit_mask(key_hash)).alias("_bits"))), size
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible members and definite non-members."""
        is_set = F.col("_bits").bitwiseAND(_bit_mask(key_hash)) != 0
        join_condition = (F.col("_word") == _word_index(key_hash, self.size)) & is_set
        words = F.broadcast(self.words)
        return df.join(words, join_condition, "left_semi"), df.join(
            words, join_condition, "left_anti"
        )

    def for_tasks(self) -> "TaskSieve":
        """Collect the filter into NumPy arrays for use in Python tasks."""
        table = self.words.toArrow()
        return TaskSieve(
            table["_word"].to_numpy(), table["_bits"].to_numpy(), self.size
        )


@dataclass(frozen=True)
class TaskSieve:
    """A NumPy-backed Bloom filter, serialized to tasks as its non-zero words."""

    words: np.ndarray
    bits: np.ndarray
    size: int

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed 64-bit hashes that may be in the filter."""
        return (self._table[(hashes >> 6) % self.size] >> (hashes & 63)) & 1 == 1

    @cached_property
    def _table(self) -> np.ndarray:
        bitmap = np.zeros(self.size, np.int64)
        bitmap[self.words] = self.bits
        return bitmap


def _word_index(key_hash: Column, size: int) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(size))


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
