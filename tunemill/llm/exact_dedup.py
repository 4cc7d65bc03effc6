"""Exact deduplication using Patricia tries.

Texts are partitioned by length and content hash, and each task inserts the full byte strings into
a compressed radix trie. A terminal node stores its text's ``_Owner``: the canonical row to keep
and the group size. Equality is checked on the bytes, so hash collisions do not affect the result.

Tries are used on both sides of the shuffle. On the map side they pre-aggregate duplicates, so even
a text that makes up a third of the corpus is emitted once per task. A trie that exceeds its memory
budget spills whole subtrees to the task's output. On the reduce side spilled entries are final,
because rows arrive sorted by hash and length, which form the key prefix.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tunemill.llm.radix_trie import RadixTrie
from tunemill.llm.rows import drop_duplicate_rows, row_key, text_or_empty
from tunemill.llm.tasks import map_rows
from tunemill.llm.words import WHITE_SPACE
from tunemill.operators.joins import LookupTable
from tunemill.runtime import materialize

DEFAULT_TRIE_BYTES = 32 << 20

# A key is the content hash and length of a text, followed by its bytes.
_SHARD = struct.Struct(">IQ")
_IGNORED_BYTES = WHITE_SPACE.encode()
_CANONICAL_FIELDS = "chars LONG, id LONG, text_hash LONG, group_size LONG"


class _Owner(NamedTuple):
    chars: int
    id: int | None
    text_hash: int
    group_size: int

    def rank(self) -> tuple:
        return -self.chars, self.id is None, self.id or 0, self.text_hash

    def merge(self, other: "_Owner") -> "_Owner":
        best = min(self, other, key=_Owner.rank)
        return best._replace(group_size=self.group_size + other.group_size)


def find_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    trie_bytes: int = DEFAULT_TRIE_BYTES,
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after removing all ASCII whitespace; the digest is
    computed on this normalized text. Each group keeps the row with the most code points, breaking
    ties by smallest id, nulls last. Null, empty and blank texts form one group. Texts are compared
    in full, regardless of length. Identical rows are counted individually and share the same
    ``kept`` value. Empty input produces empty output, and other columns are ignored.
    """
    return _assign_canonical_rows(docs, id_column, text_column, trie_bytes).select(
        F.col("row_key.id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def deduplicate(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    trie_bytes: int = DEFAULT_TRIE_BYTES,
) -> DataFrame:
    """Keep exactly one row per ``find_duplicates`` group, with all its columns unchanged."""
    assignments = _assign_canonical_rows(docs, id_column, text_column, trie_bytes)
    duplicates = materialize(
        assignments.filter("group_size > 1").select("row_key", "kept")
    )
    return drop_duplicate_rows(docs, row_key(id_column, text_column), duplicates)


def _assign_canonical_rows(
    docs: DataFrame, id_column: str, text_column: str, trie_bytes: int
) -> DataFrame:
    text = text_or_empty(text_column)
    texts = docs.select(row_key(id_column, text_column), text.alias("text")).selectExpr(
        "binary(text) AS bytes", "length(text) AS chars", "row_key.*"
    )
    candidates = map_rows(
        texts,
        partial(_local_canonical_rows, trie_bytes),
        f"key BINARY, {_CANONICAL_FIELDS}",
    )
    partition_key = F.substring("key", 1, _SHARD.size)
    canonical_rows = map_rows(
        candidates.repartition(partition_key).sortWithinPartitions(partition_key),
        partial(_merge_canonical_rows, trie_bytes),
        f"text_sha256 STRING, {_CANONICAL_FIELDS}",
    ).selectExpr("text_sha256", "struct(id, text_hash) AS owner", "group_size")

    # Look up canonical rows by digest to avoid collecting a whole duplicate group in one task.
    digests = map_rows(
        texts, _compute_digests, "id LONG, text_hash LONG, text_sha256 STRING"
    )
    rows = digests.selectExpr("struct(id, text_hash) AS row_key", "text_sha256")
    return (
        LookupTable.of(canonical_rows, ["text_sha256"])
        .attach_to(rows, ["row_key"], base_rows="group_size")
        .selectExpr(
            "row_key",
            "coalesce(owner, row_key).id AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(owner, row_key) = row_key AS kept",
            "text_sha256",
        )
    )


def _local_canonical_rows(trie_bytes: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each text's key and its canonical row within the partition."""

    def iter_entries() -> Iterator[tuple[bytes, _Owner]]:
        for text, *fields in rows:
            content = text.translate(None, _IGNORED_BYTES)
            partition_key = _SHARD.pack(xxh32_intdigest(content), len(content))
            yield partition_key + content, _Owner(*fields, 1)

    return (
        (key, *canonical)
        for key, canonical in _aggregate_with_trie(iter_entries(), trie_bytes)
    )


def _merge_canonical_rows(trie_bytes: int, claims: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the digest and final canonical row of each duplicated text."""
    entries = ((key, _Owner(*fields)) for key, *fields in claims)
    for key, canonical in _aggregate_with_trie(entries, trie_bytes):
        if canonical.group_size > 1:
            yield sha256(key[_SHARD.size :]).hexdigest(), *canonical


def _aggregate_with_trie(
    entries: Iterable[tuple[bytes, _Owner]], trie_bytes: int
) -> Iterator[tuple[bytes, _Owner]]:
    trie = RadixTrie(_Owner.merge)
    for key, candidate in entries:
        trie.insert(key, candidate)
        if trie.size_bytes > trie_bytes:
            yield from trie.spill(trie_bytes // 2, keep_prefix=key[: _SHARD.size])
    yield from trie.drain()


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for text, _, row_id, text_hash in rows:
        yield row_id, text_hash, sha256(
            text.translate(None, _IGNORED_BYTES)
        ).hexdigest()
