"""Hamming join of MinHash signatures, reduced to the edges needed to connect near-duplicates.

Documents that share a ``HammingIndex`` key form a bucket. Near-duplicates share most of their
keys, so buckets with the same minimum id, their *anchor*, are merged into one *neighbourhood*.
A group is then compared a few times instead of once per key.

Neighbourhoods are compared in *tiles* of bounded size: candidates are found by signature and then
verified against their full shingle sets. Candidate pairs are never shuffled: a tile emits at most
one edge per document.

A large neighbourhood is hash-partitioned into small blocks. Documents are compared within each
block, and a few sampled *representatives* are compared across blocks. This connects a group of
near-duplicates at a cost linear in its size. A second pass then compares the documents outside the
largest component with all the others, so no edge is missed. It prunes documents with too many
unique shingles to reach the similarity threshold, such as the many that only share a passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import texts_to_bytes
from tunemill.llm.minhash import HammingIndex, is_similar, hash_shingles
from tunemill.llm.sieve import BitmapFilter
from tunemill.llm.tasks import map_batches, map_rows
from tunemill.operators.components import component_roots
from tunemill.operators.joins import LookupTable, with_group_stats
from tunemill.runtime import materialize, materialize_with_count, shuffle_partitions

_MEMBER_SCHEMA = "anchor LONG, part LONG, id LONG, component LONG"

# Each signature expands to a hundred keys, so keep the slices small.
_SIGNATURE_SLICE_BYTES = 1 << 18

# Expected count. About one block in ten million gets none and is handled by the second pass.
_REPRESENTATIVES_PER_BLOCK = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A block holds about ``small_block_documents`` when that adds no redundant work, and otherwise up
    to ``block_documents``. Either way it is capped at about ``block_shingles`` shingles. These
    three settings balance tasks and bound their memory use. They do not affect edges within the
    index's radius.
    """

    percent: int = 75
    words_per_shingle: int = 5
    index: HammingIndex = HammingIndex()
    block_shingles: int = 1 << 20
    block_documents: int = 2048
    small_block_documents: int = 64


def find_spanning_edges(
    signatures: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges ``a``, ``b`` with the same connected components as the full edge set.

    ``signatures`` is a materialized DataFrame of ``id``, ``n_shingles`` and ``signature``;
    ``texts`` must contain the ``id`` and ``bytes`` of at least those documents.
    """
    members = materialize(
        build_neighbourhoods(signatures, likeness.index).join(
            _with_weights(signatures, likeness), "id"
        )
    )
    num_blocks = F.greatest(
        F.count("*") / likeness.small_block_documents,
        F.sum("weight") / likeness.block_shingles,
    )
    sizes = members.groupBy("anchor").agg(
        F.count("*").alias("size"), F.ceil(num_blocks).alias("blocks")
    )
    large_neighbourhoods = LookupTable.of(sizes.filter("blocks > 1"), ["anchor"])
    members = large_neighbourhoods.attach_to(members, ["id"], base_rows="size")

    edges = _confirm(_tiles_within_blocks(members), texts, likeness)
    if large_neighbourhoods.rows.isEmpty():
        return edges
    unresolved, num_unresolved = materialize_with_count(
        _unresolved_members(members.filter("blocks > 1"), edges)
    )
    if not num_unresolved:
        return edges
    # Pruning scans all texts, so it only pays off when unresolved documents could fill a block.
    if not unresolved.filter(F.col("load") > likeness.block_shingles).isEmpty():
        unresolved = materialize(
            _prune_by_similarity_bound(unresolved, texts, likeness)
        )
    second_pass_tiles = _tiles_across_blocks(unresolved, likeness).join(
        signatures, "id"
    )
    return edges.union(_confirm(second_pass_tiles, texts, likeness))


def build_neighbourhoods(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return distinct ``anchor``, ``id`` pairs mapping each document to its buckets' minimum ids.

    Documents that share a key have an anchor in common. Documents that share no key are omitted.
    """
    entries = map_batches(
        signatures.select("id", "signature"),
        partial(_entries, index),
        "key LONG, id LONG",
        _SIGNATURE_SLICE_BYTES,
    )
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("anchor")
    )
    shared_buckets = LookupTable.of(buckets.filter("size > 1"), ["key"])
    anchored = shared_buckets.attach_to(entries, ["id"], base_rows="size")
    return anchored.filter("anchor IS NOT NULL").select("anchor", "id").distinct()


def _with_weights(signatures: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Add each document's ``weight``: its clamped shingle count, used to size blocks."""
    min_weight = max(likeness.block_shingles // likeness.block_documents, 1)
    max_weight = max(likeness.block_shingles // 2, min_weight)
    weight = f"least(greatest(n_shingles, {min_weight}), {max_weight}) AS weight"
    return signatures.selectExpr("id", "n_shingles", "signature", weight)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build a tile per small neighbourhood, block of a large one, and group of representatives."""
    sample_size = f"least(size, {_REPRESENTATIVES_PER_BLOCK} * blocks)"
    is_sampled = f"pmod(xxhash64('envoy', anchor, id), size) < {sample_size}"
    block = "coalesce(pmod(xxhash64('block', anchor, id), blocks), 0)"
    sample_block = f"blocks + pmod(xxhash64('meeting', anchor, id), ceil({sample_size} / size * blocks))"
    part = f"explode(IF({is_sampled}, array({block}, {sample_block}), array({block}))) AS part"
    return members.selectExpr("anchor", part, "id", "id AS component", "signature")


def _unresolved_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that still span more than one ``component``.

    Each row also gets its neighbourhood's total weight as ``load`` and minimum shingle count as
    ``smallest``.
    """
    with_components = materialize(
        members.join(
            component_roots(edges).toDF("id", "root"), "id", "left"
        ).selectExpr(
            "anchor", "id", "n_shingles", "weight", "coalesce(root, id) AS component"
        )
    )
    stats = (
        F.sum("weight").alias("load"),
        F.min("n_shingles").alias("smallest"),
        F.expr("min(component) < max(component) AS is_split"),
    )
    return with_group_stats(with_components, ["anchor"], ["id"], *stats).filter(
        "is_split"
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members whose Jaccard upper bound within their neighbourhood reaches the threshold.

    The intersection is at most a document's shingles minus those unique to it (``own``). The union
    is at least those unique shingles plus the neighbourhood's ``smallest`` set.
    """
    doc_shingles = map_rows(
        _filter_member_texts(members, texts),
        partial(_shingle_rows, likeness),
        "id LONG, n_shingles LONG, shingles ARRAY<LONG>",
    ).select("id", "n_shingles", F.explode("shingles").alias("shingle"))
    unique_counts = (
        doc_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("id", "n_shingles")),
        )
        .filter("holders = 1")
        .groupBy("id", "n_shingles")
        .agg(F.count("*").alias("own"))
    )
    with_counts = members.join(unique_counts, ["id", "n_shingles"], "left").fillna(
        0, "own"
    )
    max_intersection = "(n_shingles - own)"
    min_union = "greatest(n_shingles, own + smallest)"
    return with_counts.filter(
        f"100 * {max_intersection} >= {likeness.percent} * {min_union}"
    ).select("anchor", "id", "weight", "component")


def _tiles_across_blocks(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each non-core document with every member of its neighbourhood.

    The *core* is the neighbourhood's largest component by weight.
    """
    component_stats = members.groupBy("anchor", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    cores = component_stats.groupBy("anchor").agg(
        F.expr("max(struct(weight, component, size)) AS largest"),
        F.sum("weight").alias("weight"),
        F.sum("size").alias("size"),
    )
    # Non-core documents are replicated per core block, so a block need not exceed their count.
    blocks_by_size = f"largest.size / greatest(size - largest.size, {likeness.small_block_documents})"
    layouts = cores.filter("size > largest.size").selectExpr(
        "anchor",
        "size",
        "largest.component AS core",
        f"ceil(greatest(largest.weight / {likeness.block_shingles}, {blocks_by_size})) AS core_blocks",
        f"ceil((weight - largest.weight) / {likeness.block_shingles}) AS stray_blocks",
    )
    with_layouts = LookupTable.of(layouts, ["anchor"]).attach_to(
        members, ["id"], base_rows="size"
    )
    # Non-core blocks are numbered first, and only they are paired with every block.
    block_pairs = with_layouts.filter("stray_blocks > 0").selectExpr(
        "anchor",
        "id",
        "component",
        "IF(component = core, stray_blocks + pmod(xxhash64(id), core_blocks),"
        " pmod(xxhash64(id), stray_blocks)) AS block",
        "explode(sequence(0, stray_blocks + IF(component = core, 0, core_blocks) - 1)) AS other",
    )
    part = "xxhash64(least(block, other), greatest(block, other)) AS part"
    return block_pairs.selectExpr("anchor", part, "id", "component")


def _confirm(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the verified edges in each tile, fetching texts only for signature candidates."""
    candidates = materialize(
        _apply_per_tile(
            tiles,
            ["signature"],
            partial(_find_candidates, likeness.index),
            _MEMBER_SCHEMA,
        )
    )
    candidate_texts = _filter_member_texts(candidates, texts)
    shingle_sets = map_rows(
        candidate_texts,
        partial(_signature_and_shingle_rows, likeness),
        "id LONG, signature BINARY, shingles BINARY",
    )
    with_shingles = candidates.join(shingle_sets, "id")
    return materialize(
        _apply_per_tile(
            with_shingles,
            ["signature", "shingles"],
            partial(_find_tile_edges, likeness),
            "a LONG, b LONG",
        )
    )


def _filter_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to the members without a shuffle. May include false positives."""
    return BitmapFilter.of(members, F.xxhash64("id")).split(texts, F.xxhash64("id"))[0]


def _apply_per_tile(
    members: DataFrame,
    details: list[str],
    function: Callable[..., Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``function`` with each tile's key, ids, components and ``details`` columns."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile, group in groupby(rows, itemgetter(0, 1)):
            _, _, *columns = zip(*group, strict=True)
            yield from function(tile, *columns)

    # A fixed partition count stops AQE from coalescing tiles, which are small but slow to process.
    num_partitions = shuffle_partitions(members.sparkSession)
    tile_key = ("anchor", "part")
    partitioned = members.repartition(num_partitions, *tile_key).sortWithinPartitions(
        *tile_key, "id"
    )
    return map_rows(
        partitioned.select(*tile_key, "id", "component", *details),
        process_partition,
        schema,
    )


def _entries(index: HammingIndex, batch: pa.RecordBatch) -> dict:
    keys = index.keys(index.matrix(texts_to_bytes(batch["signature"])[0]))
    return {"key": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), keys.shape[1])}


def _shingle_rows(likeness: SimilarityConfig, rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        shingles = hash_shingles(text, likeness.words_per_shingle)
        yield doc_id, len(shingles), shingles.view(np.int64)


def _signature_and_shingle_rows(
    likeness: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in rows:
        shingles = hash_shingles(text, likeness.words_per_shingle)
        if len(shingles):
            yield doc_id, likeness.index.signature(shingles), shingles.tobytes()


def _find_candidates(
    index: HammingIndex, tile: tuple, *columns: tuple
) -> Iterator[tuple]:
    """Return the tile members whose signature is close to one from another component."""
    ids, components, signatures = columns
    is_candidate = np.zeros(len(ids), bool)
    for row, neighbours in index.close_rows(
        index.matrix(b"".join(signatures)), np.array(components)
    ):
        is_candidate[row] = is_candidate[neighbours] = True
    return ((*tile, ids[row], components[row]) for row in np.flatnonzero(is_candidate))


def _find_tile_edges(
    likeness: SimilarityConfig, tile: tuple, *columns: tuple
) -> Iterator[tuple]:
    """Yield a spanning forest of a tile's edges, skipping pairs that are already connected."""
    _, components, signatures, shingle_sets = columns
    index = likeness.index
    labels = np.array(components)
    shingles = [np.frombuffer(packed, np.uint64) for packed in shingle_sets]
    for row, neighbours in index.close_rows(index.matrix(b"".join(signatures)), labels):
        for neighbour in neighbours.tolist():
            low, high = sorted((labels[row], labels[neighbour]))
            if low != high and is_similar(
                shingles[row], shingles[neighbour], likeness.percent
            ):
                labels[labels == high] = low
                yield int(low), int(high)
