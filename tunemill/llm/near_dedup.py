"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

Documents are first deduplicated by shingle set, so exact duplicates add no further cost. The join
in ``hamming_join`` finds every remaining pair whose signatures are within the index's radius and
verifies it against the full sets. The resulting edges are grouped into connected components.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tunemill.llm.hamming_join import SimilarityConfig, find_spanning_edges
from tunemill.llm.minhash import hash_shingles
from tunemill.llm.rows import drop_duplicate_rows, row_key, text_or_empty
from tunemill.llm.tasks import map_rows
from tunemill.operators.components import components_from_edges
from tunemill.operators.joins import LookupTable
from tunemill.runtime import materialize

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

_SKETCH_SCHEMA = (
    "id LONG, text_hash LONG, n_shingles LONG, set_digest BINARY, signature BINARY"
)


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``likeness.percent`` (inclusive). Each component is labeled with its smallest id, which is kept.

    Null, empty and blank texts have no shingles and are never linked. Long texts are never
    truncated. Rows with the same id count as one document. A row with a null id is linked only to
    documents with an identical shingle set; if none of those has an id, it is kept and its
    component is null. An empty input produces an empty result, and other columns are ignored.
    """
    return _assign_components(docs, likeness, id_column, text_column).select(
        F.col("row_key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def fuzzy_deduplicate(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated and with all their columns."""
    labeled_df = _assign_components(docs, likeness, id_column, text_column)
    duplicates_df = materialize(
        labeled_df.filter("has_rival").select("row_key", "kept")
    )
    return drop_duplicate_rows(docs, row_key(id_column, text_column), duplicates_df)


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    text_bytes = text_or_empty(text_column).cast("binary").alias("bytes")
    texts_df = docs.select(row_key(id_column, text_column), text_bytes).select(
        "row_key.*", "bytes"
    )
    sketches_df = materialize(
        map_rows(texts_df, partial(_compute_sketches, likeness), _SKETCH_SCHEMA)
    )
    distinct_sets_df = materialize(
        sketches_df.groupBy("set_digest", "n_shingles", "signature").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )

    vertices_df = distinct_sets_df.filter("n_shingles > 0 AND id IS NOT NULL")
    components_df = components_from_edges(
        find_spanning_edges(vertices_df, texts_df.select("id", "bytes"), likeness)
    )
    duplicate_sets_df = (
        distinct_sets_df.join(
            components_df.withColumnRenamed("member", "id"), "id", "left"
        )
        .filter("copies > 1 OR group_label IS NOT NULL")
        .selectExpr("set_digest", "copies", "coalesce(group_label, id) AS lowest_id")
    )
    return (
        LookupTable.of(duplicate_sets_df, ["set_digest"])
        .attach_to(
            sketches_df.drop("signature"), ["id", "text_hash"], base_rows="copies"
        )
        .selectExpr(
            "struct(id, text_hash) AS row_key",
            "n_shingles",
            "coalesce(lowest_id, id) AS component_id",
            "coalesce(lowest_id, id) <=> id AS kept",
            "copies IS NOT NULL AS has_rival",
        )
    )


def _compute_sketches(
    likeness: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for *key, text in rows:
        shingles = hash_shingles(text, likeness.words_per_shingle)
        # Empty shingle sets must not match each other, so hash the row key instead.
        digest = xxh3_128_digest(shingles.tobytes() or repr(key).encode())
        yield *key, len(shingles), digest, likeness.index.signature(shingles)
