"""Best-fit packing of tokenized documents into training sequences, with large-item matching.

Only documents longer than a sequence are split (Ding et al., 2024). Chunks larger than a third of
the capacity are paired greedily, at most two per sequence, and the smaller ones are then placed
using best-fit decreasing.

The packing is global and independent of partitioning. Spark counts and ranks the chunks of each
length. The plan is built from that histogram, which has at most ``capacity`` entries, and each
chunk's sequence and offset are then derived from its length and rank.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import lengths_to_offsets, concat_ranges
from tunemill.llm.byte_bpe import ByteBpe
from tunemill.llm.packing_plan import Slot, plan_patterns, plan_slots
from tunemill.llm.rows import column, text_or_empty
from tunemill.llm.tasks import BATCH_BYTES, map_batches
from tunemill.operators.ordered import OrderedGroups
from tunemill.operators.reshape import create_local_df
from tunemill.runtime import materialize

TOKEN_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "id LONG, piece INT, start LONG, length LONG, ids BINARY"

# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = BATCH_BYTES


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    Returns one row per chunk: the document id, the zero-based ``piece`` index, ``start`` (the token
    offset in the document), ``length``, and the token ``ids`` as little-endian unsigned 32-bit
    integers. Only a document's first chunk can be shorter than ``capacity``.

    A null or empty text encodes to just ``end_id``. Long texts are never truncated. Rows are
    chunked independently, so null ids and duplicate rows produce chunks like any other row, and an
    empty input produces none. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts_df = docs.select(
        column(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_file))
    chunk_fn = partial(_chunk_batch, tokenizer, capacity, end_id)
    chunks_df = map_batches(texts_df, chunk_fn, _PIECE_SCHEMA, slice_bytes=_SLICE_BYTES)
    return chunks_df.withColumnRenamed("id", id_column)


def pack(
    chunks_df: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. Ties in length are
    broken by the ``order_by`` columns, and duplicate rows each get their own position. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all other columns are preserved.
    """
    input_df = chunks_df.drop("sequence_id", "offset")
    items_df = materialize(
        input_df.select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            F.struct(*map(column, order_by)).alias("order"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(items_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )

    slots_df = create_local_df(
        chunks_df.sparkSession,
        list(plan_slots(plan_patterns(length_counts, capacity))),
        ", ".join(f"{name} LONG" for name in Slot._fields),
    )
    ranked_df = OrderedGroups.of(items_df, ["length"], ["order"]).running_total(
        F.lit(1)
    )
    return (
        ranked_df.join(F.broadcast(slots_df), "length")
        .filter("before >= first_rank AND before < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (before - first_rank) div per_sequence AS sequence_id",
            "first_offset + (before - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` and chunk ``offsets`` for each ``sequence_id``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_batch(
    tokenizer: Broadcast[ByteBpe], capacity: int, end_id: int, batch: pa.RecordBatch
) -> dict:
    encoded = tokenizer.value.encode(batch["text"])
    doc_offsets = encoded.offsets.to_numpy()
    tokens = np.insert(
        encoded.values.to_numpy().astype(TOKEN_TYPE), doc_offsets[1:], end_id
    )

    doc_lengths = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    first_length = (doc_lengths - (chunk_counts - 1) * capacity)[doc_idx]
    lengths = np.where(chunk_idx == 0, first_length, capacity)
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
    return {
        "id": batch["id"].take(doc_idx),
        "piece": chunk_idx,
        "start": first_length + chunk_idx * capacity - lengths,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }
