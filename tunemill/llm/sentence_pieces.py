"""SentencePiece encoding and decoding using suffix array matching (see ``piece_model``).

The model is loaded once on the driver and broadcast; its size is proportional to the vocabulary.
Rows are processed within their partitions, without a shuffle.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tunemill.llm.piece_model import PieceModel
from tunemill.llm.rows import column, text_or_empty
from tunemill.llm.tasks import BATCH_BYTES, map_batches

# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = BATCH_BYTES


class SentencePieceTokenizer:
    """Encodes and decodes text with a broadcast SentencePiece model.

    Both operations return one row per input row, so null ids and duplicate rows are preserved, and
    empty input produces empty output. Other columns are ignored.
    """

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._model = spark.sparkContext.broadcast(PieceModel(model_file))

    def encode(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, its token ``ids``, and whether they decode to the original text.

        Null or empty text produces no tokens, and long texts are not truncated. Ties between merges
        are broken by leftmost position. ``lossless`` is false only for text containing U+2581,
        which the model cannot distinguish from a space.
        """
        texts = docs.select(
            column(id_column).cast("long").alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        schema = "id LONG, ids ARRAY<INT>, lossless BOOLEAN"
        encoded = map_batches(
            texts, partial(_encode, self._model), schema, _SLICE_BYTES
        )
        return encoded.withColumnRenamed("id", id_column)

    def decode(
        self, encoded: DataFrame, id_column: str = "doc_id", ids_column: str = "ids"
    ) -> DataFrame:
        """Return each row's id and the ``text`` decoded from its token ids.

        A null array is treated as empty. Control ids produce no text, null and out-of-range ids
        decode to the unknown piece, and invalid UTF-8 bytes decode to U+FFFD.
        """
        token_ids = encoded.select(
            column(id_column).cast("long").alias("id"),
            column(ids_column).cast("array<long>").alias("ids"),
        )
        decoded = map_batches(
            token_ids, partial(_decode, self._model), "id LONG, text STRING"
        )
        return decoded.withColumnRenamed("id", id_column)


def _encode(model: Broadcast[PieceModel], batch: pa.RecordBatch) -> dict:
    ids = model.value.encode(batch["text"])
    decoded = pa.array(model.value.decode(ids), batch["text"].type)
    return {"id": batch["id"], "ids": ids, "lossless": pc.equal(decoded, batch["text"])}


def _decode(model: Broadcast[PieceModel], batch: pa.RecordBatch) -> dict:
    return {"id": batch["id"], "text": model.value.decode(batch["ids"])}
