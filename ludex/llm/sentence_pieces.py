"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding. Neither needs a shuffle."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.arrays import to_list_array, lengths_to_offsets, chunk_text_batches
from ludex.llm.merge_dropout import PieceModel
from ludex.llm.tables import broadcast_model
from ludex.session import configure_arrow_batch_size
from ludex.sources.tables import repartition_if_small

# Bytes of text per chunk. Limits memory use, as each chunk is held as Python strings, token IDs and decoded text.
_CHUNK_BYTES = 512 * 1024


def encode_pieces(
    docs_df: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row and return ``doc_id, ids, lossless``.

    Each merge is skipped with probability ``dropout``. Sampling depends only on ``seed``, ``doc_id``
    and ``text``, so it is deterministic across retries and reruns; a different seed gives a different
    segmentation. Without dropout the token IDs match the SentencePiece library, except that a literal
    U+2581 (its whitespace marker) is encoded as byte tokens so that it is not decoded as a space.
    ``lossless`` indicates whether the text round-trips through encoding and decoding.

    Empty text yields empty ``ids`` and null text yields null ``ids``; invalid UTF-8 is replaced with
    U+FFFD. Text is never truncated. Rows with the same ``doc_id`` (including null) and ``text`` get the
    same token IDs. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must lie between 0 and 1.")
    configure_arrow_batch_size(docs_df.sparkSession)
    model = broadcast_model(docs_df.sparkSession, model_path, PieceModel)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    keyed_df = repartition_if_small(texts_df, "doc_id").withColumn(
        "key", F.xxhash64(F.lit(seed), "doc_id")
    )
    return keyed_df.mapInArrow(
        partial(_encode_batches, model, dropout),
        "doc_id long, ids array<int>, lossless boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row to ``doc_id, text``, regardless of the segmentation used.

    Null ``ids`` yield null text. Control tokens are skipped, null or out-of-vocabulary IDs decode to the
    model's unknown piece, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    configure_arrow_batch_size(encoded_df.sparkSession)
    model = broadcast_model(encoded_df.sparkSession, model_path, PieceModel)
    token_ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    decoded_df = token_ids_df.mapInArrow(
        partial(_decode_batches, model), "doc_id long, text binary"
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def _encode_batches(
    model: Callable[[], PieceModel], dropout: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        texts = chunk["text"].fill_null("")
        ids, offsets = model().encode(
            texts.to_pylist(), chunk["key"].to_numpy().view(np.uint64), dropout
        )
        lossless = pc.equal(model().decode(ids, offsets), texts.cast(pa.binary()))
        id_lists = to_list_array(ids, offsets, is_null=chunk["text"].is_null())
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": id_lists, "lossless": lossless}
        )


def _decode_batches(
    model: Callable[[], PieceModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_lists = batch["ids"]
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = model().decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(id_lists.is_valid(), texts, None),
            }
        )
