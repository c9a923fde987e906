"""Binary storage for a tokenized corpus, with random access to tokens by position.

The corpus is a folder containing ``tokens/*.dac`` and a Parquet ``manifest`` with one row per file,
including the position of its first token. Each file holds segments of whole documents, followed by an int64
footer with ``offset, length, n_documents, n_tokens`` per segment. Each segment has an int64 header with
``doc_id, has_id, n_tokens`` per document, followed by the token ids encoded with ``ludex.llm.direct_codes``.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    run_boundaries,
    chunk_text_batches,
)
from ludex.llm.direct_codes import DirectAccessCodes, encode
from ludex.llm.files import (
    SharedFolder,
    new_file_name,
    resolve_shared_folder,
    write_files,
)
from ludex.llm.tables import broadcast_model, task_count
from ludex.llm.tokenizing import TextTokenizer, WordTokenizer
from ludex.scratch import scratch_scope
from ludex.session import configure_arrow_batch_size
from ludex.sources.folders import publish

_SEGMENT_TEXT_BYTES = 4 * 1024 * 1024
_DOCUMENT_ROW_BYTES = 3 * 8
_FILE_SCHEMA = "file string, n_segments long, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, start long"


def write_tokens(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each, and publish them in id order to the new folder ``output_path``.

    ``by_word`` is much faster, but requires a tokenizer that ``WordTokenizer`` supports.

    Null text is treated as empty and produces only the end id; invalid UTF-8 is replaced with U+FFFD.
    Texts are never truncated. Every row is stored: null ids sort first, and rows with the same id are
    ordered by text. Empty input produces an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    get_tokenizer = broadcast_model(
        spark, tokenizer_path, WordTokenizer if by_word else TextTokenizer
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.nvl(F.col("text"), F.lit(""))).alias("text"),
    )
    # A text prefix spreads rows with the same id across partitions while keeping the sampled range boundaries small.
    partitioned = texts.repartitionByRange(
        task_count(spark), "doc_id", F.substring("text", 1, 32)
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")

    def write_corpus(folder: str) -> None:
        file_stats = write_files(
            spark,
            f"{folder}/tokens",
            lambda tokens_folder: sorted_texts.mapInArrow(
                partial(_write_file, tokens_folder, get_tokenizer, end_id), _FILE_SCHEMA
            ),
        )
        files = file_stats.toArrow().sort_by("file")
        manifest = files.append_column(
            "start", [lengths_to_offsets(files["n_tokens"].to_numpy())[:-1]]
        )
        spark.createDataFrame(manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/manifest"
        )

    with scratch_scope(spark):
        publish(spark, output_path, write_corpus)


def read_tokens(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document; ``ids`` holds little-endian 32-bit integers."""
    manifest = _read_manifest(spark, corpus_path)
    read_partition = partial(
        _read_files, resolve_shared_folder(spark, f"{corpus_path}/tokens")
    )
    files = manifest.repartition(max(manifest.count(), 1))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens_at(positions: DataFrame, corpus_path: str) -> DataFrame:
    """Return ``position, token_id`` for each distinct ``position`` within the corpus.

    Only the requested tokens are decoded, and only the few pages containing their chunks are read.
    Only the manifest is broadcast; it has one small row per task that wrote the corpus.
    """
    spark = positions.sparkSession
    files = _read_manifest(spark, corpus_path).toArrow().sort_by("start").to_pydict()
    position = F.col("position").cast("long")
    valid_positions = (
        positions.select(position)
        .filter(position.between(0, sum(files["n_tokens"]) - 1))
        .distinct()
    )
    look_up_tokens = partial(
        _look_up_tokens,
        resolve_shared_folder(spark, f"{corpus_path}/tokens"),
        spark.sparkContext.broadcast(files),
    )
    sorted_positions = valid_positions.repartitionByRange(
        "position"
    ).sortWithinPartitions("position")
    return sorted_positions.mapInArrow(look_up_tokens, "position long, token_id long")


def _read_manifest(spark: SparkSession, corpus_path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{corpus_path}/manifest")


def _write_file(
    folder: SharedFolder,
    get_tokenizer: Callable[[], TextTokenizer],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_name, segments = new_file_name(".dac"), []
    with folder.create(file_name) as file:
        for chunk in chunk_text_batches(batches, _SEGMENT_TEXT_BYTES):
            token_ids, offsets = to_ragged_bytes(
                get_tokenizer().encode(chunk["text"]), np.uint32
            )
            token_ids, doc_ids = (
                np.insert(token_ids, offsets[1:], end_id),
                chunk["doc_id"],
            )
            documents = np.column_stack(
                [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets) + 1]
            )
            segment = documents.astype("<i8").tobytes() + encode(token_ids)
            segments.append(
                (file.tell(), file.write(segment), len(documents), len(token_ids))
            )
        file.write(np.array(segments, "<i8").tobytes())
    if segments:
        *_, n_documents, n_tokens = map(sum, zip(*segments))
        summary = {
            "file": file_name,
            "n_segments": len(segments),
            "n_documents": n_documents,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _read_segment_table(file: pa.NativeFile, n_segments: int) -> np.ndarray:
    return np.frombuffer(
        file.read_at(32 * n_segments, file.size() - 32 * n_segments), "<i8"
    ).reshape(-1, 4)


def _read_segment(
    file: pa.NativeFile, entry: np.ndarray
) -> tuple[np.ndarray, DirectAccessCodes]:
    offset, length, n_documents, _ = entry.tolist()
    segment = file.read_at(length, offset)
    documents = np.frombuffer(segment, "<i8", 3 * n_documents).reshape(-1, 3)
    return documents, DirectAccessCodes(pa.BufferReader(segment), documents.nbytes)


def _read_files(
    folder: SharedFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(manifest_row["file"]) as file:
            segment_table = _read_segment_table(file, manifest_row["n_segments"])
            for entry, start in zip(
                segment_table,
                accumulate(segment_table[:, 3], initial=manifest_row["start"]),
            ):
                documents, codes = _read_segment(file, entry)
                doc_ids, has_id, token_counts = documents.T
                offsets = lengths_to_offsets(token_counts)
                doc_columns = {
                    "doc_id": pa.array(doc_ids, mask=has_id == 0),
                    "start": start + offsets[:-1],
                }
                yield pa.record_batch(
                    doc_columns
                    | {
                        "n_tokens": token_counts,
                        "ids": to_binary_array(codes.to_numpy(), offsets),
                    }
                )


def _look_up_tokens(
    folder: SharedFolder, manifest: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = manifest.value
    for batch in batches:
        token_ids = []
        for file_index, file_positions in _group_positions_by_range(
            files["start"], batch["position"].to_numpy()
        ):
            with folder.open(files["file"][file_index]) as file:
                segment_table = _read_segment_table(
                    file, files["n_segments"][file_index]
                )
                for segment_index, segment_positions in _group_positions_by_range(
                    lengths_to_offsets(segment_table[:, 3]), file_positions
                ):
                    offset, _, n_documents, _ = segment_table[segment_index].tolist()
                    token_ids.append(
                        DirectAccessCodes(
                            file, offset + n_documents * _DOCUMENT_ROW_BYTES
                        ).take(segment_positions)
                    )
        yield batch.append_column(
            "token_id", pa.array(np.concatenate(token_ids), pa.int64())
        )


def _group_positions_by_range(
    starts: list[int] | np.ndarray, positions: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ascending ``positions`` by range, yielding each range's index and the positions relative to its start."""
    range_indices = np.searchsorted(starts, positions, "right") - 1
    for first, end in pairwise(run_boundaries(range_indices)):
        yield range_indices[first], positions[first:end] - starts[range_indices[first]]
