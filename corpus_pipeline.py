"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the ``documents`` schema. ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``.

Every stage treats null and empty texts as having no words, processes long texts without truncation,
passes extra columns through regardless of their names, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.jaccard_join import drop_near_duplicates
from ludex.llm.mixing import mix
from ludex.llm.queries import (
    MIX_CONFIG,
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    tokenizer_path,
    build_toxicity_model,
)
from ludex.llm.sentence_pieces import encode_pieces
from ludex.llm.substring_dedup import remove_repeated_spans
from ludex.llm.toxicity import drop_toxic
from ludex.scratch import materialize, run_and_materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on this corpus. Each row is scored on its text only."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per group and all rows with a null ID."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence, and recompute ``n_chars``."""
    return remove_repeated_spans(docs, length=100).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Upsampling produces duplicate rows."""
    return mix(docs, MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, lossless`` per row: SentencePiece IDs with merge dropout, verified by decoding them."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""

    def apply_stages() -> DataFrame:
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        for stage_index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
        return docs

    return run_and_materialize(spark, apply_stages)
