"""Predefined queries for the corpus operators. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables as ``<name>.parquet``.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.embedding_dedup import find_near_duplicate_embeddings
from ludex.llm.jaccard_join import jaccard_join
from ludex.llm.license_catalog import known_licenses
from ludex.llm.licenses import scan_licenses
from ludex.llm.mixing import MixConfig, plan_mix
from ludex.llm.sentence_pieces import encode_pieces
from ludex.llm.substring_dedup import find_repeated_spans
from ludex.llm.token_files import read_tokens, write_tokens
from ludex.llm.top_k import exact_top_k, quantize
from ludex.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from ludex.llm.warc import find_captures, read_captures, write_archive
from ludex.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
MIX_CONFIG = MixConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read each back via the index, returning payloads as digests."""
    pages = _read_table(spark, data_dir, "pages")
    archive_path = new_scratch_path(spark, "archive")
    write_archive(pages, archive_path)
    records = read_captures(find_captures(pages, archive_path), archive_path)
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    return records.select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    plan = plan_mix(_read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(
        _read_table(spark, data_dir, "documents"), known_licenses(spark)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE-dropout, and whether they round-trip to its text."""
    return encode_pieces(
        _read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files and read them back, returning token ids as checksums."""
    corpus_path = new_scratch_path(spark, "tokens")
    write_tokens(
        _read_table(spark, data_dir, "documents"),
        corpus_path,
        tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        by_word=True,
    )
    return read_tokens(spark, corpus_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vectors linked by a cosine similarity of at least 0.95."""
    return find_near_duplicate_embeddings(
        _read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    components = jaccard_join(
        _read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a digest of the remaining text."""
    deduped = find_repeated_spans(_read_table(spark, data_dir, "documents"), length=100)
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by quantized inner product for each vector whose id is divisible by 20."""
    vectors = _read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 64)
    )
    return exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, holding out a quarter of the labels for evaluation."""
    return train_toxicity(
        docs, _read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
