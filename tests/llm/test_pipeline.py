"""Test the pipeline on injected test cases and all queries on empty tables. The abusive text is synthetic."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ludex.llm import queries
from ludex.scratch import materialize
from ludex.session import run_concurrently
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    generate_text,
    table,
)

pytestmark = pytest.mark.usefixtures("tokenizer_files")

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    corpus_pipeline.run,
    queries.web_archive,
    queries.toxicity_scores,
    queries.source_mix,
    queries.license_scan,
    queries.sentence_pieces,
    queries.token_files,
    queries.embedding_near_duplicates,
    queries.ngram_jaccard_join,
    queries.suffix_array_dedup,
    queries.exact_neighbours,
]


@pytest.fixture
def empty_tables(spark, tmp_path):
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            table(spark, [], schema_ddl).toArrow(), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_queries_return_no_rows_for_empty_tables(spark, empty_tables):
    def count_rows(query):
        return query(spark, empty_tables).count()

    assert run_concurrently(
        spark, [partial(count_rows, query) for query in QUERIES]
    ) == [0] * len(QUERIES)


def test_each_stage_affects_only_expected_rows(spark, empty_tables):
    passage = generate_text(999, 60)
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(100)}
    clean |= dict(enumerate(EDGE_CASE_TEXTS[:-1], 100)) | {None: "no id"}
    duplicates = {200: clean[1], 201: apply_random_edits(clean[2], 1, 1)}
    overlapping = {
        300: f"first {passage} {generate_text(998, 60)}",
        301: f"SECOND:{passage}:TWO",
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 50)} you stupid, worthless idiot"
        for doc_id in range(400, 412)
    }
    texts = clean | duplicates | overlapping | toxic
    docs = corpus(
        spark,
        [
            (doc_id, text, f"source{len(text or '') % 3}")
            for doc_id, text in texts.items()
        ],
    )

    outputs = [docs.union(docs.filter("doc_id = 5"))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], empty_tables)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, doc_deduped, span_deduped, mixed = (
        Counter((row.doc_id, row.text) for row in df.collect()) for df in outputs[1:-1]
    )
    assert filtered == Counter(
        [*(clean | duplicates | overlapping).items(), (5, clean[5])]
    )
    assert doc_deduped == Counter((clean | overlapping).items())
    assert span_deduped == Counter((clean | overlapping | {301: "SECOND::TWO"}).items())
    assert outputs[3].filter("not n_chars <=> length(text)").isEmpty()
    assert set(mixed) < set(span_deduped) and set(mixed.values()) == {1, 2}
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    decoded = [
        (doc_id, ids if ids is None else processor.decode(ids))
        for doc_id, ids, _ in outputs[-1].collect()
    ]
    assert Counter(decoded) == mixed
