"""End-to-end tests for the corpus pipeline. The texts, toxic term and credential are synthetic."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from schoolsignal.llm.inputs import SENTENCEPIECE_MODEL, tokenizer_file
from schoolsignal.sources.scratch import materialize
from tests.helpers import arrow_table, values
from tests.llm.corpus import (
    create_edge_case_documents,
    collect_sorted_by_id,
    apply_random_edits,
    generate_text,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
CLEAN_TEXTS = [generate_text(seed, 60) for seed in range(100, 200)]
BENCHMARK_TEXT = generate_text(300, 30)


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = [
        *CLEAN_TEXTS,
        *(f"{generate_text(seed, 60)} Grumbo!" for seed in range(200, 221)),
        CLEAN_TEXTS[0],
        apply_random_edits(CLEAN_TEXTS[1], 2, 0),
        f"{generate_text(301, 60)} {apply_random_edits(BENCHMARK_TEXT, 3, 0)}",
        f"{generate_text(302, 60)} password: 'not-a-real-one'",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(texts),
        labels=[(doc_id, int(doc_id >= 100)) for doc_id in range(120)],
        benchmark=[(1, BENCHMARK_TEXT)],
    )


def test_applies_all_stages_and_keeps_clean_documents(spark, folder):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_MODEL))
    assert [row["doc_id"] for row in rows] == [*range(100), 124]
    redacted = f"{generate_text(302, 60)} password: '[SECRET]'"
    assert [tokenizer.decode(row["ids"]) for row in rows] == [*CLEAN_TEXTS, redacted]
    assert all(row["is_lossless"] for row in rows)


def test_stages_preserve_schema_of_edge_case_documents(spark, folder):
    docs = input_docs = create_edge_case_documents(spark).selectExpr(
        "*", "-1L AS n_chars"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
    assert all(values(docs, "n_chars <=> length(text)"))
    encoded = corpus_pipeline.tokenize(spark, docs, folder)
    assert values(encoded, "doc_id") == [None, None, 0, 3, 4, 5, 6, 20, 23, 23, 25]
    assert values(encoded.filter("NOT is_lossless"), "doc_id") == [6]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
