"""Tests for the sample corpus reports against reference SQL, brute force and held-out labels."""

import hashlib
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from schoolsignal.llm import plain_sql, queries
from schoolsignal.llm.alignment import is_within_edit_distance
from schoolsignal.llm.inputs import SENTENCEPIECE_MODEL, read_table, tokenizer_file
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_repeats import find_repeated_offsets
from tests.llm.test_tokenizers import reference_token_counts


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_texts(folder, table_name="documents"):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])["text"].to_pylist()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assert_equals_sql(df, folder, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "conversations"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = pa.table(connection.sql(statement))
    assert_same_rows(df.select(*expected.column_names), expected)


def test_url_verdicts(spark, folder):
    assert_equals_sql(
        queries.url_verdicts(spark, folder), folder, plain_sql.URL_VERDICTS_SQL
    )


def test_chat_round_trip(spark, folder):
    digests = queries.chat_round_trip(read_table(spark, folder, "conversations"))
    assert_equals_sql(digests, folder, plain_sql.CONVERSATION_DIGESTS_SQL)


def test_quality_verdicts(spark, folder):
    verdicts = queries.quality_verdicts(spark, folder)
    assert_equals_sql(verdicts, folder, plain_sql.QUALITY_RULES_SQL)
    labelled = verdicts.filter("NOT base_failed").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    assert np.mean(values(labelled, "kept = (quality = 1)")) >= 0.97


def test_token_counts(spark, folder):
    counts = [
        row["n_tokens"]
        for row in collect_sorted_by_id(queries.token_counts(spark, folder))
    ]
    assert counts == reference_token_counts(read_texts(folder))


def test_piece_round_trip(spark, folder):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_MODEL))
    rows = collect_sorted_by_id(queries.piece_round_trip(spark, folder))
    for row, text in zip(rows, read_texts(folder), strict=True):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            sha256(np.array(ids, "<u4")),
        )
        assert row["decoded_sha256"] == sha256(tokenizer.decode(ids).encode())


def test_repeated_passages(spark, data_root):
    texts = read_texts(data_root / "sf0.001")
    rows = collect_sorted_by_id(queries.repeated_passages(spark, data_root / "sf0.001"))
    for row, text, offsets in zip(
        rows, texts, find_repeated_offsets(texts, 200), strict=True
    ):
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(text.encode()) if pos not in offsets
        )
        num_spans = sum(pos - 1 not in offsets for pos in offsets)
        assert list(row.values())[1:] == [
            len(text.encode()),
            len(offsets),
            num_spans,
            sha256(remaining_bytes),
        ]


def test_secret_findings(spark, folder):
    rows = collect_sorted_by_id(queries.secret_findings(spark, folder))
    assert any(row["n_hex"] for row in rows)
    for row, text in zip(rows, read_texts(folder), strict=True):
        base_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("learned")
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode())
        assert len(base_spans) == row["n_assign"] + row["n_access"] + row["n_hex"]
        assert row["n_assign"] == text.lower().count('token = "')


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    cases = {
        '😀 Token = "abcdefgh"': "assign:2:19",
        f"secret={'0f' * 16}": "assign:0:39,hex:7:39",
        f"{'0' * 31}apikey:AKIA{'0' * 12}": "hex:0:32,assign:31:54,access:38:54",
        "password=1234567": "",
        None: "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(queries.secret_findings(spark, tmp_path))
    for row, expected in zip(rows, cases.values(), strict=True):
        base_spans = [
            span for span in row["spans"].split(",") if not span.startswith("learned")
        ]
        assert (",".join(base_spans), row["base_sha256"]) == (
            expected,
            sha256(expected.encode()),
        )


def test_toxicity_f1_score_on_held_out_documents(spark, data_root):
    scores = queries.toxicity_scores(spark, data_root / "sf0.1").filter("held_out")
    labels = read_table(spark, data_root / "sf0.1", "labels")
    confusion = Counter(values(scores.join(labels, "doc_id"), "toxic", "predicted"))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.92
    )


def test_near_duplicate_recall_on_similar_pairs(spark, folder):
    words = [np.array(text.lower().split()) for text in read_texts(folder)]
    inverted_index = defaultdict(set)
    for doc_id, doc_words in enumerate(words):
        for trigram in zip(doc_words, doc_words[1:], doc_words[2:]):
            inverted_index[trigram].add(doc_id)
    overlap_counts = Counter(
        pair
        for doc_ids in inverted_index.values()
        for pair in combinations(sorted(doc_ids), 2)
    )
    similar_pairs = [
        (a, b)
        for (a, b), count in overlap_counts.items()
        if 10 * count >= len(set(words[a]))
        and is_within_edit_distance(
            words[a], words[b], max(len(words[a]), len(words[b])) // 5
        )
    ]
    class_ids = [
        row["class_id"]
        for row in collect_sorted_by_id(queries.near_duplicates(spark, folder))
    ]
    assert np.mean([class_ids[a] == class_ids[b] for a, b in similar_pairs]) >= 0.98
    duplicate_ids = {
        n for n, class_id in enumerate(class_ids) if class_id != n and len(words[n]) > 2
    }
    assert duplicate_ids <= {doc_id for pair in similar_pairs for doc_id in pair}


def test_benchmark_leaks(spark, folder):
    items = read_texts(folder, "benchmark")
    exact_matches = [any(item in text for item in items) for text in read_texts(folder)]
    flags = [
        row["contaminated"]
        for row in collect_sorted_by_id(queries.benchmark_leaks(spark, folder))
    ]
    assert any(exact_matches) and all(
        flag for flag, is_match in zip(flags, exact_matches) if is_match
    )
    assert sum(flags) <= 1.5 * sum(exact_matches)
