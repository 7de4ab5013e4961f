"""Tests comparing token counts and SentencePiece IDs with the reference libraries."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from schoolsignal.llm.inputs import BYTE_TOKENIZER, SENTENCEPIECE_MODEL, tokenizer_file
from schoolsignal.llm.sentence_pieces import decode, encode, load_model
from schoolsignal.llm.token_counts import ByteLevelBpe, count_tokens
from tests.helpers import create_df, get_query_plan, collect_records
from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_documents,
    collect_sorted_by_id,
    create_documents,
)

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003'.!=▁😀𝔘中\ufffd\u0301é1al",
    *("  ", "'s", "'re", "'ll", "'S", "aa", "the", "23", "==", "<s>", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def tricky_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)
    ]
    return [
        *random_texts,
        "a" * 20_001,
        " " * 20_001 + "x",
        "".join(rng.choices("abcdefg", k=20_000)),
    ]


@pytest.fixture(scope="module")
def model():
    return load_model(tokenizer_file(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_MODEL))


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_token_counts_match_reference_tokenizer(tricky_texts):
    counts = ByteLevelBpe(tokenizer_file(BYTE_TOKENIZER)).count(tricky_texts)
    assert counts.tolist() == reference_token_counts(tricky_texts)


def test_encode_and_decode_match_sentencepiece(tricky_texts, model, pieces):
    encoded = model.encode(tricky_texts, add_ends=True)
    expected = pieces.encode(tricky_texts, add_bos=True, add_eos=True)
    assert [token_ids.tolist() for token_ids in encoded] == expected
    assert model.decode(encoded) == [pieces.decode(token_ids) for token_ids in expected]


def test_counts_tokens_in_edge_case_documents_without_shuffle(spark):
    docs = create_edge_case_documents(spark)
    counts_df = count_tokens(docs, tokenizer_file(BYTE_TOKENIZER))
    rows = collect_records(counts_df)
    assert [row["n_tokens"] for row in rows] == reference_token_counts(
        row["text"] for row in rows
    )
    assert all(row["n_bytes"] == len((row["text"] or "").encode()) for row in rows)
    assert "Exchange" not in get_query_plan(counts_df)
    assert_rows_preserved(counts_df, docs)


def test_token_limit_is_inclusive(spark):
    docs = create_documents(spark, ["a a a", "a a a a"])
    rows = collect_sorted_by_id(
        count_tokens(docs, tokenizer_file(BYTE_TOKENIZER), limit=3)
    )
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (3, False),
        (4, True),
    ]


def test_edge_case_documents_round_trip(spark, model, pieces):
    docs = create_edge_case_documents(spark)
    round_trip_df = decode(encode(docs, model, add_ends=False), model)
    for row in collect_records(round_trip_df):
        assert row["ids"] == pieces.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")
    assert_rows_preserved(round_trip_df, docs)


def test_decode_matches_sentencepiece_and_maps_invalid_ids_to_unknown(
    spark, model, pieces
):
    rng = random.Random(1)
    # Control pieces, spaces, the three bytes of a euro sign, and ordinary pieces.
    candidate_ids = [0, 1, 2, 35, 259, 28705, 229, 133, 175, 264, 31999]
    valid_sequences = [
        rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(500)
    ]
    ids_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([None, [], [None, 32000], *valid_sequences]),
    )
    decoded = [row["decoded"] for row in collect_sorted_by_id(decode(ids_df, model))]
    assert decoded == [
        "",
        "",
        pieces.decode([0, 0]),
        *map(pieces.decode, valid_sequences),
    ]


def test_empty_input_returns_no_rows(spark, model):
    empty_df = create_documents(spark, [])
    assert collect_records(count_tokens(empty_df, tokenizer_file(BYTE_TOKENIZER))) == []
    assert collect_records(decode(encode(empty_df, model), model)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        ByteLevelBpe(tokenizer_file("word_bpe_49k.json"))
