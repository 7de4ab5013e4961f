"""Tests for quality rules and likelihood-ratio scoring on synthetic prose and spam."""

import numpy as np
import pytest

from schoolsignal.llm.quality import BUCKETS, SMOOTHING, fit_log_ratios, score_quality
from tests.helpers import (
    create_df,
    collect_sorted_values,
    collect_records,
    values,
    without_broadcasts,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_documents,
    create_documents,
    generate_text,
    generate_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ZERO_WEIGHTS = np.zeros(BUCKETS)


def create_doc_ids_df(spark, doc_ids):
    return create_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def test_rule_counts_match_hand_computed_values(spark):
    texts = [
        None,
        "a#b |\xa0😀\n \n \nx\nx\nx \nx",
        "w " * 8,
        "w " * 9,
        "1 2 3 4 5 6 7 8 x " * 2,
    ]
    assert collect_sorted_values(
        score_quality(create_documents(spark, texts), ZERO_WEIGHTS),
        "doc_id",
        *COUNT_COLUMNS,
    ) == [
        (0, 0, 0, 0, 0),
        (6, 10, 2, 2, 0),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
        (18, 18, 0, 0, 18),
    ]


def test_rules_reject_under_20_words_or_over_30_percent_repetition(spark):
    words = [f"w{i}" for i in range(51)]
    texts = [words[:19], words[:20], words + words[:9], words[:50] + words[:9]]
    scored = score_quality(
        create_documents(spark, map(" ".join, texts)), ZERO_WEIGHTS, min_log_ratio=0
    )
    flags = collect_sorted_values(scored, "doc_id", "base_failed", "kept")
    assert flags == [(True, False), (False, True), (False, True), (True, False)]


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs = create_documents(spark, ["a b", "A c", "a c", "c c"])
    with without_broadcasts(spark):
        scored = score_quality(
            docs, fit_log_ratios(docs, create_doc_ids_df(spark, [0, 0, 77, None]))
        )
    # The trusted document has a quarter of all n-grams. "a" occurs three times, "b" and "a b" once.
    a, b = (np.log((1 + SMOOTHING) / (count / 4 + SMOOTHING)) for count in (3, 1))
    assert collect_sorted_values(scored, "doc_id", "log_ratio")[0] == pytest.approx(
        (a + 2 * b) / 3
    )


def test_keeps_unlabelled_prose_and_rejects_spam_that_passes_rules(spark):
    spam = [
        (" | ", "$$$ ")[seed % 2].join(generate_words(seed, 200))
        for seed in range(1000, 1040)
    ]
    docs = create_documents(
        spark, [*(generate_text(seed, 200) for seed in range(300)), *spam]
    )
    scored = score_quality(
        docs, fit_log_ratios(docs, create_doc_ids_df(spark, range(100)))
    )
    flags = collect_sorted_values(scored, "doc_id", "base_failed", "kept")
    assert flags == [(False, True)] * 300 + [(False, False)] * 40


def test_edge_case_documents_fall_back_to_rules_without_trusted_documents(spark):
    docs = create_edge_case_documents(spark)
    scored = score_quality(docs, fit_log_ratios(docs, create_doc_ids_df(spark, [])))
    assert values(scored.filter("kept"), "doc_id") == [None, None, 20, 23, 23, 25, 25]
    assert set(values(scored, "log_ratio")) == {0.0}
    assert_rows_preserved(scored, docs)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents(spark, [])
    assert (
        collect_records(
            score_quality(docs, fit_log_ratios(docs, create_doc_ids_df(spark, [1])))
        )
        == []
    )
