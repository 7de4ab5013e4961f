"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

from itertools import combinations

import numpy as np
import pytest

from schoolsignal.llm import near_duplicates
from schoolsignal.llm.alignment import is_within_edit_distance
from schoolsignal.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    assign_near_duplicate_classes,
    compute_order_sketches,
)
from schoolsignal.llm.words import TokenizedTexts, is_visible
from tests.helpers import (
    collect_sorted_values,
    collect_records,
    values,
    without_broadcasts,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_documents,
    create_documents,
    apply_random_edits,
    generate_text,
)


def sketches(texts, minhash):
    return compute_order_sketches(
        TokenizedTexts(texts, is_visible, fold_case=True).hashes, minhash
    )


def brute_force_clusters(texts, is_candidate=lambda i, j: True):
    words = [np.array(text.lower().split()) for text in texts]
    class_ids = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        max_distance = max(len(words[i]), len(words[j])) // 5
        if is_candidate(i, j) and is_within_edit_distance(
            words[i], words[j], max_distance
        ):
            class_ids[class_ids == class_ids[[i, j]].max()] = class_ids[[i, j]].min()
    return class_ids.tolist()


def test_classes_match_brute_force_for_chains_large_clusters_and_boilerplate(spark):
    chain = [generate_text(0, 100)]
    for seed in range(8):
        chain.append(apply_random_edits(chain[-1], 5, seed))
    large_cluster = [
        apply_random_edits(generate_text(1, 100), 2, seed) for seed in range(90)
    ]
    templated_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, 40)}" for seed in range(100, 190)
    ]
    texts = [
        *chain,
        *large_cluster,
        *templated_texts,
        *(apply_random_edits(text, 4, 0) for text in templated_texts[:5]),
        *large_cluster[:3],
    ]
    with without_broadcasts(spark):
        actual = collect_sorted_values(
            assign_near_duplicate_classes(create_documents(spark, texts)),
            "doc_id",
            "class_id",
        )
    assert actual == brute_force_clusters(texts)
    assert len(set(actual)) == 2 + len(templated_texts)


def test_finds_all_matches_in_bucket_when_hub_has_no_match(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", 3000)
    minhash = OrderMinHash(sketches=1, samples=1, hub_samples=1)
    templated_texts = [
        f"{generate_text(3, 70)} {generate_text(seed, 30)}" for seed in range(100, 130)
    ]
    texts = [
        *templated_texts,
        *(apply_random_edits(text, 2, 0) for text in templated_texts),
    ]
    bucket_keys = sketches(texts, minhash)[0][:, 0]
    assert max(np.unique(bucket_keys, return_counts=True)[1]) > 20

    actual = collect_sorted_values(
        assign_near_duplicate_classes(create_documents(spark, texts), minhash),
        "doc_id",
        "class_id",
    )
    assert actual == brute_force_clusters(
        texts, lambda i, j: bucket_keys[i] == bucket_keys[j]
    )


def test_matches_copies_with_scattered_edits_despite_shared_boilerplate(spark):
    originals = [
        f"{generate_text(4, 70)} {generate_text(seed, 30)}".split()
        for seed in range(100, 700)
    ]
    copies = [
        [
            f"new{n}x{pos}" if pos >= 70 and pos % 3 == 0 else word
            for pos, word in enumerate(words)
        ]
        for n, words in enumerate(originals)
    ]
    docs = create_documents(spark, [" ".join(words) for words in (*originals, *copies)])
    assert (
        collect_sorted_values(assign_near_duplicate_classes(docs), "doc_id", "class_id")
        == [*range(600)] * 2
    )


def test_threshold_is_inclusive_and_word_order_matters(spark):
    first, second, third = (generate_text(seed, 100).split() for seed in range(3))
    pairs = [
        (first, first[:80] + ["new"] * 20),
        (second, second[:79] + ["new"] * 21),
        (third, third[50:] + third[:50]),
        (["Two", "words"], ["two", "\nWORDS"]),
    ]
    docs = create_documents(
        spark, [" ".join(words) for pair in pairs for words in pair]
    )
    assert collect_sorted_values(
        assign_near_duplicate_classes(docs), "doc_id", "class_id", "is_duplicate"
    ) == [
        *((0, False), (0, True)),
        *((2, False), (3, False)),
        *((4, False), (5, False)),
        *((6, False), (6, True)),
    ]


@pytest.mark.parametrize(("edits", "recall"), [(4, 1.0), (20, 0.99), (30, 0.9)])
def test_edited_copies_share_a_sketch(edits, recall):
    originals = [generate_text(seed, 200) for seed in range(200)]
    copies = [
        apply_random_edits(text, edits, seed) for seed, text in enumerate(originals)
    ]
    original_sketches, copy_sketches = (
        sketches(texts, OrderMinHash())[0] for texts in (originals, copies)
    )
    assert (original_sketches == copy_sketches).any(axis=1).mean() >= recall


def test_texts_with_80_percent_shingle_overlap_share_a_bucket():
    originals = [generate_text(seed, 200) for seed in range(300)]
    truncated = [" ".join(text.split()[:161]) for text in originals]
    original_buckets, truncated_buckets = (
        sketches(texts, OrderMinHash())[1] for texts in (originals, truncated)
    )
    assert (original_buckets == truncated_buckets).any(axis=1).all()


def test_sketches_are_sensitive_to_shingle_order_and_frequency():
    first = generate_text(0, 400)
    second = generate_text(1, 400)
    texts = [f"{first} {second}", f"{second} {first}", f"{first} ", f"{first} " * 4]
    short_sketches = sketches(texts, OrderMinHash(sketches=600))[0]
    assert (short_sketches[0] == short_sketches[1]).mean() == pytest.approx(
        0.5, abs=0.1
    )
    assert (short_sketches[2] == short_sketches[3]).mean() == pytest.approx(
        1 / 16, abs=0.05
    )


def test_assigns_classes_to_all_edge_case_documents(spark):
    docs = create_edge_case_documents(spark)
    clustered = assign_near_duplicate_classes(docs)
    duplicates = values(
        clustered.filter("class_size > 1"), "doc_id", "class_id", "is_duplicate"
    )
    assert duplicates == [
        (0, 0, False),
        (1, 0, True),
        (2, 0, True),
        (25, 25, False),
        (25, 25, False),
    ]
    assert_rows_preserved(clustered, docs)


def test_keeps_one_row_per_class_and_prefers_non_null_ids(spark):
    near_duplicate = spark.sql(
        f"SELECT 30L AS doc_id, '{apply_random_edits(generate_text(21, 80), 1, 0)}' AS text"
    )
    docs = create_edge_case_documents(spark).unionByName(
        near_duplicate, allowMissingColumns=True
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id") == [None, 0, 3, 4, 5, 6, 20, 23, 23, 25, 30]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(assign_near_duplicate_classes(create_documents(spark, [])))
        == []
    )
