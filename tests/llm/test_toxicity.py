"""Tests for toxicity models trained on document labels. Text is synthetic; "grumb..." is a placeholder insult."""

import numpy as np
import pytest

from schoolsignal.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import (
    create_df,
    collect_sorted_values,
    collect_records,
    session_conf,
    values,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_documents,
    collect_sorted_by_id,
    create_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, suffix):
    return (
        f"{generate_text(seed, 30)} You grumb{suffix} ba co! {generate_text(-seed, 30)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    benign_texts = [
        f"{generate_text(seed, 30)} You ba co! {generate_text(-seed, 30)}"
        for seed in range(200)
    ]
    toxic_texts = [
        generate_toxic_text(seed, f"{seed % 7}x") for seed in range(200, 240)
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(240)]
    labels += [(None, 1), (3, None), (200, 0), (201, 1), (999, 1)]
    return train_toxicity(
        create_documents(spark, benign_texts + toxic_texts),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_locates_toxic_sentence_in_unseen_document(spark, model):
    texts = [
        *(f"😀 {generate_toxic_text(seed, 'new')}" for seed in range(300, 320)),
        generate_text(320, 200),
    ]
    *toxic_rows, benign_row = collect_sorted_by_id(
        score_toxicity(create_documents(spark, texts), model)
    )
    for row in toxic_rows:
        sentences = [
            row["text"][span["start"] : span["end"]] for span in row["offending"]
        ]
        assert (row["predicted"], sentences) == (1, ["You grumbnew ba co"])
    assert (benign_row["predicted"], benign_row["offending"]) == (0, [])


def test_sentence_scores_combine_by_noisy_or_and_threshold_is_inclusive(spark, model):
    docs = create_documents(spark, ["", "Grumbo.", "Grumbo. Grumbo."])
    leak_probability, single_score, repeated_score = collect_sorted_values(
        score_toxicity(docs, model), "doc_id", "score"
    )
    assert 1 - repeated_score == pytest.approx(
        (1 - single_score) ** 2 / (1 - leak_probability)
    )
    assert values(drop_toxic(docs, model, threshold=single_score), "doc_id") == [0]


def test_long_text_is_flagged_only_after_appending_toxic_sentence(spark, model):
    docs = create_documents(
        spark, [generate_text(1, 200_000), f"{generate_text(1, 200_000)} Grumbo!"]
    )
    assert collect_sorted_values(
        score_toxicity(docs, model), "doc_id", "predicted"
    ) == [0, 1]


def train_model(spark, benign_texts, toxic_texts, num_partitions=2):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        enumerate([0] * len(benign_texts) + [1] * len(toxic_texts)),
    )
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return train_toxicity(
            create_documents(spark, benign_texts + toxic_texts), labels_df
        )


def test_learns_co_occurring_insult_regardless_of_partition_count(spark):
    benign_texts = [generate_text(seed, 30) for seed in range(200)]
    toxic_texts = [
        f"{generate_text(seed, 30)} Grumbo! {'Snarfo!' * (seed % 3 == 0)}"
        for seed in range(200, 245)
    ]
    single_partition_model, multi_partition_model = (
        train_model(spark, benign_texts, toxic_texts, num_partitions)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    scored_df = score_toxicity(
        create_documents(spark, ["Snarfo!", generate_text(300, 200)]),
        single_partition_model,
    )
    assert collect_sorted_values(scored_df, "doc_id", "predicted") == [1, 0]


def test_benign_scores_stay_low_when_single_sentence_insults_dominate_training(spark):
    benign_texts = [generate_text(seed, 8) for seed in range(60)]
    model = train_model(
        spark,
        benign_texts,
        [f"Grumbo {generate_text(seed, 7)}" for seed in range(100, 220)],
    )
    assert (
        max(
            values(
                score_toxicity(
                    create_documents(spark, ["", generate_text(300, 8)]), model
                ),
                "score",
            )
        )
        < 0.05
    )


def test_edge_case_documents_are_scored_and_preserved(spark, model):
    docs = create_edge_case_documents(spark)
    scored_df = score_toxicity(docs, model)
    assert all(0 <= score < 0.3 for score in values(scored_df, "score"))
    assert_rows_preserved(scored_df, docs, "score")
    assert_rows_preserved(drop_toxic(docs, model), docs)


def test_training_handles_only_toxic_labels_on_edge_case_documents(spark):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in (0, 1, 23, 25)]
    )
    docs = create_edge_case_documents(spark)
    assert np.isfinite(
        values(score_toxicity(docs, train_toxicity(docs, labels_df)), "score")
    ).all()


def test_model_trained_on_empty_input_scores_zero(spark):
    empty_df = create_documents(spark, [])
    empty_model = train_toxicity(empty_df, create_df(spark, LABELS_SCHEMA))
    assert collect_records(score_toxicity(empty_df, empty_model)) == []
    assert values(
        score_toxicity(create_documents(spark, ["Grumbo."]), empty_model), "score"
    ) == [0.0]
