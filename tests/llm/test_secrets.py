"""Tests for secret scanning. All credentials here are fake and grant no access."""

import numpy as np
import pytest

from schoolsignal.llm.secret_examples import FINDING_FIELDS, generate_synthetic_findings
from schoolsignal.llm.secret_network import (
    Candidate,
    CharacterNetwork,
    encode_candidate_windows,
)
from schoolsignal.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_secret_model,
)
from tests.helpers import create_df, collect_sorted_values, collect_records, values
from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_documents,
    collect_sorted_by_id,
    create_documents,
    generate_text,
)

HEX_TOKEN = "0123456789abcdef" * 2
HIGH_ENTROPY_TOKEN = "Zq7Kx2Vb9Lm4Tn8Wc3Yd6Rf1Hs5Jp0Ga"


def create_corpus(spark, first_seed):
    return create_documents(
        spark, [generate_text(first_seed + i, 60) for i in range(500)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(create_corpus(spark, 0)))


def collect_detected_secrets(spark, model, texts):
    rows = collect_sorted_by_id(find_secrets(create_documents(spark, texts), model))
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    ]


def test_rule_based_detection_boundary_cases(spark, model):
    cases = {
        '😀 ApiKey\' :  "12345678"': [("assign", "12345678")],
        "password=1234567": [],
        "token=secret: abcdefghij": [],
        "paſſword=abcdefgh toKen=abcdefgh": [],
        f"xAKIA{'0' * 12} AKIA{'0' * 11}": [("access", "AKIA" + "0" * 12)],
        f"x{HEX_TOKEN}x {HEX_TOKEN[1:]}": [("hex", HEX_TOKEN)],
        f"secret={HEX_TOKEN}": [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
    }
    detected = collect_detected_secrets(spark, model, cases)
    assert [
        [span for span in spans if span[0] != "learned"] for spans in detected
    ] == list(cases.values())


def test_detection_depends_on_surrounding_context(spark, model):
    texts = [
        f"send Authorization: Bearer {HIGH_ENTROPY_TOKEN} along",
        f"use ghp_{HIGH_ENTROPY_TOKEN} for now",
        "open postgres://user:x9Tq2mLp7Zr@host now",
        f"with request_id={HIGH_ENTROPY_TOKEN} logged",
        "see final-report-image-2024-version and 4000123412341234 or pwd: ${YOUR_NAME_HERE}",
    ]
    assert collect_detected_secrets(spark, model, texts) == [
        [("learned", HIGH_ENTROPY_TOKEN)],
        [("learned", f"ghp_{HIGH_ENTROPY_TOKEN}")],
        [("learned", "x9Tq2mLp7Zr")],
        [],
        [],
    ]


def test_redacts_plain_words_and_numbers_in_password_context(spark, model):
    # These passwords are fake test data.
    cases = {
        "postgres://admin:sunshine@db": "postgres://admin:[SECRET]@db",
        "pwd=84731920": "pwd=[SECRET]",
        "passphrase: correcthorsebatterystaple": "passphrase: [SECRET]",
    }
    benign_texts = [
        "see internationalisation or 4000123412341234",
        "with sort_key=timestamp set",
    ]
    redacted_df = redact_secrets(
        create_documents(spark, [*cases, *benign_texts]), model
    )
    assert collect_sorted_values(redacted_df, "doc_id", "text") == [
        *cases.values(),
        *benign_texts,
    ]


def test_recall_and_calibration_on_held_out_findings(spark, model):
    rows = generate_synthetic_findings(create_corpus(spark, 1000), per_text=8).collect()
    is_secret = np.array([row.is_secret for row in rows])
    probabilities = model.probabilities([Candidate(*row[:3]) for row in rows])
    assert np.mean(probabilities[is_secret] >= model.threshold) >= 0.98
    assert np.mean(probabilities[~is_secret] >= model.threshold) <= 0.08
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.02)


def test_higher_target_recall_lowers_threshold_on_noisy_labels(spark):
    findings = [
        (None, f"{'ab'[n % 2]}{n}", None, (n % 2 == 0) != (n % 9 == 0))
        for n in range(800)
    ]
    invalid_rows = [("", None, "", True), ("", "a", "", None)]
    findings = create_df(spark, FINDING_FIELDS, findings + findings[:5] + invalid_rows)
    low_recall_threshold, high_recall_threshold = (
        train_secret_model(findings, recall).threshold for recall in (0.5, 0.98)
    )
    assert high_recall_threshold < low_recall_threshold == 0.5
    with pytest.raises(ValueError, match="both"):
        train_secret_model(findings.filter("is_secret"))


def test_gradients_match_finite_differences():
    network = CharacterNetwork()
    targets = np.array([1.0, 0.0])
    for name in ("embedding", "kernel", "kernel_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    candidates = [
        Candidate("key=", HIGH_ENTROPY_TOKEN, " é"),
        Candidate("", "plain-word", ""),
    ]

    def compute_loss():
        log_odds = network.log_odds(candidates)
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    gradients = network.gradients(encode_candidate_windows(candidates).values, targets)
    for parameter, gradient in zip(network.parameters(), gradients):
        step = 1e-7 * np.random.default_rng(0).standard_normal(parameter.shape)
        baseline_loss = compute_loss()
        parameter += step
        assert compute_loss() - baseline_loss == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )
        parameter -= step


def test_redaction_scans_long_text_fully_and_merges_overlapping_spans(spark, model):
    long_text = generate_text(0, 60_000)
    docs = create_documents(
        spark, [None, f'{long_text} token = "{HEX_TOKEN}Z"', "f" * 200_000]
    )
    redacted_texts = collect_sorted_values(
        redact_secrets(docs, model), "doc_id", "text"
    )
    assert redacted_texts == [None, f'{long_text} token = "[SECRET]"', "[SECRET]"]


def test_finds_no_secrets_in_edge_case_documents(spark, model):
    docs = create_edge_case_documents(spark)
    assert set(values(find_secrets(docs, model), "size(secrets)")) == {0}
    assert_rows_preserved(redact_secrets(docs, model), docs)


def test_empty_input_returns_no_rows_but_generates_synthetic_findings(spark, model):
    assert collect_records(find_secrets(create_documents(spark, []), model)) == []
    assert (
        generate_synthetic_findings(create_documents(spark, []), texts=10, per_text=3)
        .distinct()
        .count()
        == 30
    )
