"""Credential detection and redaction.

Matches of the three base rules are always reported. Broader patterns generate more candidates,
which a character-level CNN scores in context against a threshold tuned to meet a target recall.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, left, lit, right

from schoolsignal.llm.arrays import union_of_spans
from schoolsignal.llm.batches import (
    Columns,
    bounded_sample,
    apply_text_udf,
    with_struct_fields,
)
from schoolsignal.llm.descent import sigmoid
from schoolsignal.llm.secret_network import AFTER, BEFORE, Candidate, CharacterNetwork
from schoolsignal.sources.scratch import materialize, scratch_scope

REDACTED = "[SECRET]"
LEARNED = "learned"


class Rule(NamedTuple):
    """A regex rule whose last group captures a value of at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 16),
    Rule("hex", r"([0-9a-f]{32,})", 32),
)
LONG_TOKEN = Rule(LEARNED, r"([A-Za-z0-9+/_-]{16,}=*)", 16)
# Match long tokens, values assigned to credential-like names, and passwords in URLs.
CANDIDATE_RULES = (
    LONG_TOKEN,
    Rule(
        LEARNED,
        r"""(?i)(pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credential)["']? *[:=] *["']?"""
        r"""([^\s"',;]+)""",
        8,
    ),
    Rule(LEARNED, r"://[^\s/:@]+:([^\s/@]+)@", 4),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)
# Length alone does not make a plain word or number a candidate.
PLAIN_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    match_start: int


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling coefficients and decision threshold."""

    network: CharacterNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(self.slope * self.network.log_odds(candidates) + self.intercept)


def train_secret_model(
    findings: DataFrame, min_recall: float = 0.99, max_findings: int = 50_000
) -> SecretModel:
    """Train the network on 75% of the findings and calibrate it on the rest.

    The decision threshold is 0.5, lowered if needed to meet ``min_recall`` on the calibration set.
    Findings are deduplicated, rows with a null value or label are dropped, and null context is
    treated as empty. Raises ``ValueError`` unless both splits contain both classes.

    Args:
        findings: Columns ``before``, ``value``, ``after`` and the boolean ``is_secret``, from
            reviews or from ``secret_examples.generate_synthetic_findings``.
        min_recall: Minimum recall on secrets from the same distribution as ``findings``.
        max_findings: Maximum number of findings to use, sampled by row hash.
    """
    valid_df = (
        findings.select(
            right("before", lit(BEFORE)).alias("before"),
            "value",
            left("after", lit(AFTER)).alias("after"),
            "is_secret",
        )
        .fillna("", ["before", "after"])
        .dropna()
        .distinct()
    )
    with scratch_scope(findings.sparkSession):
        rows = bounded_sample(
            materialize(valid_df), max_findings, *valid_df.columns
        ).collect()
    calibration_rows = rows[: len(rows) // 4]
    train_rows = rows[len(rows) // 4 :]
    if any(
        len({row.is_secret for row in split}) < 2
        for split in (calibration_rows, train_rows)
    ):
        raise ValueError("Training needs more findings, both secrets and harmless ones")

    network = CharacterNetwork()
    network.fit(
        [Candidate(*row[:3]) for row in train_rows],
        np.array([row[3] for row in train_rows]),
    )
    is_secret = np.array([row.is_secret for row in calibration_rows])
    log_odds = network.log_odds([Candidate(*row[:3]) for row in calibration_rows])
    slope, intercept = _platt_scaling(log_odds, is_secret)
    # Conformal threshold: a new secret is equally likely to take any rank among these scores.
    sorted_probs = np.append(
        0, np.sort(sigmoid(slope * log_odds[is_secret] + intercept))
    )
    threshold = min(sorted_probs[int((1 - min_recall) * len(sorted_probs))], 0.5)
    return SecretModel(network, slope, intercept, float(threshold))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, ``end`` and ``probability``.

    Spans cover only the value, in code points with an exclusive end. Findings are sorted by start,
    then by kind in ``BASE_RULES`` order with ``learned`` last. Learned spans contained in a base
    rule's span are dropped. Null or empty text yields an empty list. No shuffle is required.

    ``match_start`` is the start of a base rule's full match, so for ``assign`` it points to the key
    name before the value. For a learned finding it equals ``start``.
    """
    finding_schema = (
        "kind string, start int, end int, probability double, match_start int"
    )
    schema = f"secrets array<struct<{finding_schema}>>"
    return with_struct_fields(
        docs, apply_text_udf(lambda texts: {"secrets": _scan(texts, model)}, schema)
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = REDACTED
) -> DataFrame:
    """Replace each finding with ``marker``, merging overlapping spans. Null text stays null."""

    def redact_batch(texts: list[str]) -> Columns:
        scanned = zip(texts, _scan(texts, model))
        return {
            "text": [
                _redact_text(text, findings, marker) if findings else None
                for text, findings in scanned
            ]
        }

    return docs.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "text string")["text"], "text")
    )


def _scan(texts: list[str], model: SecretModel) -> list[list[Finding]]:
    kinds = (*BASE_KINDS, LEARNED)
    spans = sorted(
        set(_find_rule_matches(texts)),
        key=lambda s: (s[0], s[2], kinds.index(s[1]), -s[3]),
    )
    candidates = [
        _build_candidate(texts[text_idx], start, end)
        for text_idx, _, start, end, _ in spans
    ]
    findings: list[list[Finding]] = [[] for _ in texts]
    max_ends = [0] * len(texts)
    for span, probability in zip(spans, model.probabilities(candidates)):
        text_idx, kind, start, end, match_start = span
        if kind != LEARNED or (
            probability >= model.threshold and end > max_ends[text_idx]
        ):
            findings[text_idx].append(
                Finding(kind, start, end, probability, match_start)
            )
            max_ends[text_idx] = max(max_ends[text_idx], end)
    return findings


def _find_rule_matches(texts: list[str]) -> Iterator[tuple[int, str, int, int, int]]:
    """Yield ``(text_idx, kind, start, end, match_start)`` for each base or candidate rule match."""
    text_array = pa.array(texts, pa.string())
    for rule in (*BASE_RULES, *CANDIDATE_RULES):
        kind, pattern, min_length = rule
        find_matches = re.compile(pattern, re.ASCII).finditer
        # Prefilter with Arrow's regex engine, which finds matching texts much faster than Python's.
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            for match in find_matches(texts[text_idx]):
                value = match[match.lastindex]
                if len(value) >= min_length and not (
                    rule is LONG_TOKEN and PLAIN_TOKEN_PATTERN.fullmatch(value)
                ):
                    start, end = match.span(match.lastindex)
                    yield text_idx, kind, start, end, (
                        start if kind == LEARNED else match.start()
                    )


def _build_candidate(text: str, start: int, end: int) -> Candidate:
    return Candidate(
        text[max(start - BEFORE, 0) : start], text[start:end], text[end : end + AFTER]
    )


def _redact_text(text: str, findings: Sequence[Finding], marker: str) -> str:
    starts, ends = union_of_spans(
        *np.array([(finding.start, finding.end) for finding in findings]).T
    )
    return marker.join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def _platt_scaling(log_odds: np.ndarray, is_secret: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to smoothed labels using Newton's method."""
    targets = np.where(
        is_secret, 1 - 1 / (is_secret.sum() + 2), 1 / ((~is_secret).sum() + 2)
    )
    inputs = np.stack([log_odds, np.ones_like(log_odds)])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(coefficients @ inputs)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
