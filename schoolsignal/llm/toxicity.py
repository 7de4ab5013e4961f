"""Sentence-level toxicity detection trained on document-level labels.

This is multiple-instance learning. A logistic model scores each sentence, and noisy-OR pooling
treats a document as toxic if any of its sentences is. Maximising the likelihood of the document
labels through the noisy-OR trains the sentence model to identify the toxic sentences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, sqrt, try_divide, xxhash64

from schoolsignal.llm.arrays import RaggedArray, group_offsets, mix_hashes
from schoolsignal.llm.batches import (
    Columns,
    bounded_sample,
    apply_text_udf,
    text_chunks,
    sanitized_text,
    with_struct_fields,
)
from schoolsignal.llm.descent import Adam, sigmoid
from schoolsignal.llm.words import TokenizedTexts, is_alphanumeric, map_code_points
from schoolsignal.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3
SENTENCE_ENDS = ".!?\n…。！？"

# Features are hashed unigrams, bigrams and word prefixes, which act as language-agnostic stems.
FEATURE_BITS = 24
STEM_LENGTHS = (4, 6)
# Feature selection threshold: the minimum z-score of a feature's frequency in toxic texts.
MIN_EVIDENCE = 3.0

# Baseline log-odds of a sentence, set low so that only strong features affect the score.
BIAS = -7.0
STEPS, LEARNING_RATE = 300, 0.15
# L1 penalty, in log-likelihood per unit of weight, for a feature with the minimum z-score. It is
# inversely proportional to the squared z-score.
PENALTY = 1.0
# Once one sentence explains a toxic label, a noisy-OR learns nothing from the others. Each step
# drops this fraction of the sentences in toxic documents so that every toxic sentence contributes.
DROPOUT_RATE = 0.5
# Only features with at least this z-score are trained with dropout. Weaker features would pick up
# spurious weight to compensate for the dropped sentences, so they are trained on full documents.
STRONG_EVIDENCE_THRESHOLD = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model with sorted ``features`` and their ``weights``.

    A sentence's log-odds are ``BIAS`` plus the weights of its features. The baseline contribution
    of ``BIAS`` is subtracted, so document length alone does not raise the score.
    ``leak`` is the log-odds that a document is labelled toxic although none of its sentences is.
    """

    features: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 8_000
) -> ToxicityModel:
    """Train the sentence model on document-level labels.

    Feature selection and extraction run in Spark; only their results are collected to the driver.
    Labels with a null id or value are ignored. Conflicting labels for the same id or text are
    deduplicated to one toxic label. Without toxic examples, the model flags nothing. The model is
    independent of row order and partitioning.

    Args:
        docs: The documents.
        labels: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
        max_documents: Maximum size of the training sample, selected by a hash of the id.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(_sample_labelled_docs(docs, labels, max_documents))
        features, z_scores = _select_informative_features(sample)
        bags = (
            with_struct_fields(sample, _extract_sentence_features(features))
            .withColumn("text", xxhash64("text"))
            .toArrow()
        )
        return _fit_noisy_or_model(
            bags.sort_by("text").combine_chunks(), features, z_scores
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``offending``.

    ``offending`` lists ``start``, ``end`` (code points, exclusive) and ``score`` for each sentence
    that reaches the threshold. If a toxic document has none, its top-scoring sentences are listed.
    Null or empty texts get the leak probability. Scoring reads only the text and needs no shuffle.
    """
    return with_struct_fields(docs, _predict_toxicity(model, threshold))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(_predict_toxicity(model, threshold)["predicted"] == 0)


class Sentences:
    """Sentence spans for a batch of texts, each running from its first word to its last."""

    def __init__(self, texts: Sequence[str]) -> None:
        words = self._words = TokenizedTexts(texts, is_alphanumeric, fold_case=True)
        is_terminator = map_code_points(
            words.characters.values, SENTENCE_ENDS.__contains__, bool
        )
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[np.searchsorted(words.starts, np.flatnonzero(is_terminator))] = True
        is_start[words.hashes.offsets] = True
        bounds = np.flatnonzero(is_start)
        self._of_word = np.cumsum(is_start[:-1]) - 1
        self.by_text = RaggedArray(
            bounds[:-1], np.searchsorted(bounds, words.hashes.offsets)
        )
        text_offsets = words.characters.offsets[self.by_text.owners()]
        self.starts = words.starts[bounds[:-1]] - text_offsets
        self.ends = words.ends[bounds[1:] - 1] - text_offsets

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature hash of every feature occurrence."""
        words = self._words
        word_to_sentence = self._of_word
        hashes = words.hashes.values
        bigram_starts = np.flatnonzero(word_to_sentence[1:] == word_to_sentence[:-1])
        bigram_hashes = mix_hashes(
            3 * hashes[bigram_starts] + hashes[bigram_starts + 1]
        )
        parts = [
            (word_to_sentence, hashes),
            (word_to_sentence[bigram_starts], bigram_hashes),
        ]
        for length in STEM_LENGTHS:
            long_words = np.flatnonzero(words.ends - words.starts > length)
            starts = words.starts[long_words]
            parts.append(
                (
                    word_to_sentence[long_words],
                    ~words.spans.between(starts, starts + length),
                )
            )
        sentence_idx, features = (np.concatenate(arrays) for arrays in zip(*parts))
        return sentence_idx, (features >> (64 - FEATURE_BITS)).view(np.int64)

    def find(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches in the sorted ``vocab``."""
        sentence_idx, features = self.features()
        prefilter = np.zeros(2**18, bool)
        prefilter[vocab % len(prefilter)] = True
        candidates = np.flatnonzero(prefilter[features % len(prefilter)])
        feature_idx = np.minimum(
            np.searchsorted(vocab, features[candidates]), len(vocab) - 1
        )
        pairs = (sentence_idx[candidates] << FEATURE_BITS | feature_idx)[
            vocab[feature_idx] == features[candidates]
        ]
        return np.divmod(_sorted_unique(pairs), 2**FEATURE_BITS)


def _predict_toxicity(model: ToxicityModel, threshold: float) -> Column:
    def predict_batch(texts: list[str]) -> Columns:
        sentences = Sentences(texts)
        sentence_idx, feature_idx = sentences.find(model.features)
        text_idx = sentences.by_text.owners()
        log_odds = BIAS + np.bincount(
            sentence_idx, model.weights[feature_idx], len(text_idx)
        )
        hazards = _log_odds_to_hazard(log_odds) - _log_odds_to_hazard(BIAS)
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(
            -_log_odds_to_hazard(model.leak) - sentences.by_text.sums(hazards)
        )

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        is_flagged = (sentence_scores >= cutoffs[text_idx]) & (sentence_scores > 0)
        spans = pa.StructArray.from_arrays(
            [
                sentences.starts[is_flagged],
                sentences.ends[is_flagged],
                sentence_scores[is_flagged],
            ],
            ["start", "end", "score"],
        )
        return {
            "score": doc_scores,
            "predicted": (doc_scores >= threshold).astype(np.int32),
            "offending": RaggedArray.of_lengths(
                spans, sentences.by_text.sums(is_flagged)
            ).to_arrow(),
        }

    return apply_text_udf(
        predict_batch,
        "score double, predicted int, offending array<struct<start long, end long, score double>>",
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    deduplicated_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("is_toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("is_toxic").alias("is_toxic"))
    )
    # Keep one text per id to respect the sample size, then deduplicate by text: duplicates of a
    # toxic text would inflate the z-score of every word in it.
    return (
        docs.select("doc_id", sanitized_text())
        .join(
            broadcast(bounded_sample(deduplicated_labels, sample_size, "doc_id")),
            "doc_id",
        )
        .groupBy("doc_id", "is_toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("is_toxic").alias("is_toxic"))
    )


def _select_informative_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features whose z-score reaches ``MIN_EVIDENCE``, and their z-scores."""
    toxic_rate = sample.agg(avg(col("is_toxic").cast("int"))).first()[0] or 0.0
    expected = F.sum("texts") * toxic_rate
    z_score = try_divide(
        F.sum("toxic_texts") - expected, sqrt(expected * (1 - toxic_rate))
    )
    selected = (
        sample.mapInArrow(_count_features, "feature long, texts long, toxic_texts long")
        .groupBy("feature")
        .agg(z_score.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        labelled = []
        for chunk in text_chunks([batch]):
            sentences = Sentences(chunk["text"].to_pylist())
            sentence_idx, features = sentences.features()
            pairs = _sorted_unique(
                sentences.by_text.owners()[sentence_idx] << FEATURE_BITS | features
            )
            text_idx, features = np.divmod(pairs, 2**FEATURE_BITS)
            labelled.append(
                2 * features
                + chunk["is_toxic"].to_numpy(zero_copy_only=False)[text_idx]
            )
        features, is_toxic = np.divmod(np.sort(np.concatenate(labelled)), 2)
        groups = RaggedArray(features, group_offsets(features))
        yield pa.record_batch(
            [features[groups.offsets[:-1]], groups.lengths(), groups.sums(is_toxic)],
            ["feature", "texts", "toxic_texts"],
        )


def _extract_sentence_features(features: np.ndarray) -> Column:
    """Build a column of each text's ``features`` matches, as sentence and feature indices."""

    def extract_batch(texts: list[str]) -> Columns:
        sentences = Sentences(texts)
        sentence_idx, feature_idx = sentences.find(features)
        text_offsets = sentences.by_text.offsets
        offsets = np.searchsorted(sentence_idx, text_offsets)
        return {
            "rows": RaggedArray(
                sentence_idx - np.repeat(text_offsets[:-1], np.diff(offsets)), offsets
            ).to_arrow(),
            "places": RaggedArray(feature_idx, offsets).to_arrow(),
        }

    return apply_text_udf(extract_batch, "rows array<int>, places array<int>")


def _fit_noisy_or_model(
    bags: pa.Table, features: np.ndarray, z_scores: np.ndarray
) -> ToxicityModel:
    """Fit by projected gradient descent, with non-negative weights so no word lowers a score."""
    is_toxic = bags["is_toxic"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(features[:0], z_scores[:0], -np.inf)
    sentence_idx, feature_idx = (
        RaggedArray.of_arrow(bags[name].chunk(0)) for name in ("rows", "places")
    )
    instance_keys, instance_idx = np.unique(
        sentence_idx.owners() << 32 | sentence_idx.values, return_inverse=True
    )
    bag_idx = instance_keys >> 32
    rng = np.random.default_rng(0)

    weights = np.zeros(len(features))
    penalty = PENALTY * (MIN_EVIDENCE / z_scores) ** 2
    # The dropout pass has a separate leak term to account for the dropped sentences.
    leak = np.array(BIAS)
    dropout_leak = np.array(BIAS)

    def compute_gradients(
        keep_mask: np.ndarray | bool, leak_logit: np.ndarray
    ) -> list[np.ndarray]:
        log_odds = BIAS + np.bincount(
            instance_idx, weights[feature_idx.values], len(instance_keys)
        )
        excess_hazard = keep_mask * (
            _log_odds_to_hazard(log_odds) - _log_odds_to_hazard(BIAS)
        )
        hazard = _log_odds_to_hazard(leak_logit) + np.bincount(
            bag_idx, excess_hazard, len(is_toxic)
        )
        bag_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        instance_grad = keep_mask * bag_grad[bag_idx] * sigmoid(log_odds)
        weight_grad = np.bincount(
            feature_idx.values, instance_grad[instance_idx], len(features)
        )
        return [weight_grad + penalty, bag_grad.sum() * sigmoid(leak_logit)]

    optimiser = Adam([weights, leak, dropout_leak], LEARNING_RATE)
    for _ in range(STEPS):
        keep_mask = ~is_toxic[bag_idx] | (
            rng.random(len(instance_keys)) >= DROPOUT_RATE
        )
        full_grads = compute_gradients(True, leak)
        dropout_grads = compute_gradients(keep_mask, dropout_leak)
        weight_grad = np.where(
            z_scores >= STRONG_EVIDENCE_THRESHOLD, dropout_grads[0], full_grads[0]
        )
        optimiser.step([weight_grad, full_grads[1], dropout_grads[1]])
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(leak))


def _log_odds_to_hazard(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to the hazard ``-log(1 - p)``, which is additive under a noisy-OR."""
    return np.logaddexp(0, log_odds)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[group_offsets(sorted_values)[:-1]]
