"""Document quality scoring based on similarity to trusted documents.

Hashed unigram and bigram counts fit one multinomial to the trusted documents and one to the raw
corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
A document's score is the mean log-likelihood ratio of the two models per n-gram. Documents are
selected by threshold rather than by resampling, so the verdict is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.sizes import fits_broadcast
from schoolsignal.llm.arrays import (
    RaggedArray,
    group_offsets,
    concat_ranges,
    mix_hashes,
    union_of_spans,
)
from schoolsignal.llm.batches import (
    Columns,
    apply_text_udf,
    text_chunks,
    sanitized_text,
    with_struct_fields,
)
from schoolsignal.llm.words import (
    ASCII_WHITESPACE,
    TokenizedTexts,
    is_alphanumeric,
    is_visible,
    hash_ngrams,
)

BUCKETS = 2**16
# Additive smoothing for both models: the pseudocount per bucket, on the scale of the trusted counts.
SMOOTHING = 4.0
# The average n-gram must be at least 60% as likely under the trusted model as under the raw model.
MIN_LOG_RATIO = math.log(0.6)

# Heuristic rules, which take precedence over the model score.
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

QUALITY_FIELDS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double
"""


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Compute each bucket's log probability ratio of trusted documents to the full corpus.

    All n-grams are counted in one scan. Each task emits at most one row per bucket, regardless of
    input size. With no trusted text all ratios are 0, so only the heuristic rules apply.

    Args:
        docs: The raw corpus. Duplicate rows are each counted.
        trusted: The ``doc_id`` of each trusted document. Null, duplicate and unknown ids are ignored.
    """
    trusted_ids = (
        trusted.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    texts = docs.select("doc_id", sanitized_text())
    if fits_broadcast(trusted_ids, measure=True):
        flagged = texts.join(broadcast(trusted_ids), "doc_id", "left")
    else:
        flagged = join_lookup(texts, trusted_ids, "doc_id")
    totals = (
        flagged.select(col("is_trusted").isNotNull().alias("is_trusted"), "text")
        .mapInArrow(_count_buckets, "bucket int, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = np.zeros((2, BUCKETS))
    raw[totals["bucket"]], target[totals["bucket"]] = totals["raw"], totals["target"]
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the ``QUALITY_FIELDS`` columns to every document, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by an 8-gram that repeats within the text.
    ``base_failed`` is true for documents with under 20 words or over 30% repeated words. For the
    rest, ``kept`` is true if ``log_ratio`` is at least ``min_log_ratio``. Null and empty texts
    fail, with all counts and the ratio set to 0.
    """

    def score_batch(texts: list[str]) -> Columns:
        counts = _rule_counts(texts)
        failed_rules = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        ngram_buckets = _hash_ngrams_to_buckets(texts)
        log_ratio_sum = sum(
            buckets.sums(log_ratios[buckets.values]) for buckets in ngram_buckets
        )
        mean_log_ratio = log_ratio_sum / np.maximum(
            sum(buckets.lengths() for buckets in ngram_buckets), 1
        )
        is_accepted = ~failed_rules & (mean_log_ratio >= min_log_ratio)
        return {
            **counts,
            "base_failed": failed_rules,
            "kept": is_accepted,
            "log_ratio": mean_log_ratio,
        }

    return with_struct_fields(docs, apply_text_udf(score_batch, QUALITY_FIELDS))


def _hash_ngrams_to_buckets(texts: Sequence[str]) -> list[RaggedArray]:
    """Return the unigram and bigram bucket indices. Runs of punctuation also count as tokens."""
    words = TokenizedTexts(
        texts, lambda c: is_visible(c) + is_alphanumeric(c), fold_case=True
    ).hashes
    ngram_hashes = (words, hash_ngrams(words, 2))
    return [
        RaggedArray((ngrams.values % BUCKETS).astype(np.intp), ngrams.offsets)
        for ngrams in ngram_hashes
    ]


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, BUCKETS), np.int64)
    for chunk in text_chunks(batches):
        is_trusted = chunk["is_trusted"].to_numpy(zero_copy_only=False)
        for buckets in _hash_ngrams_to_buckets(chunk["text"].to_pylist()):
            np.add.at(raw, buckets.values, 1)
            np.add.at(
                target, buckets.values[np.repeat(is_trusted, buckets.lengths())], 1
            )
    seen = np.flatnonzero(raw).astype(np.int32)
    yield pa.record_batch({"bucket": seen, "raw": raw[seen], "target": target[seen]})


def _rule_counts(texts: Sequence[str]) -> Columns:
    words = TokenizedTexts(texts, is_visible, fold_case=False)
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(ASCII_WHITESPACE)]
        for text in texts
    ]
    return {
        "n_words": words.hashes.lengths(),
        "word_chars": words.hashes.sums(words.ends - words.starts),
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words.hashes),
    }


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    windows = hash_ngrams(words, REPEAT_WINDOW_WORDS)
    keys = windows.values + mix_hashes(windows.owners().astype(np.uint64))
    order = np.argsort(keys)
    counts = np.diff(group_offsets(keys[order]))
    repeat_starts = concat_ranges(words.offsets[:-1], windows.lengths())[
        order[np.repeat(counts > 1, counts)]
    ]
    starts, ends = union_of_spans(repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS)
    return np.diff(np.searchsorted(concat_ranges(starts, ends - starts), words.offsets))
