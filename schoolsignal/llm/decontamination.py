"""Detect benchmark items in training documents, including reworded or edited copies.

Uses a seed-and-extend search. Rare word n-grams from the items are joined to the documents that
contain them, and only the passages around those seeds are aligned to the items with Smith-Waterman.
The corpus is scanned twice, and only candidate documents with a seed hit are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    percent_rank,
    xxhash64,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.llm.alignment import GAP, MATCH, MISMATCH, local_alignment
from schoolsignal.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    mix_hashes,
    union_of_spans,
)
from schoolsignal.llm.batches import (
    DOCUMENT_KEY,
    Columns,
    document_key,
    run_materialized_steps,
    pack_row,
    apply_text_udf,
    flat_map_texts,
    text_chunks,
    unpack_row,
    sanitized_text,
)
from schoolsignal.llm.words import TokenizedTexts, is_alphanumeric
from schoolsignal.sources.scratch import materialize

# The Bloom filter sent to every task has four 64-bit words per n-gram, capped at 32 MiB. Every
# document n-gram is a potential false positive, so each hash sets six bits, read at these shifts.
FILTER_WORDS_PER_GRAM, MAX_FILTER_WORDS = 4, 2**22
BLOOM_FILTER_SHIFTS = range(24, 60, 6)
# Text shared by more than this many items is a template if it is also common in the corpus.
TEMPLATE_ITEMS = 10
# Shared text above this word count or fraction of an item is still content, e.g. a reading passage.
TEMPLATE_WORDS, TEMPLATE_SHARE = 50, 0.75
# An n-gram with at most this many corpus occurrences is rare, regardless of corpus size.
ALWAYS_RARE = 100


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for detecting benchmark leakage.

    Attributes:
        seed_words: Number of words per seed, which may skip one intervening word. Shorter items
            are insufficient evidence and never match, nor do copies whose edits break every seed.
        min_score: Minimum passage score as a fraction of a perfect alignment score. 0.5 equals
            half of the item verbatim, or the whole item with a third of its words replaced.
        rare_share: An n-gram is also rare if it has at most this many occurrences per document.
        min_seeds: Fraction of an item's n-grams, rarest first, used as seeds even if they are not
            rare. This is needed because a heavily duplicated item has no rare n-grams.
    """

    seed_words: int = 4
    min_score: float = 0.5
    rare_share: float = 1e-6
    min_seeds: float = 0.75


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best-matching passage for each distinct document and benchmark item it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``score`` (up to 1), ``first_word`` and
    ``end_word`` (exclusive). Case and punctuation are ignored, and ties go to the first passage.
    Null and empty texts on either side never match. Items with identical text are each reported,
    and ``item_id`` may be null. A passage shared by several items matches all of them, except that
    a template (short text common in both the items and the corpus) is not a leak on its own.

    Args:
        benchmark: Test items with ``item_id`` and ``text`` columns. May be arbitrarily large.
    """
    return run_materialized_steps(
        docs.sparkSession, lambda: _match_benchmark_items(docs, benchmark, config)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``best_score`` (0 if no item matches) columns."""
    leak_stats = (
        find_leaks(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n_items"), F.max("score").alias("best_score"))
    )
    return unpack_row(
        join_lookup(
            pack_row(docs, *document_key()), leak_stats, DOCUMENT_KEY, null_safe=True
        ),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        best_score=coalesce("best_score", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    contaminated_keys = find_leaks(docs, benchmark, config).select(*DOCUMENT_KEY)
    keyed_docs = pack_row(docs, *document_key())
    return unpack_row(
        join_lookup(
            keyed_docs, contaminated_keys, DOCUMENT_KEY, "left_anti", null_safe=True
        )
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    def hash_items(texts: list[str]) -> Columns:
        words, grams = _hash_words_and_skip_grams(texts, config.seed_words)
        return {"item_words": words.to_arrow(), "grams": grams.to_arrow()}

    keyed_items = benchmark.select("item_id", sanitized_text()).withColumn(
        "item", xxhash64("text")
    )
    items = materialize(
        keyed_items.dropDuplicates(["item"])
        .select(
            "item",
            apply_text_udf(
                hash_items, "item_words array<long>, grams array<long>"
            ).alias("own"),
        )
        .select("item", "own.*")
    )
    item_grams = items.select(
        "item",
        F.size("item_words").alias("n_words"),
        explode(array_distinct("grams")).alias("gram"),
    )
    seeds = materialize(_select_seeds(item_grams, docs, config))
    candidates = materialize(_find_candidate_documents(seeds, docs, config.seed_words))

    hits = candidates.select(*DOCUMENT_KEY, explode("grams").alias("gram"))
    pairs = (
        join_lookup(hits, seeds, "gram", "inner")
        .groupBy(*DOCUMENT_KEY, "item")
        .agg(collect_list("gram").alias("seeds"))
    )
    pairs = join_lookup(pairs, items.drop("grams"), "item", "inner")
    pairs = join_lookup(
        pairs, candidates.drop("grams"), DOCUMENT_KEY, "inner", null_safe=True
    )
    scored = materialize(
        pairs.select(*DOCUMENT_KEY, "item", _best_passage(config).alias("best"))
    )
    leaks = scored.filter(col("best.score") >= config.min_score)
    return join_lookup(
        leaks, keyed_items.select("item", "item_id").distinct(), "item", "inner"
    ).select(*DOCUMENT_KEY, "item_id", "best.*")


def _select_seeds(
    item_grams: DataFrame, docs: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Select seeds by corpus-wide n-gram frequency, returning their ``item`` and ``gram``."""
    might_contain = _build_bloom_filter(item_grams)

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            grams = _hash_words_and_skip_grams(
                chunk["text"].to_pylist(), config.seed_words
            )[1].values
            chunk_counts = np.unique(grams[might_contain(grams)], return_counts=True)
            yield pa.record_batch(list(chunk_counts), ["gram", "occurrences"])

    gram_counts = (
        docs.select(sanitized_text())
        .mapInArrow(count_grams, "gram long, occurrences long")
        .unionByName(item_grams, allowMissingColumns=True)
        .groupBy("gram")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("item").alias("items"))
        .fillna(0)
    )
    item_window = Window.partitionBy("item")
    rare_threshold = max(ALWAYS_RARE, config.rare_share * docs.count())
    is_common = (col("items") > TEMPLATE_ITEMS) & (col("occurrences") > rare_threshold)
    common_share = col("common_share")
    is_content = (common_share > TEMPLATE_SHARE) | (
        common_share * col("n_words") > TEMPLATE_WORDS
    )
    return (
        join_lookup(item_grams, gram_counts, "gram")
        .withColumn("common_share", avg(is_common.cast("int")).over(item_window))
        .filter(~is_common | is_content)
        .withColumn("rarer", percent_rank().over(item_window.orderBy("occurrences")))
        .filter(
            (col("occurrences") <= rare_threshold) | (col("rarer") <= config.min_seeds)
        )
        .select("item", "gram")
    )


def _find_candidate_documents(
    seeds: DataFrame, docs: DataFrame, seed_words: int
) -> DataFrame:
    """Return distinct documents with possible seeds, with those ``grams`` and all ``words``."""
    might_contain = _build_bloom_filter(seeds)

    def select_candidates(texts: list[str]) -> tuple[np.ndarray, Columns]:
        words, grams = _hash_words_and_skip_grams(texts, seed_words)
        is_hit = might_contain(grams.values)
        hits = RaggedArray.of_lengths(grams.values[is_hit], grams.sums(is_hit))
        rows = np.flatnonzero(hits.lengths())
        return rows, {
            "grams": hits.take(rows).to_arrow(),
            "words": words.take(rows).to_arrow(),
        }

    return (
        flat_map_texts(
            docs,
            document_key(),
            select_candidates,
            "grams array<long>, words array<long>",
        )
        .withColumn("grams", array_distinct("grams"))
        .dropDuplicates(list(DOCUMENT_KEY))
    )


def _best_passage(config: LeakSearchConfig) -> Column:
    seed_words = config.seed_words

    def align_pair(
        words: np.ndarray, item: np.ndarray, seeds: np.ndarray
    ) -> tuple[float, int, int]:
        # Prune with an upper bound on the score: count every word found in the item as a match.
        prefix_scores = lengths_to_offsets(
            np.where(np.isin(words, item), MATCH, -min(MISMATCH, GAP))
        )
        if (prefix_scores - np.minimum.accumulate(prefix_scores)).max() / (
            MATCH * len(item)
        ) < config.min_score:
            return 0.0, 0, 0
        grams = _skip_grams(
            RaggedArray.of_lengths(words.view(np.uint64), [len(words)]), seed_words
        )
        positions = (
            np.flatnonzero(np.isin(grams.values.view(np.int64), seeds)) // seed_words
        )
        # Beyond this many words, an alignment's gap penalties outweigh any possible match score.
        max_span = len(item) * (1 + MATCH // GAP)
        passages = zip(
            *union_of_spans(np.maximum(positions - max_span, 0), positions + max_span)
        )
        alignments = [
            (start, *local_alignment(item, words[start:end])) for start, end in passages
        ]
        offset, score, start, end = max(alignments, key=lambda alignment: alignment[1])
        return score / (MATCH * len(item)), offset + start, offset + end

    @arrow_udf("score double, first_word long, end_word long")
    def align_batch(words: pa.Array, item_words: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = map(align_pair, *map(RaggedArray.of_arrow, (words, item_words, seeds)))
        return pa.StructArray.from_arrays(
            list(zip(*rows)), ["score", "first_word", "end_word"]
        )

    return align_batch("words", "item_words", "seeds")


def _hash_words_and_skip_grams(
    texts: Sequence[str], n: int
) -> tuple[RaggedArray, RaggedArray]:
    """Return word and skip-gram hashes as signed integers, since Spark has no unsigned types."""
    words = TokenizedTexts(texts, is_alphanumeric, fold_case=True).hashes
    grams = _skip_grams(words, n)
    return tuple(
        RaggedArray(rows.values.view(np.int64), rows.offsets) for rows in (words, grams)
    )


def _skip_grams(words: RaggedArray, n: int) -> RaggedArray:
    """Return ``n`` hashes per position: the n-gram, then each skip-gram omitting one inner word.

    Hashes do not encode which word was skipped, so they tolerate one substitution, insertion or
    deletion. The last position in a row has only the contiguous n-gram.
    """
    n_words = len(words.values)
    padded = np.pad(words.values, (0, n))
    weights = mix_hashes(np.arange(1, n + 1, dtype=np.uint64)) | 1
    deltas = np.diff(padded)
    hashes = np.empty((n_words, n), np.uint64)
    hashes[:, 0] = running_hash = sum(
        padded[i : i + n_words] * weights[i] for i in range(n)
    )
    for i in range(n - 1, 0, -1):
        running_hash += deltas[i : i + n_words] * weights[i]
        hashes[:, i] = running_hash
    counts = np.maximum(n * (words.lengths() - n) + 1, 0)
    rows = (
        hashes[start:].ravel()[:count] for start, count in zip(words.offsets, counts)
    )
    return RaggedArray.of_lengths(np.concatenate([padded[:0], *rows]), counts)


def _build_bloom_filter(grams: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter membership test for ``gram``. Later joins drop its false positives."""
    size = min(FILTER_WORDS_PER_GRAM << grams.count().bit_length(), MAX_FILTER_WORDS)
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, int(gram >> {n} & 63))" for n in BLOOM_FILTER_SHIFTS)
    )
    nonzero_words = (
        grams.groupBy(col("gram").bitwiseAND(size - 1).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        words = bitset[hashes & (size - 1)]
        indices = np.flatnonzero(words)
        for shift in BLOOM_FILTER_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        is_hit = np.zeros(len(hashes), bool)
        is_hit[indices] = True
        return is_hit

    return might_contain
