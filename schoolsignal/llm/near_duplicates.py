"""Near-duplicate detection by edit similarity, using Order MinHash.

A sketch (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019) samples the
word shingles with the lowest hashes, each labelled with its occurrence index, and lists them in
text order. Texts whose first samples match share an LSH bucket, and get an edge if a banded
alignment confirms their edit similarity. Duplicate classes are the connected components.

Exact duplicates are collapsed first. Each bucket member is then aligned with two hubs, which
resolves a group of duplicates in linear time. The remaining pairs are compared exhaustively, in
tiles of bounded size, only in buckets that still span several classes. Bucket size is not capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    unhex,
    xxhash64,
)

from schoolsignal.distributed.components import with_cluster_id
from schoolsignal.distributed.joins import join_lookup
from schoolsignal.llm.alignment import is_within_edit_distance
from schoolsignal.llm.arrays import (
    RaggedArray,
    group_offsets,
    concat_ranges,
    lengths_to_offsets,
    mix_hashes,
)
from schoolsignal.llm.batches import (
    Columns,
    run_materialized_steps,
    pack_row,
    apply_text_udf,
    unpack_row,
    sanitized_text,
)
from schoolsignal.llm.words import TokenizedTexts, is_visible, hash_ngrams
from schoolsignal.sources.scratch import materialize

# Number of shingles hashed at a time across all sketches. Bounds memory use per text.
SHINGLE_BLOCK = 2**13
# Approximate word budget for each side of a tile, and the minimum weight of a text in words.
TILE_WORDS, LEAST_WORDS = 200_000, 400


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Shorter texts fall back to unigrams.
        min_similarity: Minimum edit similarity for an edge, defined as one minus the word edit
            distance over the longer text's word count. Words are split on whitespace and
            compared case-insensitively.
        sketches: Number of sketches, and therefore buckets, per text.
        samples: Number of shingles in a full sketch from ``compute_order_sketches``.
        hub_samples: Number of leading samples that determine a bucket and its hubs. Texts with
            shingle Jaccard similarity ``j`` share a bucket with probability
            ``1 - (1 - j**hub_samples)**sketches``: 0.9999 at 0.5, and 0.95 at 0.3.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    sketches: int = 32
    samples: int = 6
    hub_samples: int = 2

    def allowed_edits(self, max_length: np.ndarray | int) -> np.ndarray:
        return np.floor((1 - self.min_similarity) * max_length + 1e-9).astype(np.int64)


def assign_near_duplicate_classes(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` (in rows) and ``is_duplicate`` to every document.

    ``class_id`` is the smallest ``doc_id`` in the class, and is null only if all ids are null. Rows
    with that id and its text are canonical; if the id has several texts, the digest breaks the tie.
    Null, empty and blank texts are treated as duplicates of each other.
    """
    keyed = pack_row(docs, col("doc_id"), _digest())
    is_canonical = col("is_first") & col("doc_id").eqNullSafe(col("class_id"))
    return unpack_row(
        join_lookup(keyed, _build_duplicate_classes(docs, config), "digest"),
        class_id=coalesce("class_id", "doc_id"),
        class_size=coalesce("class_size", lit(1)),
        is_duplicate=col("class_size").isNotNull() & ~is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return exactly one canonical row per class, unchanged, even if that row is duplicated."""
    sort_key = struct(col("doc_id").isNull(), "doc_id")
    keyed = pack_row(docs, col("doc_id"), _digest())
    texts = keyed.groupBy("digest").agg(min_by("row", sort_key).alias("row"))
    duplicates = _build_duplicate_classes(docs, config).filter(~col("is_first"))
    return unpack_row(texts.join(duplicates, "digest", "left_anti"))


def compute_order_sketches(
    words: RaggedArray, config: OrderMinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Sketch each row of word hashes, returning hashes of the leading samples and of all samples."""
    hash_params = np.random.default_rng(0).integers(
        2**64, size=(3, config.sketches, 1), dtype=np.uint64
    )
    multipliers = hash_params[0] | 1
    increments = hash_params[1] << 32
    salts = hash_params[2].ravel()
    n_samples = config.samples
    positions, sampled = np.zeros(
        (2, len(words), config.sketches, n_samples), np.uint64
    )
    for row, shingles in enumerate(hash_ngrams(words, config.shingle_words)):
        if not len(shingles):
            shingles = np.append(words[row], np.uint64(0))
        occurrence_hashes = _hash_with_occurrence_index(shingles) << 32
        min_hashes = np.empty((config.sketches, 0), np.uint64)
        for block_start in range(0, len(shingles), SHINGLE_BLOCK):
            # Pack the shingle's per-sketch hash into the high 32 bits and its position into the low 32.
            packed = (
                occurrence_hashes[block_start : block_start + SHINGLE_BLOCK]
                * multipliers
                + increments
            )
            packed |= np.arange(
                block_start, block_start + packed.shape[1], dtype=np.uint64
            )
            packed.partition(min(n_samples, packed.shape[1]) - 1)
            min_hashes = np.sort(np.hstack([min_hashes, packed[:, :n_samples]]))[
                :, :n_samples
            ]
        positions[row] = (
            min_hashes.take(np.arange(n_samples), axis=1, mode="clip") & 0xFFFFFFFF
        )
        sampled[row] = shingles[positions[row]]

    def hash_in_text_order(count: int) -> np.ndarray:
        ordered = np.take_along_axis(
            sampled, np.argsort(positions[:, :, :count]), axis=2
        )
        weights = mix_hashes(np.arange(1, count + 1, dtype=np.uint64)) | 1
        return mix_hashes(ordered @ weights + salts).view(np.int64)

    return hash_in_text_order(config.hub_samples), hash_in_text_order(n_samples)


def _build_duplicate_classes(docs: DataFrame, config: OrderMinHash) -> DataFrame:
    """Map the ``digest`` of each text with duplicates to ``class_id``, ``class_size`` and ``is_first``."""

    def build_classes() -> DataFrame:
        texts = materialize(_sketch_distinct_texts(docs, config))
        members = materialize(_bucket_members(texts, config))
        candidates = texts.select("digest", "node").join(
            members.select("node").distinct(), "node"
        )
        words = materialize(_hash_candidate_words(candidates, docs))
        edges = _build_hub_edges(members, words, config)
        groups = with_cluster_id(words.select("node"), "node", edges).toDF(
            "node", "group"
        )
        groups = materialize(groups)
        edges = _build_remaining_edges(
            materialize(_build_comparison_tiles(members, groups)), words, config
        )
        return _assign_class_ids(texts, with_cluster_id(groups, "group", edges))

    return run_materialized_steps(docs.sparkSession, build_classes)


def _sketch_distinct_texts(docs: DataFrame, config: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: list[str]) -> Columns:
        words = _words(texts)
        buckets = compute_order_sketches(words, config)[0]
        offsets = np.arange(len(texts) + 1) * config.sketches
        return {
            "n_words": words.lengths(),
            "buckets": RaggedArray(buckets.ravel(), offsets).to_arrow(),
        }

    sketch_col = apply_text_udf(sketch_batch, "n_words long, buckets array<long>")
    return (
        docs.select("doc_id", _digest(), sketch_col.alias("own"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            first("own").alias("own"),
        )
        .select("digest", "doc_id", "copies", "own.*")
        .withColumn("node", monotonically_increasing_id())
    )


def _bucket_members(texts: DataFrame, config: OrderMinHash) -> DataFrame:
    """Return each ``node`` in a shared ``bucket``, with the ``hubs`` to compare it against first.

    One hub is a pseudorandom member, which is representative of a group of duplicates. The other is
    the shortest member, which is closest to all the rest when they share only boilerplate.
    """
    entries = texts.select(
        "node",
        "n_words",
        F.hash("digest").alias("draw"),
        explode("buckets").alias("bucket"),
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            min_by("node", "draw").alias("typical"),
            min_by("n_words", "draw").alias("typical_words"),
            min_by("node", shiftleft("n_words", 32) + col("draw")).alias("shortest"),
            F.min("n_words").alias("shortest_words"),
        )
        .filter(col("size") > 1)
    )
    return entries.join(materialize(shared_buckets), "bucket").select(
        "node",
        "n_words",
        "bucket",
        array("typical", "shortest").alias("hubs"),
        array("typical_words", "shortest_words").alias("hub_words"),
    )


def _hash_candidate_words(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    def hash_words(texts: list[str]) -> Columns:
        words = _words(texts)
        return {
            "words": RaggedArray(
                words.values.astype(np.int32), words.offsets
            ).to_arrow()
        }

    return (
        join_lookup(docs.select(_digest(), "text"), candidates, "digest", "inner")
        .select(
            "node",
            apply_text_udf(hash_words, "words array<int>")["words"].alias("words"),
        )
        .dropDuplicates(["node"])
    )


def _build_hub_edges(
    members: DataFrame, words: DataFrame, config: OrderMinHash
) -> DataFrame:
    @arrow_udf("boolean")
    def are_similar(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        return pa.array(
            is_within_edit_distance(
                left, right, int(config.allowed_edits(max(len(left), len(right))))
            )
            for left, right in zip(
                RaggedArray.of_arrow(left_words), RaggedArray.of_arrow(right_words)
            )
        )

    # Prefilter on length: the difference in word count is a lower bound on the edit distance.
    length_cols = ("n_words", "hub_words")
    has_similar_length = least(*length_cols) + 1 > config.min_similarity * greatest(
        *length_cols
    )
    pairs = (
        members.select("node", "n_words", inline(arrays_zip("hubs", "hub_words")))
        .filter((col("node") != col("hubs")) & has_similar_length)
        .select(least("node", "hubs").alias("a"), greatest("node", "hubs").alias("b"))
        .distinct()
    )
    for side in ("a", "b"):
        pairs = join_lookup(pairs, words.toDF(side, f"words_{side}"), side, "inner")
    aligned = materialize(
        pairs.select("a", "b", are_similar("words_a", "words_b").alias("linked"))
    )
    return aligned.filter("linked")


def _build_comparison_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a bucket that is not yet connected or compared.

    Members outside a bucket's largest group are probes, and all members are targets. A very large
    group with a few outsiders therefore has linear rather than quadratic cost.
    """
    non_hubs = members.filter(~array_contains("hubs", col("node"))).drop("hubs")
    non_hubs = materialize(join_lookup(non_hubs, groups, "node"))
    probe_weight = F.sum("weight") - F.max("weight")
    multi_group_buckets = (
        non_hubs.groupBy("bucket", "group")
        .agg(
            F.sum(greatest("n_words", lit(LEAST_WORDS))).alias("weight"),
            bit_xor(xxhash64("node")).alias("roster"),
        )
        .groupBy("bucket")
        .agg(
            max_by("group", "weight").alias("largest"),
            ceil(probe_weight / TILE_WORDS).alias("probe_blocks"),
            ceil(F.sum("weight") / TILE_WORDS).alias("target_blocks"),
            bit_xor("roster").alias("roster"),
        )
        .filter(col("probe_blocks") > 0)
        .dropDuplicates(["roster"])
    )
    candidates = non_hubs.join(materialize(multi_group_buckets), "bucket")
    is_outsider = col("group") != col("largest")

    def assign_block(block_count_col: str) -> Column:
        return pmod(xxhash64("node"), block_count_col)

    def explode_blocks(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col) - 1))

    columns = ("bucket", "node", "group", is_outsider)
    probes = candidates.filter(is_outsider).select(
        *columns,
        lit(True),
        assign_block("probe_blocks"),
        explode_blocks("target_blocks"),
    )
    targets = candidates.select(
        *columns,
        lit(False),
        explode_blocks("probe_blocks"),
        assign_block("target_blocks"),
    )
    column_names = (
        "bucket",
        "node",
        "group",
        "is_outsider",
        "is_probe",
        "probe_block",
        "target_block",
    )
    return probes.union(targets).toDF(*column_names)


def _build_remaining_edges(
    tiles: DataFrame, words: DataFrame, config: OrderMinHash
) -> DataFrame:
    """Return enough edges between groups to connect all similar pairs in the tiles."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        texts = RaggedArray.of_arrow(tile["words"].combine_chunks())
        nodes = tile["node"].to_numpy()
        groups = tile["group"].to_numpy().copy()
        is_probe = tile["is_probe"].to_numpy()
        is_outsider = tile["is_outsider"].to_numpy()
        find_candidates = _build_word_overlap_filter(texts, ~is_probe, config)
        edges = []
        for probe in np.flatnonzero(is_probe):
            is_eligible = (
                ~is_probe
                & (~is_outsider | (nodes > nodes[probe]))
                & (groups != groups[probe])
            )
            for target, max_edits in find_candidates(probe, is_eligible):
                probe_group = groups[probe]
                target_group = groups[target]
                if probe_group != target_group and is_within_edit_distance(
                    texts[probe], texts[target], int(max_edits)
                ):
                    edges.append((probe_group, target_group))
                    groups[groups == target_group] = probe_group
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    by_tile = join_lookup(tiles, words, "node", "inner").groupBy(
        "bucket", "probe_block", "target_block"
    )
    return by_tile.applyInArrow(find_tile_edges, "a long, b long")


def _build_word_overlap_filter(
    texts: RaggedArray, is_target: np.ndarray, config: OrderMinHash
) -> Callable[[int, np.ndarray], Iterable[tuple[int, int]]]:
    """Build a function that finds the eligible targets sharing enough words with a probe.

    The function returns ``(target, max_edits)`` pairs. Each word missing from the other text costs
    an edit, so the filter has no false negatives.
    """
    occurrence_hashes = np.concatenate(
        [_hash_with_occurrence_index(words.astype(np.uint64)) for words in texts]
    )
    encoded = pa.array(occurrence_hashes).dictionary_encode()
    bags = RaggedArray(encoded.indices.to_numpy(), texts.offsets)
    lengths = texts.lengths()
    is_target_word = np.repeat(is_target, lengths)
    counts = np.bincount(bags.values[is_target_word], minlength=len(encoded.dictionary))
    postings = bags.owners()[is_target_word][bags.values[is_target_word].argsort()]
    offsets = lengths_to_offsets(counts)

    def find_candidates(
        probe: int, is_eligible: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        probe_bag = bags[probe]
        max_missing = config.allowed_edits(lengths[probe])
        # The rarest words have short posting lists and suffice to prune texts that share only a passage.
        rarest = probe_bag[counts[probe_bag].argsort()[: 2 * max_missing + 1]]
        overlap = np.bincount(
            postings[concat_ranges(offsets[rarest], counts[rarest])],
            minlength=len(texts),
        )
        targets = np.flatnonzero(is_eligible & (len(rarest) - overlap <= max_missing))
        if not len(targets):
            return ()
        target_bags = bags.take(targets)
        max_lengths = np.maximum(lengths[targets], lengths[probe])
        max_edits = config.allowed_edits(max_lengths)
        is_candidate = (
            max_lengths
            - target_bags.sums(np.isin(target_bags.values, probe_bag, kind="table"))
            <= max_edits
        )
        return zip(targets[is_candidate], max_edits[is_candidate])

    return find_candidates


def _assign_class_ids(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    clustered = materialize(
        texts.select("node", "digest", "doc_id", "copies")
        .join(clusters, "node", "left")
        .filter(col("cluster_id").isNotNull() | (col("copies") > 1))
        .withColumn("cluster_id", coalesce("cluster_id", "node"))
    )
    classes = clustered.groupBy("cluster_id").agg(
        F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    return join_lookup(
        clustered, classes.filter(col("class_size") > 1), "cluster_id", "inner"
    ).select(
        "digest",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("digest") == col("first.digest")).alias("is_first"),
    )


def _hash_with_occurrence_index(hashes: np.ndarray) -> np.ndarray:
    """Rehash each value with its occurrence index so that repeated values get distinct hashes."""
    order = np.argsort(hashes, kind="stable")
    offsets = group_offsets(hashes[order])
    occurrence_index = np.empty(len(hashes), np.uint64)
    occurrence_index[order] = np.arange(len(hashes)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return mix_hashes(mix_hashes(hashes) + occurrence_index)


def _words(texts: Sequence[str]) -> RaggedArray:
    return TokenizedTexts(texts, is_visible, fold_case=True).hashes


def _digest() -> Column:
    return unhex(md5(sanitized_text())).alias("digest")
