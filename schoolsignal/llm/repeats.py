"""Exact substring deduplication: find and remove every long string that repeats in a corpus.

Texts are split into segments by ``suffix_array``. Initially only segment hashes are shuffled, to
drop segments with a unique anchor and deduplicate the rest. The remaining segments' bytes are then
partitioned by anchor, and an enhanced suffix array finds the maximal repeats and their occurrences.
A passage in a million documents is therefore sorted once, and the result joined back to its copies.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    explode,
    first,
    floor,
    inline,
    lit,
    min_by,
    reverse,
    sequence,
    shiftleft,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.llm.arrays import RaggedArray, concat_ranges, union_of_spans
from schoolsignal.llm.batches import (
    DOCUMENT_KEY,
    Columns,
    document_key,
    run_materialized_steps,
    pack_row,
    flat_map_texts,
    unpack_row,
    rebatch_by_group,
    sanitized_text,
)
from schoolsignal.llm.suffix_array import (
    BOUNDARY_SENTINEL,
    Repeats,
    anchored_segments,
    maximal_repeats,
)
from schoolsignal.sources.scratch import materialize, materialize_and_clean_up

MIN_LENGTH = 200
SEGMENT_KEY = ("bucket", "content")
# Skewed buckets with more distinct segments than this, e.g. at the edge of a very common passage, are
# rebucketed by window. A window has at most 257**2 contexts, so no task gets an unbounded group.
MAX_BUCKET = 10_000
SEGMENT_BATCH_SIZE = 1024

REMOVAL_FIELDS = (
    "removed array<struct<start int, end int>>, kept binary, kept_text string"
)

# Result batches, as (segment index of each row, output columns).
RepeatResults = Iterator[tuple[np.ndarray, Columns]]
RepeatExtractor = Callable[[RaggedArray, Iterable[Repeats]], RepeatResults]


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove all bytes covered by a repeated substring of at least ``min_length`` bytes.

    Texts are compared as UTF-8. Occurrences may overlap or be in the same document, and all of them
    are removed, so duplicate rows lose all their text. Adds ``removed`` (the ``start`` and ``end``
    byte offsets of each removed span), ``kept`` (the remaining bytes) and ``kept_text`` (those bytes
    decoded, dropping partial characters). Nothing is removed from null, empty or short texts.
    """

    def find_removal_spans() -> DataFrame:
        occurrences, segments = _find_candidate_segments(docs, min_length)
        covered = _scan(segments, min_length, _covered_spans, "first long, stop long")
        start, end = (col("start") + col(offset) for offset in ("first", "stop"))
        # Spans that start in the same min_length-byte bin overlap, so they can be merged. Both
        # offsets are packed into one long to keep the span list small for long texts.
        return (
            occurrences.join(materialize(covered), list(SEGMENT_KEY))
            .groupBy(*DOCUMENT_KEY, floor(start / min_length))
            .agg((shiftleft(F.min(start), 32) + F.max(end)).alias("span"))
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_list("span").alias("spans"))
        )

    keyed = pack_row(docs, *document_key())
    joined = join_lookup(
        keyed,
        run_materialized_steps(docs.sparkSession, find_removal_spans),
        DOCUMENT_KEY,
        null_safe=True,
    )
    deduplicated = joined.withColumn("text", col("row.text")).withColumn(
        "cut", _remove_spans()
    )
    return unpack_row(
        deduplicated,
        **{name: col("cut")[name] for name in ("removed", "kept", "kept_text")},
    )


def repeat_groups(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``group_id``, ``doc_id``, ``start`` and ``length`` for each maximal repeat occurrence.

    Offsets and lengths are in bytes. A group lists every occurrence of its substring, which cannot
    be extended in either direction without losing one. Together the groups cover everything that
    ``remove_repeats`` removes. A long repeat is omitted if each of its segments also occurs on its
    own elsewhere; the groups for those parts represent it. Duplicate rows are separate occurrences.
    """

    def build_groups() -> DataFrame:
        occurrences, segments = _find_candidate_segments(docs, min_length)
        schema = (
            "shift long, piece long, length long, open_left boolean, open_right boolean"
        )
        segment_repeats = materialize(
            _scan(segments, min_length, _list_repeat_occurrences, schema)
        )
        pieces = occurrences.join(segment_repeats.distinct(), list(SEGMENT_KEY))
        pieces = materialize(pieces.withColumn("start", col("start") + col("shift")))
        return _extend_chains(materialize(_chain_overlapping_repeats(pieces)), docs)

    return run_materialized_steps(docs.sparkSession, build_groups)


def _find_candidate_segments(
    docs: DataFrame, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of candidate segments, and the distinct segments with their bytes."""
    spark = docs.sparkSession
    segments = flat_map_texts(
        docs,
        document_key(),
        lambda texts: anchored_segments(texts, min_length),
        "start int, size int, bucket long, content long",
    )
    occurrences = materialize_and_clean_up(
        spark, lambda: _filter_shared_buckets(segments)
    )
    distinct_segments = materialize(_deduplicate_segments(occurrences))
    skewed_buckets = (
        distinct_segments.groupBy("bucket").count().where(col("count") > MAX_BUCKET)
    )
    skewed_buckets = materialize(skewed_buckets.select("bucket"))
    if not skewed_buckets.isEmpty():
        windows = _explode_windows(
            occurrences.join(skewed_buckets, "bucket"), docs, min_length
        )
        windows = materialize_and_clean_up(
            spark, lambda: _filter_shared_buckets(windows)
        )
        occurrences = occurrences.join(
            skewed_buckets, "bucket", "left_anti"
        ).unionByName(windows)
        distinct_segments = distinct_segments.join(
            skewed_buckets, "bucket", "left_anti"
        ).unionByName(_deduplicate_segments(windows))
    return occurrences, _join_padded_text(distinct_segments, docs).select(
        *SEGMENT_KEY, "copies", _segment_bytes()
    )


def _filter_shared_buckets(places: DataFrame) -> DataFrame:
    places = materialize(places)
    shared_buckets = places.groupBy("bucket").count().where(col("count") > 1)
    return places.join(
        materialize(shared_buckets.select("bucket")), "bucket", "left_semi"
    )


def _deduplicate_segments(places: DataFrame) -> DataFrame:
    """Return one row per segment, with its number of ``copies`` and one location to read it from."""
    location_cols = [
        first(name).alias(name) for name in (*DOCUMENT_KEY, "start", "size")
    ]
    return places.groupBy(*SEGMENT_KEY).agg(count("*").alias("copies"), *location_cols)


def _explode_windows(places: DataFrame, docs: DataFrame, min_length: int) -> DataFrame:
    """Explode segments into one segment per sliding window, using the whole window as its anchor."""
    shift = col("shift")
    return (
        _join_padded_text(places, docs)
        .select(*DOCUMENT_KEY, "start", "size", _segment_bytes())
        .withColumn("shift", explode(sequence(lit(0), col("size") - min_length)))
        .select(
            *DOCUMENT_KEY,
            (col("start") + shift).alias("start"),
            lit(min_length).alias("size"),
            xxhash64(substring("bytes", shift + 2, min_length)).alias("bucket"),
            xxhash64(substring("bytes", shift + 1, min_length + 2)).alias("content"),
        )
    )


def _join_padded_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``padded`` bytes of each row's document. Callers should slice them before shuffling."""
    texts = docs.select(struct(*document_key()).alias("document"), sanitized_text())
    payload = struct(*(name for name in rows.columns if name not in DOCUMENT_KEY))
    by_document = rows.groupBy(struct(*DOCUMENT_KEY).alias("document"))
    sentinel = lit(bytes([BOUNDARY_SENTINEL]))
    return (
        texts.dropDuplicates(["document"])
        .join(by_document.agg(collect_list(payload).alias("rows")), "document")
        .withColumn("padded", concat(sentinel, col("text").cast("binary"), sentinel))
        .select("document.*", "padded", inline("rows"))
    )


def _segment_bytes() -> Column:
    return substring("padded", col("start") + 1, col("size") + 2).alias("bytes")


def _scan(
    segments: DataFrame, min_length: int, extractor: RepeatExtractor, schema: str
) -> DataFrame:
    """Find each bucket's repeats and use ``extractor`` to emit ``schema`` rows keyed by segment."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", SEGMENT_BATCH_SIZE):
            data = RaggedArray.of_bytes(batch["bytes"].to_pylist())
            repeats = maximal_repeats(data, batch["copies"].to_numpy(), min_length)
            for segment_indices, columns in extractor(data, repeats):
                yield pa.record_batch(
                    {key: batch[key].take(segment_indices) for key in SEGMENT_KEY}
                    | columns
                )

    by_bucket = segments.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(scan_partition, f"bucket long, content long, {schema}")


def _covered_spans(data: RaggedArray, found: Iterable[Repeats]) -> RepeatResults:
    """Yield the merged spans covered by repeats in each segment."""
    max_lengths = np.zeros(len(data.values), np.int32)
    for repeats in found:
        max_lengths[data.offsets[repeats.segments] + 1 + repeats.shifts] = (
            repeats.longest()
        )
    starts = np.flatnonzero(max_lengths)
    starts, ends = union_of_spans(starts, starts + max_lengths[starts])
    segment_indices = data.owners_at(starts)
    segment_starts = data.offsets[segment_indices] + 1
    yield segment_indices, {
        "first": starts - segment_starts,
        "stop": ends - segment_starts,
    }


def _list_repeat_occurrences(
    data: RaggedArray, found: Iterable[Repeats]
) -> RepeatResults:
    """Yield every occurrence of each repeat in the segments. ``piece`` is a hash of its bytes."""
    for repeats in found:
        starts = (data.offsets[repeats.segments] + 1 + repeats.shifts)[repeats.firsts]
        substrings = (
            data.values[start:end]
            for start, end in zip(starts, starts + repeats.lengths)
        )
        pieces = {
            "piece": np.fromiter(
                map(xxhash.xxh3_64_intdigest, substrings), np.uint64
            ).view(np.int64),
            "length": repeats.lengths,
            "open_left": repeats.open_left,
            "open_right": repeats.open_right,
        }
        counts = repeats.stops - repeats.firsts
        suffixes = concat_ranges(repeats.firsts, counts)
        columns = {name: np.repeat(values, counts) for name, values in pieces.items()}
        yield repeats.segments[suffixes], {"shift": repeats.shifts[suffixes], **columns}


def _chain_overlapping_repeats(pieces: DataFrame) -> DataFrame:
    """Merge overlapping repeats with the same ``shape``, a hash of relative occurrence positions."""
    origin = F.min(struct(*DOCUMENT_KEY, "start"))["start"].alias("origin")
    with_origin = pieces.join(materialize(pieces.groupBy("piece").agg(origin)), "piece")
    position_hash = xxhash64(*DOCUMENT_KEY, col("start") - col("origin")).cast(
        "decimal(38)"
    )
    end = col("origin") + col("length")
    shape_window = Window.partitionBy("shape").orderBy("origin")
    prev_max_end = F.max(end).over(
        shape_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = (
        with_origin.groupBy("piece", "origin", "length", "open_left", "open_right")
        .agg(F.sum(position_hash).alias("shape"))
        .withColumn("follows_gap", col("origin") > prev_max_end)
        .withColumn("chain", count_if("follows_gap").over(shape_window))
        .groupBy("shape", "chain")
        .agg(
            min_by("piece", "origin").alias("piece"),
            F.min("origin").alias("origin"),
            (F.max(end) - F.min("origin")).alias("length"),
            bool_and("open_left").alias("open_left"),
            bool_and("open_right").alias("open_right"),
        )
    )
    return pieces.select("piece", *DOCUMENT_KEY, "start").join(chains, "piece")


def _extend_chains(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Extend each chain over the adjacent text that all its occurrences share.

    The common prefix of all continuations equals that of their lexicographic minimum and maximum.
    """

    @arrow_udf("long")
    def common_prefix_length(min_texts: pa.Array, max_texts: pa.Array) -> pa.Array:
        pairs = zip(
            min_texts.fill_null("").to_pylist(), max_texts.fill_null("").to_pylist()
        )
        return pa.array(
            len(os.path.commonprefix(pair).rstrip(chr(BOUNDARY_SENTINEL)))
            for pair in pairs
        )

    def extension_length(side: str) -> Column:
        return common_prefix_length(F.min(side), F.max(side)).alias(side)

    left_context = substring("padded", 1, col("start") + 1)
    right_context = substr("padded", col("start") + col("length") + 2)
    extensions = (
        _join_padded_text(occurrences.where(col("open_left") | col("open_right")), docs)
        .select(
            "piece",
            when(col("open_left"), reverse(decode(left_context, "ISO-8859-1"))).alias(
                "left"
            ),
            when(col("open_right"), decode(right_context, "ISO-8859-1")).alias("right"),
        )
        .groupBy("piece")
        .agg(extension_length("left"), extension_length("right"))
    )
    left_extension = coalesce("left", lit(0))
    length = left_extension + col("length") + coalesce("right", lit(0))
    extended = materialize(
        occurrences.join(materialize(extensions), "piece", "left").select(
            xxhash64("shape", col("origin") - left_extension, length).alias("group_id"),
            "doc_id",
            (col("start") - left_extension).alias("start"),
            length.alias("length"),
            "piece",
        )
    )
    canonical_chains = extended.groupBy("group_id").agg(F.min("piece").alias("piece"))
    return extended.join(canonical_chains, "piece", "left_semi").drop("piece")


def _remove_spans() -> Column:
    def remove_from_text(
        data: bytes, spans: np.ndarray
    ) -> tuple[list[tuple[int, int]], bytes, str]:
        starts, ends = (
            offsets.tolist() for offsets in union_of_spans(*np.divmod(spans, 2**32))
        )
        remaining = b"".join(
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        )
        return list(zip(starts, ends)), remaining, remaining.decode(errors="ignore")

    schema = StructType.fromDDL(REMOVAL_FIELDS)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), RaggedArray.of_arrow(spans)),
            arrow_type,
        )

    return remove_from_batch(sanitized_text().cast("binary"), "spans")
