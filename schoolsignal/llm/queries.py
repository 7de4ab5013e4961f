"""Queries that run each operator on a directory of corpus tables and return a compact report.

Texts and token ids are reported as SHA-256 digests, for comparison across runs or tools.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from schoolsignal.llm import chat, sentence_pieces
from schoolsignal.llm.arrays import RaggedArray
from schoolsignal.llm.decontamination import flag_contaminated
from schoolsignal.llm.inputs import (
    BYTE_TOKENIZER,
    SENTENCEPIECE_MODEL,
    read_documents,
    read_table,
    tokenizer_file,
)
from schoolsignal.llm.near_duplicates import assign_near_duplicate_classes
from schoolsignal.llm.quality import fit_log_ratios, score_quality
from schoolsignal.llm.repeats import remove_repeats
from schoolsignal.llm.secret_examples import generate_synthetic_findings
from schoolsignal.llm.secret_scan import (
    BASE_KINDS,
    LEARNED,
    find_secrets,
    train_secret_model,
)
from schoolsignal.llm.token_counts import count_tokens
from schoolsignal.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from schoolsignal.llm.urls import ALLOW, BLOCK, classify_urls, create_rules_df

# URL filtering rules for crawled pages, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per built-in rule, and all spans as ``kind:start:end``.

    A rule-based span covers the full match, which for an assignment includes the variable name.
    """
    docs = read_documents(spark, data_dir)
    findings = find_secrets(docs, train_secret_model(generate_synthetic_findings(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_match(span: Column) -> Column:
        rank = array_position(lit([*BASE_KINDS, LEARNED]), span["kind"])
        sort_keys = {
            "start": span["match_start"],
            "rank": rank,
            "longest_first": -span["end"],
        }
        fields = sort_keys | {"kind": span["kind"], "end": span["end"]}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(spans: Column) -> Column:
        matches = sort_array(transform(spans, to_sortable_match))
        labels = transform(
            matches, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by its smallest id."""
    return assign_near_duplicate_classes(read_documents(spark, data_dir)).drop("text")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out = _is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "offending")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format each conversation into windows, then hash the turns and loss text recovered from them."""
    return chat.conversation_digests(chat.format_windows(conversations))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes, returning per-document counts and a digest of the rest."""
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda total, span: total + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and verdict, using ``quality == 1`` as the trusted set."""
    docs = read_documents(spark, data_dir)
    trusted = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return score_quality(docs, fit_log_ratios(docs, trusted)).drop("text")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = sentence_pieces.load_model(
        tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded = sentence_pieces.encode(read_documents(spark, data_dir), model)
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        "n_tokens",
        _ids_sha256("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule from ``URL_RULES`` and allow/block verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rules_df(spark, URL_RULES)).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, flagging documents over 512 tokens."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark).drop("text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _ids_sha256(column: str) -> Column:
    """Hash each list of ids as little-endian 32-bit integers, matching the token file layout."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        rows = RaggedArray.of_arrow(token_ids)
        return pa.array(
            [hashlib.sha256(r.astype("<u4")).hexdigest() for r in rows], pa.string()
        )

    return hash_token_ids(column)
