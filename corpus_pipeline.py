"""Corpus pipeline: toxicity filtering, deduplication, decontamination, redaction and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and all but the last preserve the columns of ``docs``. Null and empty texts are treated as clean and
as duplicates of each other. See ``schoolsignal.llm`` for how unusual ids, duplicate rows and extra
columns are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from schoolsignal.distributed.sizes import repartition_if_small
from schoolsignal.llm.decontamination import drop_contaminated
from schoolsignal.llm.inputs import SENTENCEPIECE_MODEL, read_table, tokenizer_file
from schoolsignal.llm.near_duplicates import drop_near_duplicates
from schoolsignal.llm.queries import toxicity_model
from schoolsignal.llm.secret_examples import generate_synthetic_findings
from schoolsignal.llm.secret_scan import redact_secrets, train_secret_model
from schoolsignal.llm.sentence_pieces import encode_with_round_trip_check, load_model
from schoolsignal.llm.toxicity import drop_toxic
from schoolsignal.sources.scratch import materialize, materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars`` if present."""
    redacted = redact_secrets(
        docs, train_secret_model(generate_synthetic_findings(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    model = load_model(tokenizer_file(SENTENCEPIECE_MODEL))
    return encode_with_round_trip_check(docs.select("doc_id", "text"), model).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""

    def run_stages() -> DataFrame:
        docs = repartition_if_small(read_table(spark, sf_dir, "documents"), "doc_id")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)
