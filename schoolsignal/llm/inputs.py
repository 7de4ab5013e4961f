"""Read corpus tables and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.distributed.sizes import repartition_if_small
from schoolsignal.llm.batches import configure_for_texts

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return configure_for_texts(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` columns of the documents table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repartition_if_small(docs, "doc_id")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
