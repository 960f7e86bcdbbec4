"""The text operators applied to a folder of corpus tables, each to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paysplit.llm.collocations import collocations
from paysplit.llm.decontamination import contaminated_passages
from paysplit.llm.line_runs import drop_repeated_runs
from paysplit.llm.main_text import main_text
from paysplit.llm.near_duplicates import near_duplicates
from paysplit.llm.packing import pack_documents
from paysplit.llm.passages import repeated_passages
from paysplit.llm.repeated_bytes import remove_repeated_bytes
from paysplit.llm.repetition import repetition_rules
from paysplit.llm.secrets import find_secrets, labelled_strings, train
from paysplit.llm.sharding import assign_shards
from paysplit.llm.token_alignment import align_tokens


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures of every document and whether the quality rules keep it."""
    return repetition_rules(_documents(spark, folder))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 equal shards."""
    return assign_shards(_documents(spark, folder))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, replaced words tolerated."""
    return contaminated_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents after runs of lines that occur earlier were removed."""
    return drop_repeated_runs(_documents(spark, folder)).select("doc_id", "removed_lines", "text")


def fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that repeat across documents, edits tolerated."""
    return repeated_passages(_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by known form and by a character model trained on the corpus."""
    documents = _documents(spark, folder)
    return find_secrets(documents, train(labelled_strings(documents)))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur more than once."""
    return remove_repeated_bytes(_documents(spark, folder)).drop("removed")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of several lengths."""
    return pack_documents(_documents(spark, folder))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words in each language of the documents."""
    return collocations(_documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary from ``TOKENIZER_DIR`` cut every document."""
    models = os.environ["TOKENIZER_DIR"]
    return align_tokens(_documents(spark, folder), f"{models}/byte_bpe_50k.json", f"{models}/piece_bpe_32k.model")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
