"""From raw documents to token ids: clean, deduplicate, redact, mix and encode.

Every stage takes the documents that the one before kept, as written to Parquet, and returns those it
keeps; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.jobs import HELD_OUT, MIX_LEVELS, MIX_WEIGHTS, table, vocabulary
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_copies import keep_one_of_each_group
from ledgerlake.llm.secrets import redact_secrets
from ledgerlake.llm.sentence_pieces import encode_and_decode
from ledgerlake.llm.storage import stored
from ledgerlake.llm.toxicity import drop_toxic, learn


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, learn(docs, table(spark, tables_dir, "labels"), ~F.expr(HELD_OUT)))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return keep_one_of_each_group(docs, words_per_shingle=4, bits=4)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of a mix to target weights; one that is part of two epochs comes twice."""
    return mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, epochs=2, seed=1).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and its text decoded from them."""
    return encode_and_decode(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", toxicity),
    ("near-copies", near_copies),
    ("secrets", secrets),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
