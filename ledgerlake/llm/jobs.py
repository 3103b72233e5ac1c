"""Corpus jobs over the tables of a folder: ``job(spark, tables_dir)`` returns a DataFrame.

``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``. Vocabularies
are read from the folder that ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.html_text import extract_text
from ledgerlake.llm.inner_products import top_inner_products
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_copies import near_copy_groups
from ledgerlake.llm.phrases import collocations
from ledgerlake.llm.prefix_hashes import compare_with_next
from ledgerlake.llm.quality import learn_quality, score_quality
from ledgerlake.llm.secrets import scan_secrets
from ledgerlake.llm.sentence_pieces import encode_and_decode
from ledgerlake.llm.spelling import spelling_variants
from ledgerlake.llm.token_counts import count_tokens
from ledgerlake.llm.token_files import read_token_files, write_token_files
from ledgerlake.llm.toxicity import learn, score_toxicity
from ledgerlake.session import fresh_dir

#: One label in three, by a checksum of the id, is kept for judging the toxicity model.
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"
#: One label in four is kept for judging the quality model.
QUALITY_HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"

#: The tree of the corpus and its target weights: the main crawl is a domain of its own, and languages
#: other than English weigh more than their share of documents.
MIX_LEVELS = {"domain": "if(source = 'src0', 'crawl', 'curated')", "lang": "lang", "source": "source"}
MIX_WEIGHTS = {
    "crawl": 1.0, "crawl/en": 6.0, "crawl/de": 2.0, "crawl/fr": 2.0, "crawl/es": 2.0,
    "curated": 2.0, "curated/en": 6.0, "curated/de": 2.0, "curated/fr": 2.0, "curated/es": 2.0,
}


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a model trained on two thirds of the labels."""
    docs = table(spark, tables_dir, "documents")
    model = learn(docs, table(spark, tables_dir, "labels"), ~F.expr(HELD_OUT))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(table(spark, tables_dir, "pages"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-copies."""
    groups = near_copy_groups(table(spark, tables_dir, "documents"), words_per_shingle=4, bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and decoded from them again."""
    return encode_and_decode(table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix to target weights, with the epoch each row belongs to."""
    mixed = mix_sources(table(spark, tables_dir, "documents"), MIX_LEVELS, MIX_WEIGHTS, epochs=2, seed=1)
    return mixed.select("doc_id", "lang", "source", "epoch")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token files; where each document lies in them, and its checksum."""
    path = fresh_dir(spark, "token_files")
    write_token_files(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the next document's start as ending."""
    return compare_with_next(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return top_inner_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, by a model trained on three quarters of the labels."""
    docs = table(spark, tables_dir, "documents")
    model = learn_quality(docs, table(spark, tables_dir, "labels"), ~F.expr(QUALITY_HELD_OUT))
    scored = score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(F.expr(QUALITY_HELD_OUT), F.lit(False)).alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words per language that hold together most."""
    return collocations(table(spark, tables_dir, "documents"), longest=3, least=10, top=2000, covered=50)


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every longer word with the commoner spelling it is a variant of, one (document, word) pair in 31 having lost a letter."""
    return spelling_variants(table(spark, tables_dir, "documents"), shortest=7, times=10, damaged=31)
