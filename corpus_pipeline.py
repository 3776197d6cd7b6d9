"""From raw documents to token ids for training, in five stages.

Each stage gets the documents that the one before it kept and returns those that go on;
the last returns token ids. :func:`run` stores what each stage keeps, so that a stage starts
from files whatever happened before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.bpe import encode_and_verify
from loginlens.llm.exact_dedup import DigestIndex, distinct_documents
from loginlens.llm.language import identify_language, learn_profiles
from loginlens.llm.mixing import mixed_documents
from loginlens.llm.near_copies import without_near_copies
from loginlens.llm.vocabulary import tokenizer_file
from loginlens.sources.store import default_store_root

NEAR_COPY_SHINGLE = 5
NEAR_COPY_SIMILARITY = 80
TOKENIZER = "byte_bpe_50k.json"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the one found in its text. Documents without any
    letters have none and go."""
    found = identify_language("text", learn_profiles(docs))
    named = docs.select(F.struct("*").alias("doc"), found.alias("found")).where("found.has_letters")
    known = F.when(F.col("found.lang") != "und", F.col("found.lang")).otherwise(F.col("doc.lang"))
    return named.select(*[known.alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return distinct_documents(docs, DigestIndex(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar word sequences."""
    return without_near_copies(docs, NEAR_COPY_SHINGLE, NEAR_COPY_SIMILARITY)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its share, some of them more than once."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    found = encode_and_verify("text", tokenizer_file(TOKENIZER)).alias("found")
    return docs.select("doc_id", "lang", "source", found).select(
        "doc_id", "lang", "source", F.size("found.ids").alias("n_tokens"), "found.ids", "found.intact")


STAGES = [
    ("language", identify_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    folder = default_store_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
