"""Corpus jobs over a folder of tables: each reads ``<folder>/<table>.parquet`` in full and
returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.bpe import encode_and_decode
from loginlens.llm.exact_dedup import DigestIndex, deduplicate
from loginlens.llm.filter_audit import audit_filters, text_failures
from loginlens.llm.html_text import main_text
from loginlens.llm.language import identify_language, learn_profiles
from loginlens.llm.mixing import mix_sources
from loginlens.llm.near_copies import near_copy_groups
from loginlens.llm.phrases import collocations
from loginlens.llm.pieces import encode_pieces
from loginlens.llm.quality import judge_quality, learn_line_model
from loginlens.llm.rows import slots, split_by_slot
from loginlens.llm.substring_dedup import remove_repeated_passages
from loginlens.llm.token_count import count_tokens
from loginlens.llm.toxicity import learn_toxicity, toxicity_score
from loginlens.llm.vocabulary import tokenizer_file

BYTE_LEVEL_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")


def _fold(folds: int):
    """Which of a number of equal parts of the documents each one is in."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents joined with their labels (``toxic``), as an inner join would.

    Where one id alone has a slot, and one label, bitmaps bring the label to the text. Only the
    texts in slots that several ids or labels share are shuffled."""
    key = F.xxhash64("doc_id").alias("_key")
    docs, labels = docs.where("doc_id IS NOT NULL").select("*", key), labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    ids = docs.select("_key", "doc_id").unionByName(labels.select(key, "doc_id", "toxic"), allowMissingColumns=True)
    found = slots(ids, "_key", "doc_id", "toxic").groupBy("slot").agg(
        (F.min("doc_id") == F.max("doc_id")).alias("alone"), F.count("toxic").alias("labels"), F.max("toxic").alias("toxic"))
    parts, told = [], F.col("alone") & (F.col("labels") == 1) & F.col("toxic").isin(0, 1)
    for toxic in (0, 1):
        own, docs = split_by_slot(docs, "_key", found.where(told & (F.col("toxic") == toxic)))
        parts.append(own.withColumn("toxic", F.lit(toxic).cast(labels.schema["toxic"].dataType)))
    shared, _ = split_by_slot(docs, "_key", found.where((F.col("labels") > 0) & ~told))
    return parts[0].unionByName(parts[1]).unionByName(shared.join(labels, "doc_id")).drop("_key")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, to drop the others."""
    return deduplicate(_documents(spark, tables_dir), DigestIndex(spark))


def _digests(docs: DataFrame, found: Column) -> DataFrame:
    """Size and digests of token ids and of the text that they decode to."""
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digests of every document's token ids and of the text they decode to, to
    verify that a corpus was tokenized without loss."""
    return _digests(_documents(spark, tables_dir), encode_and_decode("text", tokenizer_file(BYTE_LEVEL_BPE)))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for a SentencePiece vocabulary, for models that use one."""
    return _digests(_documents(spark, tables_dir), encode_pieces("text", tokenizer_file(PIECE_BPE)))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order and language, to see which of them
    overlap and which cost good documents."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return audit_filters(_documents(spark, tables_dir), labels, text_failures())


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together, to find names, idioms and
    boilerplate."""
    return collocations(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes from each document, to give sources their weights."""
    return mix_sources(_documents(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy longest-match tokens of every document, to budget training data by tokens."""
    counts = count_tokens("text", tokenizer_file(BYTE_LEVEL_BPE))
    return _documents(spark, tables_dir).select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left of it."""
    left = remove_repeated_passages(_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents, to keep one of each."""
    return near_copy_groups(_documents(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled documents; the
    rest, marked as held out, shows how well it works."""
    docs = _documents(spark, tables_dir).withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", identify_language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether to keep it: not if it is very short or
    repeats itself, nor if the line model finds mostly boilerplate."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = learn_line_model(docs.join(labels, "doc_id"))
    found = docs.select("doc_id", judge_quality("text", model).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("kept")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "content_share")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled documents; the rest,
    marked as held out, shows how well it works."""
    docs = _documents(spark, tables_dir).withColumn("held_out", F.coalesce(_fold(5) == 0, F.lit(False)))
    training = docs.where(~F.col("held_out"))
    language = identify_language("text", learn_profiles(training)).getField("lang")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(_labelled(training, labels), language)
    scored = docs.select("doc_id", "held_out", toxicity_score("text", language, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page, as raw material for documents."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
