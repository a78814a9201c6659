"""The corpus jobs over a folder of tables, each with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import alignment, histogram_packing, html, language, mixing, near_copies, near_vectors, packing, quality, tokens, toxicity, training

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document's text? Fitted to labelled documents outside the held-out fifth."""
    docs, held_out = table(spark, tables_dir, "documents"), training.in_fold("doc_id", 5, 0)
    good = quality.scorer(quality.train(docs, table(spark, tables_dir, "labels").where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), good("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens has each document, and does it exceed a context of 1,024?"""
    counted = tokens.token_counter(tokens.tokenizer_path("byte_bpe_50k.json"))
    docs = table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), counted("text").alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > 1024)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, without menus, adverts, comments and markup."""
    found = html.main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each document in? Learned from documents outside the held-out quarter."""
    docs, held_out = table(spark, tables_dir, "documents"), training.in_fold("doc_id", 4, 2)
    identified = language.identifier(language.train(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), identified("text").alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings of one label nearly coincide, and which one of each group to keep?"""
    return near_vectors.linked_vectors(table(spark, tables_dir, "embeddings"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with large sources toned down and small ones repeated, shuffled as a whole."""
    return mixing.mix(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document's tokens go in training sequences of 2,048 tokens?"""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokens.tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic is each document, and which labelled examples say so?"""
    docs, held_out = table(spark, tables_dir, "documents"), training.in_fold("doc_id", 5, 0)
    scored = toxicity.scorer(toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), scored("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share at least 0.8 of their runs of five words, and in which groups?"""
    return near_copies.near_copies(table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well do the tokens of a byte-level and a piece vocabulary match in each document?"""
    return alignment.align(table(spark, tables_dir, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"), tokens.tokenizer_path("piece_bpe_32k.model"))


def fewest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document's tokens go in as few training sequences of 4,096 tokens as possible?"""
    pieces = histogram_packing.pack(table(spark, tables_dir, "documents"), tokens.tokenizer_path("word_bpe_49k.json"), 4096)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
