"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept. `run` writes every stage's result
to the cluster's shared folder and reads it back, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import language, mixing, near_copies, packing, quality, tokens
from marketlake.llm.queries import SEQUENCE_TOKENS, table
from marketlake.llm.tables import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely (below 0.3) to be good text."""
    good = quality.scorer(quality.train(docs, table(spark, sf_dir, "labels")))
    return docs.where(good("text") >= 0.3)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and those far from every language in `lang`."""
    identified = language.identifier(language.train(docs))
    return docs.where(identified("text")["near"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by id and text together, so null ids and different texts under one id
    each keep their own fate. Of rows that repeat both, one stays.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    kept = near_copies.near_copies(docs.select(row.alias("doc_id"), "text")).where("doc_id = class_id").groupBy("doc_id").count()
    kept = written(kept.withColumnRenamed("doc_id", "kept"), "kept")
    once, more = kept.where("count = 1"), kept.where("count > 1")
    single = docs.join(once, row == once["kept"], "left_semi")
    repeated = docs.join(more, row == more["kept"], "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tone large sources down, repeat small ones, and shuffle."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack(docs, tokens.tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near copies", one_of_each_group),
    ("mixing", balanced_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
