"""A text corpus made ready for training, in stages that each write their result.

Toxic documents go, one document of each group of near-duplicates stays, documents
that hold benchmark items go, secrets are blotted out, and what is left is encoded
to token ids. Each stage reads all that the one before kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livearrivals.llm import decontaminate, secrets, simhash, toxicity, word_bpe
from livearrivals.session import run_dir
from livearrivals.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.trained(toxicity.training_sample(docs, read_table(spark, tables_dir, "labels")))
    return toxicity.score(docs, model).where(F.col("score") < toxicity.TOXIC_FROM).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; rows repeated in full stay once."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontaminate.benchmark_items(read_table(spark, tables_dir, "benchmark"))
    return decontaminate.find_items(docs, items).where(F.size("held") == 0).select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and their length counted anew."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, tokens) of every document; the vocabulary comes from the folder $TOKENIZER_DIR."""
    return word_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is a Parquet table in the shared folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
