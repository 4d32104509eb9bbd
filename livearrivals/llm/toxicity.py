"""Toxicity scores of whole texts from a network trained on a bounded labelled sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from livearrivals.llm.columns import Shared, map_batches, utf8
from livearrivals.llm.recurrent import GatedNetwork
from livearrivals.sources.tables import read_table

#: Training texts per class at most (label 1, label 0), and their greatest length.
SAMPLE = (600, 1200)
LONGEST = 8000
STEPS = 220
#: One text in so many only calibrates the scores, where that gives enough of each class.
CALIBRATION, LEAST_CALIBRATION = 5, 20
TOXIC_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in three, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame, sizes: tuple[int, int] = SAMPLE) -> list[tuple[bytes, int]]:
    """At most ``sizes`` labelled texts of up to LONGEST characters, the same ones each time.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Documents are drawn by a
    hash of their id from those not held out; null labels are no labels, and of
    contradicting ones the higher holds.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
             for label, size in ((1, sizes[0]), (0, sizes[1]))]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text").between(1, LONGEST))
    found = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    rows = found.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sum(sizes)).select("text", "toxic").collect()
    return [(row["text"].encode(), row["toxic"]) for row in rows]


def trained(sample: list[tuple[bytes, int]]) -> GatedNetwork | float:
    """A network fitted to the sample; without examples of both labels, the one score that all texts get."""
    labels = np.array([label for _, label in sample])
    if len(set(labels.tolist())) < 2:
        return float(labels[0]) if len(labels) else 0.0
    texts = [text for text, _ in sample]
    aside = np.arange(len(texts)) % CALIBRATION == CALIBRATION - 1  # the sample comes in the order of a hash
    if min(np.bincount(labels[aside], minlength=2)) < LEAST_CALIBRATION:
        return GatedNetwork(texts, labels).fit(texts, labels, STEPS)
    fitted, rest = ([t for t, a in zip(texts, aside, strict=True) if a == side] for side in (False, True))
    return GatedNetwork(fitted, labels[~aside]).fit(fitted, labels[~aside], STEPS).calibrate(rest, labels[aside])


def score(docs: DataFrame, model: GatedNetwork | float, text_col: str = "text") -> DataFrame:
    """(row, score): each row of ``docs`` whole, and the probability that its text is toxic.

    All overlapping windows of the whole text are scored and the highest counts.
    Texts that are null, empty or without words score 0.
    """
    shared = Shared(docs.sparkSession, model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.full(batch.num_rows, shared.value) if isinstance(shared.value, float) else shared.value.score(utf8(batch["text"]))
        return pa.record_batch({"row": batch["row"], "score": found})

    row = F.struct(*[docs[c] for c in docs.columns])
    return map_batches(docs.select(row.alias("row"), docs[text_col].cast("string").alias("text")), work,
                       StructType([StructField("row", docs.schema), StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = trained(training_sample(docs, read_table(spark, tables_dir, "labels")))
    scored = score(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
