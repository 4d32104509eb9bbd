"""Near-duplicate documents by SimHash, with ring-shaped pigeonhole filtering.

Each text is reduced to a 64-bit fingerprint. Two fingerprints that differ in at
most k bits, cut into k + 1 segments laid out as a ring, must have a start
segment from which every chain of l segments holds at most l - 1 differing
bits. The first two links of that chain become a join key (one segment equal, the
next one equal but for at most one bit), the third is checked before the full
distance, so few pairs reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livearrivals.llm.columns import checkpointed, id_and_text, map_batches, utf8
from livearrivals.llm.components import connected_components
from livearrivals.sources.tables import read_table

HASH_SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased word shingles of a UTF-8 text, as an unsigned number.

    Repeated shingles count each time; a text with fewer words than a shingle is
    one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) for every row; fp holds the 64 bits as a signed long. Null text counts as empty."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        fps = np.array([fingerprint(t, shingle_words) for t in utf8(batch["text"])], np.uint64)
        return pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(fps.view(np.int64))})

    return map_batches(id_and_text(docs, id_col, text_col), work, "doc_id long, fp long")


def close_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b), a < b, of different values of ``fp`` with at most ``max_bits`` (1 to 7) differing bits."""
    cuts = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    widths = [b - a for a, b in zip(cuts, cuts[1:], strict=False)]

    def segment(fp: Column, i: int) -> Column:
        i %= len(widths)
        return F.shiftrightunsigned(fp, cuts[i]).bitwiseAND(F.lit((1 << widths[i]) - 1))

    def two(fp: Column, i: int) -> Column:
        return F.shiftleft(segment(fp, i), widths[(i + 1) % len(widths)]).bitwiseOR(segment(fp, i + 1))

    fp = F.col("fp")
    starts = range(len(widths))
    stored = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), two(fp, i).alias("key")) for i in starts]))
    probes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), two(fp, i).bitwiseXOR(F.lit(flip)).alias("key"))
        for i in starts for flip in (0, *(1 << bit for bit in range(widths[(i + 1) % len(widths)])))
    ]))
    left = fps.select(fp.alias("a"), stored.alias("k")).select("a", "k.i", "k.key")
    right = fps.select(fp.alias("b"), probes.alias("k")).select("b", "k.i", "k.key")
    differs = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in starts:
        three = sum((F.bit_count(segment(differs, i + j)) for j in range(min(3, len(widths)))), F.lit(0))
        chain = chain | ((left["i"] == i) & (three <= 2 if len(widths) > 2 else F.lit(True)))
    near = (left["i"] == right["i"]) & (left["key"] == right["key"]) & (F.col("a") < F.col("b"))
    # Spark judges a side by its size before the keys multiply it, and would broadcast it through the driver.
    return left.hint("merge").join(right, near & chain & (F.bit_count(differs) <= max_bits)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    component_id is the smallest doc_id reachable over links between
    fingerprints at most ``max_bits`` apart, itself included. Rows with equal
    fingerprints (exact copies, repeated rows, all empty or null texts) are
    joined without forming pairs. A null doc_id never names a component; a
    component of such rows only has component_id null. An empty table gives no rows.
    All joins shuffle both sides, so that no table of fingerprints passes through the driver.
    """
    fps = checkpointed(docs.sparkSession, fingerprints(docs, shingle_words, id_col, text_col))
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = connected_components(close_pairs(distinct.select("fp"), max_bits))
    members = distinct.join(linked.hint("merge"), F.col("fp") == F.col("node"), "left")
    members = members.select("fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return fps.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
