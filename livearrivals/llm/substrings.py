"""Removal of long passages that an earlier document already holds.

A difference cover modulo a period m is a set of residues whose differences
reach every residue. Hashes are taken only of short windows (anchors) that start
at covered positions; still, any two equal passages of at least the anchor
length plus m - 1 words share an anchor that starts at a covered position in
both. Anchors found in more than one document point to the regions in which
full windows are then compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livearrivals.llm.columns import id_and_text, map_batches, utf8
from livearrivals.llm.rolling import BASES, Powers, text_hashes, window_hashes
from livearrivals.sources.tables import read_table

PERIOD = 21
#: A perfect difference set modulo 21: each residue but 0 is the difference of one ordered pair.
COVER = (0, 1, 4, 14, 16)
NO_ID = (1 << 63) - 1


class _Windows:
    """Anchor and window hashes of texts from those of their words."""

    def __init__(self, window_words: int):
        self.window, self.anchor = window_words, window_words - PERIOD + 1
        self.powers = [Powers(b) for b in BASES]

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Covered start positions and the anchor hashes there."""
        starts = max(0, len(hashes) - self.anchor + 1)
        at = (np.arange(0, starts, PERIOD)[:, None] + np.array(COVER)).ravel()
        at = at[: np.searchsorted(at, starts)]
        return at, window_hashes(hashes, self.anchor, self.powers[0], at)

    def full(self, hashes: np.ndarray) -> np.ndarray:
        """Two independent hashes of each full window, of 64 and 32 bits, as one array of records."""
        mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(BASES[1])
        pair = np.empty(max(0, len(hashes) - self.window + 1), dtype=[("h1", "<i8"), ("h2", "<i4")])
        pair["h1"] = window_hashes(hashes, self.window, self.powers[0]).view(np.int64)
        pair["h2"] = (window_hashes(mixed, self.window, self.powers[1]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return pair

    def near(self, hashes: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Start positions of the full windows that hold a shared anchor."""
        at, found = self.anchors(hashes)
        starts = max(0, len(hashes) - self.window + 1)
        edges = np.zeros(len(hashes) + 2, np.int64)
        hit = at[np.isin(found, shared)]
        np.add.at(edges, np.maximum(hit - PERIOD + 1, 0), 1)
        np.add.at(edges, hit + 1, -1)
        return np.flatnonzero(np.cumsum(edges)[:starts] > 0)


def repeated_windows(docs: DataFrame, window_words: int) -> DataFrame:
    """(doc_id, h1): the first hash of each document's windows that also start in a document with a smaller id.

    Both hashes decide whether windows are equal; one tells the windows of a document apart.

    ``docs`` has a doc_id that is never null and a text. ``window_words`` is over 21.
    """

    windows = _Windows(window_words)

    def sample(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(windows.anchors(hashes)[1]) for hashes in text_hashes(utf8(batch["text"]))]
        ids = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in found])
        return pa.record_batch({"anchor": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64), "doc_id": ids})

    anchors = map_batches(docs, sample, "anchor long, doc_id long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    hits = anchors.join(shared.where("low < high").select("anchor"), "anchor")
    regions = hits.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for hashes, anchors in zip(text_hashes(utf8(batch["text"])), batch["anchors"], strict=True):
            at = windows.near(hashes, anchors.values.to_numpy().view(np.uint64))
            found.append(np.unique(windows.full(hashes)[at]))
        ids = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in found])
        rows = np.concatenate(found) if found else np.zeros(0, dtype=[("h1", "<i8"), ("h2", "<i4")])
        return pa.record_batch({"doc_id": ids, "h1": np.ascontiguousarray(rows["h1"]), "h2": np.ascontiguousarray(rows["h2"])})

    full = map_batches(docs.join(regions, "doc_id"), extend, "doc_id long, h1 long, h2 int")
    first = full.groupBy("h1", "h2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return full.join(first, ["h1", "h2"]).where("doc_id > low").select("doc_id", "h1")


def text_key() -> Column:
    """Two hashes that tell whole texts apart."""
    return F.struct(F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))


def later_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, copies): keys of the texts under an id that a row with a smaller id has too."""
    keys = docs.select("doc_id", text_key().alias("key"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return keys.join(first, "key").where("doc_id > low").groupBy("doc_id").agg(F.collect_set("key").alias("copies"))


def remove_repeats(docs: DataFrame, window_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, kept): the words of each text that no repeated window covers, joined by single spaces.

    A word goes if a window of ``window_words`` consecutive words around it also
    starts in a document with a smaller id; windows are judged on the input.
    Null and empty texts have no words; texts shorter than a window keep all.
    Rows with one id don't count as earlier than each other; rows without an id
    count as later than all others. An empty table gives no rows.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    # Rows may share an id, so its copies are told by their text; joined on the id alone, texts are dealt out once.
    copied = F.coalesce(F.array_contains("copies", text_key()), F.lit(False))
    docs = docs.join(later_copies(docs), "doc_id", "left").select("doc_id", "text", copied.alias("copied"))
    repeats = repeated_windows(docs.where("not copied").drop("copied"), window_words).groupBy("doc_id").agg(F.collect_set("h1").alias("repeats"))

    windows = _Windows(window_words)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, kept = [], []
        hashed = text_hashes(utf8(batch["text"].filter(batch["repeats"].is_valid())))
        for text, copied, repeats in zip(utf8(batch["text"]), batch["copied"].to_pylist(), batch["repeats"], strict=True):
            hashes = next(hashed) if repeats.is_valid else None
            words = text.split()
            counts.append(len(words))
            if copied and len(words) >= window_words:
                kept.append(b"")
                continue
            if hashes is None or len(words) < window_words:
                kept.append(b" ".join(words))
                continue
            starts = np.isin(windows.full(hashes)["h1"], repeats.values.to_numpy())
            edges = np.zeros(len(words) + 1, np.int64)
            edges[: len(starts)] += starts
            edges[window_words:] -= starts
            kept.append(b" ".join(compress(words, (np.cumsum(edges)[:-1] == 0).tolist())))
        return pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(counts, pa.int64()),
                                "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    done = map_batches(docs.join(repeats, "doc_id", "left"), cut, "doc_id long, n_words long, kept string")
    return done.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages that earlier documents hold: word counts and a digest."""
    done = remove_repeats(read_table(spark, tables_dir, "documents"), window_words=50)
    n_kept = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.translate("kept", " ", "")) + 1)
    return done.select("doc_id", "n_words", (F.col("n_words") - n_kept).cast("long").alias("n_removed"),
                       F.sha2(F.col("kept"), 256).alias("kept_sha256"))
