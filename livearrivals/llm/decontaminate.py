"""Training documents that hold benchmark items, found by BM25 and verified by overlap.

The test items form an inverted index: per word, the items that hold it with
their BM25 weights, grouped in blocks of items with the largest weight of each
block. Long items are indexed as overlapping pieces, each short enough to lie
whole in a passage. Every passage of every document is a query. Block-max bounds
decide which blocks can still reach the threshold; only those are scored in full.
Each retrieved item is then compared with the whole document: both its question
and its answer must recur there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livearrivals.llm.columns import Shared, map_batches, plain_words, utf8
from livearrivals.sources.tables import read_table

K1, B = 1.2, 0.75
PIECES_PER_BLOCK = 4
#: Pieces of items indexed at once, about; more take further passes over the documents.
PIECES_PER_INDEX = 2_000


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Word n-grams; a shorter sequence is one shingle, no words have none."""
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size)), strict=False)) if size else set()


def pieces(words: list[bytes], size: int) -> list[list[bytes]]:
    """``words`` in pieces of ``size`` that overlap by half or more; the last one ends with them."""
    last = max(0, len(words) - size)
    return [words[at : at + size] for at in (*range(0, last, max(1, size // 2)), last)]


#: What is said of each item that a document holds.
HELD = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


class ItemIndex:
    """Inverted index of the pieces of test items, with weights divided by the score of the piece for itself."""

    def __init__(self, items: list[tuple[int, str, str]], passage_words: int, shingle_words: int):
        self.items = []
        texts, owners = [], []
        held_by: Counter[bytes] = Counter()
        for item_id, question, answer in items:
            parts = [plain_words((x or "").encode()) for x in (question, answer)]
            words = parts[0] + parts[1]
            if not words:
                continue
            self.items.append((item_id, [shingles(p, shingle_words) for p in parts]))
            held_by.update(set(words))
            cut = pieces(words, passage_words // 2)
            owners += [len(self.items) - 1] * len(cut)
            texts += cut
        self.owners = np.array(owners, np.int64)
        n, mean = len(self.items), sum(map(len, texts)) / max(1, len(texts))
        postings: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for i, words in enumerate(texts):
            length = K1 * (1 - B + B * len(words) / mean)
            weights = {w: math.log(1 + (n - held_by[w] + 0.5) / (held_by[w] + 0.5)) * tf * (K1 + 1) / (tf + length)
                       for w, tf in Counter(words).items()}
            total = sum(weights.values())
            for w, x in weights.items():
                postings[w].append((i, x / total))
        self.number = {w: k for k, w in enumerate(postings)}
        self.postings = [(np.array([i for i, _ in p]), np.array([x for _, x in p])) for p in postings.values()]
        self.block_max = np.zeros((len(postings) + 1, -(-len(texts) // PIECES_PER_BLOCK)), np.float32)
        for k, (at, weights) in enumerate(self.postings):
            np.maximum.at(self.block_max[k], at // PIECES_PER_BLOCK, weights)

    def retrieve(self, words: list[bytes], passage_words: int, threshold: float) -> dict[int, float]:
        """Best passage score of each item that reaches ``threshold`` in some passage; passages overlap by half."""
        if not self.items:
            return {}
        missing = len(self.postings)
        terms = np.fromiter(map(self.number.get, words, repeat(missing)), np.int64, len(words))
        at = np.flatnonzero(terms != missing)
        terms = terms[at]
        best: dict[int, float] = {}
        step = passage_words // 2
        edges = np.searchsorted(at, np.arange(0, len(words) + 2 * step, step)).tolist()
        for first, end in zip(edges, edges[2:] or edges[1:], strict=False):
            inside = np.sort(terms[first:end])
            inside = inside[np.diff(inside, prepend=-1) > 0]
            bounds = self.block_max[inside]
            blocks = bounds.sum(axis=0) >= threshold - 1e-4
            if not blocks.any():
                continue
            scores = np.zeros(len(self.owners))
            for k in inside[bounds[:, blocks].max(axis=1) > 0].tolist():
                held, weights = self.postings[k]
                scores[held] += weights
            for i in np.flatnonzero((scores >= threshold - 1e-9) & blocks[np.arange(len(scores)) // PIECES_PER_BLOCK]).tolist():
                item = int(self.owners[i])
                best[item] = max(best.get(item, 0.0), float(scores[i]))
        return best

    def held(self, words: list[bytes], passage_words: int, threshold: float, overlap: float) -> list[dict[str, float]]:
        """The retrieved items whose question and answer both recur in ``words``."""
        out = []
        found: dict[int, set] = {}
        for i, score in sorted(self.retrieve(words, passage_words, threshold).items()):
            item_id, parts = self.items[i]
            shares = []
            for part in parts:
                size = len(next(iter(part), ()))
                if size not in found:
                    found[size] = shingles(words, size)
                shares.append(len(part & found[size]) / len(part) if part else 1.0)
            if min(shares) >= overlap:
                out.append({"item_id": item_id, "score": score, "question_overlap": shares[0], "answer_overlap": shares[1]})
        return out


def find_items(docs: DataFrame, items: DataFrame, passage_words: int = 128, threshold: float = 0.5, overlap: float = 0.8,
               shingle_words: int = 5, text_col: str = "text") -> DataFrame:
    """(row, held): each row of ``docs`` whole, and the benchmark items that its text holds.

    ``items`` has item_id, question and answer; held lists item_id, score,
    question_overlap and answer_overlap. A passage's score is the share of an item's
    BM25 weight that its words cover; of items longer than half a passage, it is the
    best share of any of their pieces. Both overlaps are the share of the part's word shingles
    that the document holds and must reach ``overlap``; an empty part is held by every
    document. Items without words, and null or empty texts, match nothing.
    """
    columns = docs.columns
    docs = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text_col].cast("string").alias("text"),
                       F.array().cast(HELD).alias("held"))
    n_words = F.size(F.split(F.concat_ws(" ", "question", "answer"), r"[\s\p{Punct}]+"))
    n_pieces = items.agg(F.sum(F.greatest(F.lit(1), F.ceil(n_words / max(1, passage_words // 4)) - 1))).first()[0] or 0
    n = max(1, -(-n_pieces // PIECES_PER_INDEX))
    shard = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(n))
    for k in range(n):
        rows = items.where(shard == k).select("item_id", "question", "answer").distinct().orderBy("item_id", "question", "answer").collect()
        index = Shared(docs.sparkSession, ItemIndex([tuple(r) for r in rows], passage_words, shingle_words))

        def work(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            found = [before + index.value.held(plain_words(text), passage_words, threshold, overlap)
                     for text, before in zip(utf8(batch["text"]), batch["held"].to_pylist(), strict=True)]
            return pa.record_batch({"row": batch["row"], "text": batch["text"], "held": pa.array(found, batch["held"].type)})

        docs = map_batches(docs, work, docs.schema)
    return docs.select("row", "held")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) from items held as one text: the last sentence or line is the answer."""
    text = F.trim(F.regexp_replace("text", r"\s+$", ""))
    answer = F.regexp_extract(text, r"(?s)(?:\n|[.!?]\s)\s*([^\n.!?]*[.!?]*)$", 1)
    question = F.expr("substring(trimmed, 1, length(trimmed) - length(answer))")
    return benchmark.select(F.col("item_id").cast("long"), text.alias("trimmed"), answer.alias("answer")).select(
        "item_id", question.alias("question"), "answer")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its score and its overlaps."""
    items = benchmark_items(read_table(spark, tables_dir, "benchmark"))
    found = find_items(read_table(spark, tables_dir, "documents").select("doc_id", "text"), items)
    return found.select("row.doc_id", F.explode("held").alias("item")).select("doc_id", "item.*")
