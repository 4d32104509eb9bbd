"""Exact top-k vector search with bounds from segment statistics.

A vector cut into segments is summarised by each segment's mean and deviation.
By the Cauchy-Schwarz inequality these bound the distance of two vectors from
below, and so their inner product from above; more segments give a closer bound.
Blocks of queries meet blocks of vectors, bounds are taken from one segment to
many, and exact products are computed for the vectors that survive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livearrivals.llm.columns import map_batches
from livearrivals.sources.tables import read_table

SEGMENTS = (1, 4, 16)
QUERIES_AT_ONCE = 128
#: Vectors that a group of blocks holds on average; queries are sent once to each group.
VECTORS_PER_GROUP = 50_000
EXACT = 2.0**53


def whole_components(values: np.ndarray, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down; exact in double precision."""
    return np.floor(values.astype(np.float64) * scale)


def pack(vectors: DataFrame, scale: float) -> DataFrame:
    """Blocks of vectors of one length: (dims, ids, matrix). Null and non-finite vectors are left out."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for key, value in zip(batch["id"].to_pylist(), batch["vector"], strict=True):
            if key is None or not value.is_valid or value.values.null_count or not len(value.values):
                continue
            x = whole_components(value.values.to_numpy(), scale)
            if np.isfinite(x).all():
                ids, found = rows.setdefault(len(x), ([], []))
                ids.append(key)
                found.append(x)
        return pa.record_batch({
            "dims": pa.array(list(rows), pa.int32()),
            "ids": pa.array([np.array(ids, np.int64).tobytes() for ids, _ in rows.values()], pa.binary()),
            "matrix": pa.array([np.stack(found).tobytes() for _, found in rows.values()], pa.binary()),
        })

    return map_batches(vectors, work, "dims int, ids binary, matrix binary")


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per vector, the scaled means and the deviations of its segments; products of these bound inner products."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    return np.stack([m * p.shape[1] ** 0.5 for m, p in zip(means, parts, strict=True)]
                    + [np.linalg.norm(p - m[:, None], axis=1) for m, p in zip(means, parts, strict=True)], axis=1)


def products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond 64 bits they stay at the limit."""
    largest = np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1]
    if largest < EXACT:
        return (q @ x.T).astype(np.int64)
    wide = np.vectorize(int, otypes=[object])
    limit = np.iinfo(np.int64)
    return np.clip(wide(q) @ wide(x).T, int(limit.min), int(limit.max)).astype(np.int64)


def best_in_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query ids, vector ids, scores) of each query's k best vectors of a block, the query's own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    levels = [statistics(x, s) for s in SEGMENTS]
    lowest = np.iinfo(np.int64).min
    for at in range(0, len(q), QUERIES_AT_ONCE):
        rows, names = q[at : at + QUERIES_AT_ONCE], q_ids[at : at + QUERIES_AT_ONCE]
        left = np.arange(len(x))
        floor = None
        for segments, level in zip(SEGMENTS, levels, strict=True):
            bound = statistics(rows, segments) @ level[left].T
            if floor is None:  # the k-th best of a few promising vectors is a floor for the k-th best of all
                first = np.unique(np.argpartition(-bound, min(2 * k, len(left) - 1), axis=1)[:, : 2 * k])
                scores = np.where(names[:, None] == ids[first], lowest, products(rows, x[first]))
                floor = np.sort(scores, axis=1)[:, -k].astype(np.float64) if len(first) >= k else np.full(len(rows), -np.inf)
            slack = 1e-9 * (np.abs(bound) + np.abs(floor[:, None]).clip(max=1e300)) + 1e-6
            left = left[(bound + slack >= floor[:, None]).any(axis=0)]
        scores = np.where(names[:, None] == ids[left], lowest, products(rows, x[left]))
        own = names[:, None] == ids[left]
        kth = np.sort(np.partition(scores, -k, axis=1)[:, -k:], axis=1)[:, 0] if len(left) > k else np.full(len(rows), lowest)
        r, c = np.nonzero((scores >= kth[:, None]) & ~own)
        order = np.lexsort((c, ~scores[r, c], r))
        r, c = r[order], c[order]
        place = np.arange(len(r)) - np.searchsorted(r, r)
        r, c = r[place < k], c[place < k]
        yield names[r], ids[left][c], scores[r, c]


def top_products(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 256.0) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products over all ``vectors``.

    Both inputs have an id and a vector (array of numbers). Components are scaled
    and rounded down first. Ties go to the smaller id; vectors with the query's own
    id take no part, nor do null vectors, those holding nulls or non-finite numbers,
    rows without an id, and vectors of another length. An id repeated among the
    queries counts once, with its smallest vector. A query with fewer than k partners returns them all.
    """
    groups = max(1, -(-vectors.count() // VECTORS_PER_GROUP))
    single = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = pack(single, scale).select("dims", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    stored = pack(vectors, scale).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [np.zeros((3, 0), np.int64)]
        for i in range(batch.num_rows):
            dims = batch["dims"][i].as_py()
            q_ids, ids = (np.frombuffer(batch[c][i].as_buffer(), np.int64) for c in ("q_ids", "ids"))
            q, x = (np.frombuffer(batch[c][i].as_buffer(), np.float64).reshape(-1, dims) for c in ("q_matrix", "matrix"))
            out.extend(np.stack(found) for found in best_in_block(q_ids, q, ids, x, k))
        query, vector, score = np.concatenate(out, axis=1)
        return pa.record_batch({"query_id": query, "vec_id": vector, "score": score})

    found = map_batches(stored.join(asked, ["dims", "part"]), work, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best partners of every 50th embedding among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_products(vectors, vectors.where("id % 50 = 0"), k=5)
