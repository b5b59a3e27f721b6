"""Exact search for the vectors with the highest inner products, pruned by vector length.

Vectors are dealt into stripes of bounded size, and each block of queries visits every stripe.
Inside a stripe, vectors lie in buckets of similar length, longest first.  The score a query must
still beat, divided by its own length and the bucket's greatest, is the cosine that a vector of the
bucket has to reach.  Above 1 the bucket is skipped; a high cosine prunes by the query's strongest
coordinate, a low one by length alone.  What remains is multiplied out exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET = 512
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Ids and packed components ``floor(scale * x)``; vectors that are null or hold a null or non-finite value are out."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for key, vector in zip(batch.column("id"), batch.column("vector")):
                if vector.is_valid and not vector.values.null_count:
                    x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(x).all():
                        ids.append(key.as_py())
                        packed.append(np.floor(scale * x).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["id", "packed"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(pack, "id long, packed binary")


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as integers, by floating point where that is exact."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class Best:
    """The ``k`` best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, n: int, k: int) -> None:
        self.scores = np.full((n, k), np.iinfo(np.int64).min)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def bar(self) -> np.ndarray:
        """The score that a further vector must reach, minus infinity while places are free."""
        last = self.scores[:, -1]
        return np.where(self.ids[:, -1] == np.iinfo(np.int64).max, -np.inf, last.astype(np.float64))

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer every column of ``scores`` to the queries ``rows``; places that don't exist have the largest id."""
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], ids], axis=1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def search_stripe(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Best:
    """The best vectors of one stripe for each query, the query's own row left out."""
    best = Best(len(queries), k)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    own = np.maximum(np.linalg.norm(queries, axis=1), 1e-300)
    slack = 1 - 1e-9
    for start in range(0, len(ids), BUCKET):
        part, part_ids, part_lengths = vectors[start : start + BUCKET], ids[start : start + BUCKET], lengths[start : start + BUCKET]
        longest = max(part_lengths[0], 1e-300)
        bar = best.bar()
        cosine = np.where(bar > 0, bar * slack / own / longest, -1.0)
        open_ = np.flatnonzero(cosine <= 1)
        if not len(open_):
            continue
        keep = np.ones((len(open_), len(part)), dtype=bool)
        by_length = cosine[open_] > 0
        keep[by_length] = part_lengths >= (bar[open_[by_length]] * slack / own[open_[by_length]])[:, None]
        steep = np.flatnonzero(cosine[open_] > 0.9)
        if len(steep):
            rows = open_[steep]
            strongest = np.abs(queries[rows]).argmax(axis=1)
            q = queries[rows, strongest] / own[rows]
            least = np.abs(q) * cosine[rows] - np.sqrt((1 - cosine[rows] ** 2) * np.maximum(0, 1 - q**2)) - 1e-9
            x = part[:, strongest].T * np.sign(q)[:, None] / np.maximum(part_lengths, 1e-300)
            keep[steep] &= x >= least[:, None]
        used = np.flatnonzero(keep.any(axis=0))
        if len(used):
            scores = products(queries[open_], part[used])
            offered = keep[:, used] & (part_ids[used] != query_ids[open_][:, None])
            named = np.where(offered, part_ids[used], np.iinfo(np.int64).max)
            best.add(open_, np.where(offered, scores, np.iinfo(np.int64).min), named)
    return best


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    scale: int = 64,
    block: int = 4096,
) -> DataFrame:
    """For each query, the ``k`` rows of ``vectors`` with the highest integer inner products.

    Components are taken as ``floor(scale * x)``.  Both tables have ``id_col`` (integer) and
    ``vector_col``; a row is never its own answer.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, and a query has fewer rows where fewer vectors exist.
    Null vectors and those with a null or non-finite component take no part, and vectors of different
    dimension never meet.  ``block`` bounds the queries and vectors of one task.  An id that is
    repeated counts as several vectors.
    """
    base = whole_vectors(vectors, id_col, vector_col, scale)
    asked = whole_vectors(queries, id_col, vector_col, scale)
    size = F.octet_length("packed").alias("size")
    stripes = max(1, math.ceil(vectors.count() / block))
    blocks = max(1, math.ceil(queries.count() / block))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    left = asked.select("id", "packed", size, dealt(blocks).alias("block"), every(stripes, "stripe"))
    right = base.select("id", "packed", size, dealt(stripes).alias("stripe"), every(blocks, "block"))
    keys = ["size", "block", "stripe"]

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty or not len(a["packed"].iloc[0]):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        query_ids = a["id"].to_numpy()
        x, y = (np.frombuffer(b"".join(t["packed"]), dtype=np.float64).reshape(len(t), -1) for t in (a, b))
        best = search_stripe(query_ids, x, b["id"].to_numpy(), y, k)
        found = pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": best.ids.ravel(), "score": best.scores.ravel()})
        return found[found["vec_id"] != np.iinfo(np.int64).max]

    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
