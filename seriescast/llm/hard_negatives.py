"""Hard negatives for contrastive training, found by a vertical scan that stops early.

Vectors lie in blocks that hold one column per dimension.  An anchor reads the columns in descending
order of its own components.  After each step the least and greatest value of the dimensions still to
come bound every product from both sides, and the rows that these bounds rule out leave the candidates.
What is left at the end has exact products.  One scan finds each anchor's positives, a second one the
rows of other labels whose products lie in a window below a positive's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seriescast.llm.staging import staged

STEP = 8
EXACT = 2.0**53
BLOCKS = "size int, block int, ids binary, labels array<string>, scores array<array<long>>, columns array<binary>"
Narrow = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_rows(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` of components ``floor(scale * x)``, for rows without null or non-finite parts."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    found = rows.where(F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    return found.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def vertical(rows: DataFrame, values: int) -> DataFrame:
    """Gather rows of equal dimension in blocks of about ``values`` components, one binary column per dimension."""
    total = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    dealt = F.pmod(F.xxhash64("id"), F.lit(math.ceil(total / values) or 1)).cast("int")
    if "scores" not in rows.columns:
        rows = rows.withColumn("scores", F.array().cast("array<long>"))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        columns = np.array(group["vector"].tolist(), dtype=np.int64).reshape(len(group), key[0]).T
        ids = group["id"].to_numpy(dtype=np.int64).tobytes()
        packed = [[*key, ids, group["label"].tolist(), group["scores"].tolist(), [c.tobytes() for c in columns]]]
        return pd.DataFrame(packed, columns=["size", "block", "ids", "labels", "scores", "columns"])

    blocks = rows.select(F.size("vector").alias("size"), dealt.alias("block"), "id", "label", "scores", "vector")
    return staged(blocks.groupBy("size", "block").applyInPandas(pack, BLOCKS), "vertical-blocks")


def scan(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, narrow: Narrow) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that ``narrow`` keeps, with their exact products; it sees bounds from below and above."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * np.stack([columns.min(axis=1, initial=0), columns.max(axis=1, initial=0)])
    below, above = (np.append(np.cumsum(e[order][::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    total = np.zeros(len(rows), dtype=columns.dtype)
    for start in range(0, len(order), STEP):
        read = order[start : start + STEP]
        total = total + anchor[read] @ columns[read[:, None], rows]
        rest = start + len(read)
        keep = narrow(total + below[rest], total + above[rest])
        rows, total = rows[keep], total[keep]
    return rows, total


def at_least_best(k: int) -> Narrow:
    """Keeps the rows that can be among the ``k`` with the highest products."""

    def narrow(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return upper >= (np.partition(lower, -k)[-k] if len(lower) > k else -math.inf)

    return narrow


def best_in_windows(windows: list[tuple[int, int]], k: int) -> Narrow:
    """Keeps the rows that can be among the ``k`` with the highest products within one of the windows."""

    def narrow(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(lower), dtype=bool)
        for low, high in windows:
            sure = lower[(lower >= low) & (upper <= high)]
            bar = np.partition(sure, -k)[-k] if len(sure) >= k else low
            keep |= (upper >= bar) & (lower <= high)
        return keep

    return narrow


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search(anchors: DataFrame, blocks: DataFrame, k: int, window: tuple[int, int] | None = None) -> DataFrame:
    """Every anchor's best ``k`` rows of its own label, or with a ``window`` of other labels for each of its scores.

    Each block of anchors meets each block of vectors of the same dimension; both have bounded size.  The copies of
    the anchors that this takes grow with the square of the tables, so they are shuffled and never broadcast.
    """

    def found(anchor: np.ndarray, label: str, own: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        if window is None:
            rows, products = scan(anchor, columns, np.flatnonzero((labels == label) & (ids != own)), at_least_best(k))
            best = first(ids[rows], products, k)
            yield 0, ids[rows][best], products[best]
            return
        limits = {int(s): (-(-window[0] * int(s) // 100), window[1] * int(s) // 100) for s in scores}
        rows = np.flatnonzero((labels != label) & (ids != own))
        rows, products = scan(anchor, columns, rows, best_in_windows(list(limits.values()), k))
        for score, (low, high) in limits.items():
            inside = (products >= low) & (products <= high)
            best = first(ids[rows][inside], products[inside], k)
            yield score, ids[rows][inside][best], products[inside][best]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "own_ids"))
                columns, vectors = (
                    np.frombuffer(b"".join(row[name]), dtype=np.int64).reshape(row["size"], -1) for name in ("columns", "own_columns")
                )
                labels = np.array(row["labels"], dtype=object)
                if float(np.abs(columns).max()) * float(np.abs(vectors).max()) * row["size"] < EXACT:
                    columns, vectors = columns.astype(np.float64), vectors.astype(np.float64)
                out = [
                    (key, score, other, int(product))
                    for i, key in enumerate(own.tolist())
                    for score, others, products in found(
                        vectors[:, i], row["own_labels"][i], key, row["own_scores"][i], ids, labels, columns
                    )
                    for other, product in zip(others.tolist(), products)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], pa.int64()) for i in range(4)], ["anchor_id", "near", "vec_id", "score"]
                )

    last = blocks.agg(F.max("block")).first()[0] or 0
    asked = anchors.select(
        "size",
        F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"),
        *[F.col(name).alias(f"own_{name}") for name in ("ids", "labels", "scores", "columns")],
    )
    met = blocks.join(asked.hint("merge"), ["size", "block"])
    partial = met.mapInArrow(meet, "anchor_id long, near long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "near").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    values: int = 1 << 19,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels that aren't too close.

    Components are taken as ``floor(scale * x)`` and scores are inner products, which must fit in 64 bits.
    An anchor's positives are the ``positives`` rows of its label with the highest scores, itself left out;
    a positive's negatives are the ``negatives`` highest scores of other labels from ``window[0]`` to
    ``window[1]`` percent of the positive's.  Ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``; a positive
    whose window is empty has no row.

    Rows with a null label, a null or empty vector, or a null or non-finite component, take no part, and vectors of
    different dimension never meet.  Of anchors that share an id, the one with the smallest label and
    vector counts; other repeated rows count each time.  Empty tables give no rows.  Other columns are
    ignored.  ``values`` bounds the components in a block, so a task's memory doesn't grow with the table.
    """
    blocks = vertical(whole_rows(vectors, id_col, label_col, vector_col, scale), values)
    asked = whole_rows(anchors, id_col, label_col, vector_col, scale)
    asked = asked.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    near = staged(search(vertical(asked, values), blocks, positives), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("scores"))
    hard = search(vertical(asked.join(scores, "id"), values), blocks, negatives, window)
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("near"))
    return pairs.join(hard, ["anchor_id", "near"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("near").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
