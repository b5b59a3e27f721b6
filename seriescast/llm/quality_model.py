"""A quality classifier that is a sum of lookup tables, one per text statistic and one per chosen pair.

The model is a generalised additive model with pairwise interactions.  It is fitted by cyclic
boosting: round after round, every statistic in turn gets a shallow tree over its bins, fitted to what
the others leave unexplained; then the most promising pairs get trees over their bin grids.  All
trees of a statistic add up to one table, so scoring a text is a few table lookups and additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.text_stats import text_counts
from seriescast.llm.textbatch import SpanHasher, slices, words


def text_features(texts: pa.Array, hasher: SpanHasher) -> np.ndarray:
    """One row of statistics per text, all drawn from the text itself; an empty text has zeros."""
    x = text_counts(words(texts, hasher))
    n, letters, lines = np.maximum(x["n_words"], 1), np.maximum(x["n_letters"], 1), np.maximum(x["n_lines"], 1)
    columns = [
        np.log1p(x["n_words"]),
        x["word_chars"] / n,
        x["n_symbols"] / n,
        x["n_capitals"] / letters,
        x["n_marks"] / n,
        x["n_digits"] / n,
        x["n_distinct_words"] / n,
        x["n_repeat_words"] / n,
        x["n_dup_lines"] / lines,
        np.log1p(x["n_words"] / lines),
    ]
    return np.column_stack(columns).astype(np.float64)


def _leaves(gain: np.ndarray, weight: np.ndarray, smooth: float, depth: int) -> np.ndarray:
    """The leaf value of every bin under the best tree of ``depth`` splits over ordered bins."""
    if depth and len(gain) > 1:
        g, h = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
        all_g, all_h = gain.sum(), weight.sum()
        worth = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth)
        cut = int(np.argmax(worth)) + 1
        if worth[cut - 1] > all_g**2 / (all_h + smooth) + 1e-12:
            return np.concatenate(
                [_leaves(gain[s], weight[s], smooth, depth - 1) for s in (slice(None, cut), slice(cut, None))]
            )
    return np.full(len(gain), gain.sum() / (weight.sum() + smooth))


def _quadrants(gain: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best tree that splits a grid once along each axis: its worth and its value per cell."""

    def parts(x: np.ndarray) -> np.ndarray:
        c = x.cumsum(0).cumsum(1)
        low = c[:-1, :-1]
        return np.stack([low, c[:-1, -1:] - low, c[-1:, :-1] - low, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + low])

    g, h = parts(gain), parts(weight)
    worth = (g**2 / (h + smooth)).sum(0)
    i, j = np.unravel_index(np.argmax(worth), worth.shape)
    value = g[:, i, j] / (h[:, i, j] + smooth)
    table = np.empty_like(gain)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = value
    return float(worth[i, j]), table


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; scores are log-odds until ``score`` maps them to 0 to 1."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def _bins(self, x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        if self.tables:
            for table, at in zip(self.tables, self._bins(x, self.edges)):
                total += table[at]
            coarse = self._bins(x, self.coarse)
            for (a, b), table in self.pairs.items():
                total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def fit_additive(
    x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15, pairs: int = 6, bins: int = 32, smooth: float = 2.0
) -> AdditiveModel:
    """Fit the tables to labels 0 and 1.  With one label only, every score is the smoothed share of ones."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model

    def cut(count: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(column, np.linspace(0, 1, count + 1)[1:-1])) for column in x.T]

    model.edges, model.coarse = cut(bins), cut(8)
    fine, rough = model._bins(x, model.edges), model._bins(x, model.coarse)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return y - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, at in zip(model.tables, fine):
            g, h = (np.bincount(at, s, len(table)) for s in slopes())
            step = rate * _leaves(g, h, smooth, 2)
            table += step
            total += step[at]

    shape = {(a, b): (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1) for a, b in combinations(range(x.shape[1]), 2)}
    shape = {p: s for p, s in shape.items() if min(s) > 1}

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        rows, columns = shape[pair]
        at = rough[pair[0]] * columns + rough[pair[1]]
        return at, (np.bincount(at, s, rows * columns).reshape(rows, columns) for s in slopes())

    worth = {pair: _quadrants(*grid(pair)[1], smooth)[0] for pair in shape}
    model.pairs = {pair: np.zeros(shape[pair]) for pair in sorted(worth, key=worth.get, reverse=True)[:pairs]}
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            at, sums = grid(pair)
            step = rate * _quadrants(*sums, smooth)[1]
            table += step
            total += step.ravel()[at]
    return model


def labelled_features(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``max_rows`` labelled texts, chosen by a hash of their ids."""
    usable = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64(id_col), id_col).limit(max_rows).select(F.col(id_col).alias("id"), "label")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, "text"):
            x = text_features(batch.column("text"), hasher)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(x))], ["label", "x"])

    found = rows.select("label", "text").mapInArrow(measure, "label int, x array<double>").toPandas()
    found = found.sort_values(["label", "x"], key=lambda c: c.map(tuple) if c.name == "x" else c)
    return np.array(found["x"].tolist(), dtype=np.float64), found["label"].to_numpy(dtype=np.float64)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.7,
    max_rows: int = 20_000,
    training: DataFrame | None = None,
) -> DataFrame:
    """Learn from ``labels`` (id and 0 or 1) what a good text looks like, and score every text.

    The labelled texts are looked up in ``training``, by default ``docs`` itself.  Where ``docs`` has
    been filtered, pass the table from before: it still has the poor texts to learn from.

    Returns the id, ``score`` (0 to 1; higher: label 1 is likelier) and ``predicted`` (1 from
    ``threshold`` on), one row per input row.  The driver fits the model on at most ``max_rows``
    labelled texts; labels that are null or neither 0 nor 1 are ignored, a repeated id counts once.
    Only the text enters a score.  Null texts count as empty and are scored too.  Without labels, or
    with one label only, all scores are equal.  Other columns are left out.
    """
    x, y = labelled_features(docs if training is None else training, labels, id_col, text_col, label_col, max_rows)
    model = fit_additive(x, y)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, "text"):
            scores = model.score(text_features(batch.column("text"), hasher))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
