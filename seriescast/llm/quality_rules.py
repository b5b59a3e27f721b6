"""Quality rules: fixed limits, and texts that are far from the bulk of their language and source.

Each text becomes a vector of transformed statistics.  For every language and source, the centre and
spread of the densest half of the vectors (the minimum covariance determinant estimate) are found by
concentration steps: measure every text against the present estimate, refit on the nearest half of
them, and repeat until nothing changes.  Junk that is less than half of a source so can't widen its own
limits.  Every step is a pair of aggregates over all texts of a group; a group of any size is summed in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.staging import staged
from seriescast.llm.text_stats import text_counts
from seriescast.llm.textbatch import SpanHasher, slices, words

#: Transformed statistics, each with the least spread that counts as one standard deviation.
FEATURES = {"symbols": 0.35, "capitals": 0.06, "repeats": 0.15, "dup_lines": 0.25, "word_length": 0.08}
#: What the covariance of the nearest half of normal vectors lacks of the whole's, for this number of features.
HALF = 1.91
ESTIMATE = "cell string, parent string, centre array<double>, spread array<double>, precision array<double>, moved double"
KEPT_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _features(x: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    n = np.maximum(x["n_words"], 1)
    return {
        "symbols": np.log1p(20 * x["n_symbols"] / n),
        "capitals": np.sqrt(x["n_capitals"] / np.maximum(x["n_letters"], 1)),
        "repeats": np.sqrt(x["n_repeat_words"] / n),
        "dup_lines": np.sqrt(x["n_dup_lines"] / np.maximum(x["n_lines"], 1)),
        "word_length": np.log(np.maximum(x["word_chars"], 1) / n),
    }


def text_vectors(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Counts and transformed statistics of every text, with its language and source (null: empty)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, "text"):
            counts = text_counts(words(batch.column("text"), hasher))
            columns = {k: batch.column(k) for k in ("id", "lang", "source")}
            columns |= {k: pa.array(counts[k], pa.int64()) for k in KEPT_COUNTS}
            columns |= {k: pa.array(v, pa.float64()) for k, v in _features(counts).items()}
            yield pa.RecordBatch.from_pydict(columns)

    name = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for c, k in ((lang_col, "lang"), (source_col, "source"))]
    rows = docs.select(F.col(id_col).alias("id"), *name, F.col(text_col).alias("text"))
    numbers = [f"{k} long" for k in KEPT_COUNTS] + [f"{k} double" for k in FEATURES]
    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, lang string, source string, " + ", ".join(numbers))


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's vector from its group's estimate."""
    off = [F.col(k) - F.col("centre")[i] for i, k in enumerate(FEATURES)]
    p = len(off)
    terms = [(1 if i == j else 2) * off[i] * off[j] * F.col("precision")[i * p + j] for i, j in combinations_with_replacement(range(p), 2)]
    return sum(terms[1:], terms[0])


def _refit(rows: DataFrame, before: DataFrame, prior: int) -> DataFrame:
    """Each group's centre, spread and precision from sums over ``rows``, drawn towards its parent's as ``before``."""
    pairs = list(combinations_with_replacement(FEATURES, 2))
    sums = rows.groupBy("cell").agg(
        F.count("*").alias("n"),
        *[F.sum(k).alias(f"s_{k}") for k in FEATURES],
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in pairs],
    )
    above = before.select(F.col("cell").alias("parent"), F.col("centre").alias("prior_centre"), F.col("spread").alias("prior_spread"))
    sums = before.select("cell", "parent", F.col("centre").alias("old")).join(sums, "cell").join(above, "parent", "left")

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least, size = np.diag([v * v for v in FEATURES.values()]), len(FEATURES)
        for frame in frames:
            rows = []
            for row in frame.to_dict("records"):
                centre = np.array([row[f"s_{k}"] for k in FEATURES]) / row["n"]
                spread = np.zeros((size, size))
                for (a, b), (i, j) in zip(pairs, combinations_with_replacement(range(size), 2)):
                    spread[i, j] = spread[j, i] = HALF * (row[f"s_{a}_{b}"] / row["n"] - centre[i] * centre[j])
                if row["prior_centre"] is not None:
                    own = row["n"] / (row["n"] + prior)
                    centre = own * centre + (1 - own) * np.array(row["prior_centre"])
                    spread = own * spread + (1 - own) * np.array(row["prior_spread"]).reshape(size, size)
                moved = np.abs((centre - row["old"]) / np.sqrt(np.diag(least))).max()
                precision = np.linalg.inv(spread + least).ravel().tolist()
                rows.append((row["cell"], row["parent"], centre.tolist(), spread.ravel().tolist(), precision, float(moved)))
            yield pd.DataFrame(rows, columns=["cell", "parent", "centre", "spread", "precision", "moved"])

    return sums.mapInPandas(solve, ESTIMATE)


def robust_estimates(vectors: DataFrame, prior: int, steps: int) -> DataFrame:
    """Minimum covariance determinant estimates of every source, every language and the whole, found together.

    Each group starts from its median and the least spreads, so that far rows have no say in the first step, and
    is refitted on its densest half until no centre moves any more, or ``steps`` times.  A group's estimate is drawn
    towards that of the group above it as if it had ``prior`` rows of that one's kind: a large source
    stands for itself, one with few texts is judged much like its language, with no size at which that changes.
    What is joined to the rows has one row per group and is written first: its size is then known to the
    planner, which need not shuffle the rows, and so never gathers a large group in one task.
    """
    source, lang = _cell("lang", "source"), _cell("lang")
    levels = F.array(F.struct(source.alias("cell"), lang.alias("parent")), F.struct(lang.alias("cell"), F.lit("").alias("parent")),
                     F.struct(F.lit("").alias("cell"), F.lit(None).cast("string").alias("parent")))
    rows = vectors.select(*FEATURES, F.inline(levels))
    size = len(FEATURES)
    none = F.array(*[F.lit(0.0)] * size**2)
    fresh = F.array(*[F.lit(v**-2 if i == j else 0.0) for i, v in enumerate(FEATURES.values()) for j in range(size)])
    medians = F.array(*[F.percentile_approx(k, 0.5) for k in FEATURES]).alias("centre")
    estimate = rows.groupBy("cell", "parent").agg(medians)
    estimate = staged(estimate.select("*", none.alias("spread"), fresh.alias("precision"), F.lit(1.0).alias("moved")), "first-estimate")
    for _ in range(steps):
        measured = rows.join(estimate.select("cell", "centre", "precision"), "cell").withColumn("distance", _distance())
        near = staged(measured.groupBy("cell").agg(F.percentile_approx("distance", 0.5).alias("nearest")), "nearest-half")
        estimate = staged(_refit(measured.join(near, "cell").where("distance <= nearest"), estimate, prior), "robust-estimate")
        if (estimate.agg(F.max("moved")).first()[0] or 0.0) < 0.01:
            break
    return estimate


def _cell(*names: str) -> Column:
    """The key of a group: a language, or a language and source."""
    return F.to_json(F.struct(*names))


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    cutoff: float = 30.0,
    prior: int = 100,
    steps: int = 30,
) -> DataFrame:
    """Judge every text by fixed limits and by its distance from its group.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    them inside repeated runs.  ``distance``: squared Mahalanobis distance from the robust estimate of
    the text's language and source, fitted on the texts that pass the limits; ``kept`` is false where
    it exceeds ``cutoff`` or the limits fail.  The estimate of a source with few such texts is drawn towards
    its language's, and a rare language's towards that of all texts, by the weight of ``prior`` texts.  Texts of a
    source where none passes the limits have a null distance.
    Null texts count as empty, a null language or source as the empty name; repeated rows are judged
    alike; other columns are left out.
    """
    vectors = staged(text_vectors(docs, id_col, text_col, lang_col, source_col), "text-vectors")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    vectors = vectors.withColumn("base_failed", failed)
    estimate = robust_estimates(vectors.where(~F.col("base_failed")), prior, steps).select("cell", "centre", "precision")
    judged = vectors.withColumn("cell", _cell("lang", "source")).join(estimate, "cell", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return judged.select(F.col("id").alias(id_col), *KEPT_COUNTS, "base_failed", kept.alias("kept"), "distance")
