"""Hard negatives against all products, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from seriescast.llm.hard_negatives import hard_negatives, search, vertical, whole_rows

SHAPE = "vec_id long, label int, embedding array<double>, score string, block int"


def expected(rows: list[tuple], anchors: set[int], window: tuple[int, int]) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    whole = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(np.isin(ids, list(anchors))):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            low, high = (w * scores[p] for w in window)
            near = [i for i in order if labels[i] != labels[a] and low <= 100 * scores[i] <= high][:3]
            out |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("window", [(50, 95), (0, 100)])
def test_against_all_products(spark, window):
    pick = np.random.default_rng(8)
    # Two rows in three have label 0, coarse components make ties, and label 7 has a single row.
    labels = np.where(pick.random(700) < 0.67, 0, pick.integers(1, 5, 700))
    labels[20] = 7
    rows = [(i, int(labels[i]), (pick.integers(-3, 4, 10) / 16).tolist(), "x", 1) for i in range(700)]
    odd = [
        (9000, None, [0.1] * 10, "x", 1),
        (9020, 1, None, "x", 1),
        (9040, 1, [None] + [0.1] * 9, "x", 1),
        (9060, 1, [math.nan] * 10, "x", 1),
        (9080, 1, [math.inf] * 10, "x", 1),
        (9100, 1, [], "x", 1),
        (9120, 1, [0.5] * 3, "x", 1),
    ]
    table = spark.createDataFrame(rows + odd, SHAPE)
    got = hard_negatives(table, table.where("vec_id % 20 = 0"), window=window, values=1500).collect()
    assert {tuple(r) for r in got} == expected(rows, set(range(0, 700, 20)), window)
    assert len(got) == len({tuple(r) for r in got})


def test_repeated_anchors_count_once_and_empty_tables_give_nothing(spark):
    rows = [(1, 0, [1.0, 0.0], "", 0), (2, 0, [1.0, 0.0], "", 0), (3, 1, [0.75, 0.0], "", 0)]
    table = spark.createDataFrame(rows, SHAPE)
    anchors = table.where("vec_id = 1")
    once = [tuple(r) for r in hard_negatives(table, anchors.union(anchors)).collect()]
    assert once == [(1, 2, 1, 3, 65536, 49152)]
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0


def test_copies_of_the_anchors_do_not_pass_through_the_driver(spark, capsys):
    table = spark.createDataFrame([(i, i % 2, [1.0, i / 64], "", 0) for i in range(40)], SHAPE)
    blocks = vertical(whole_rows(table, "vec_id", "label", "embedding", 256), 20)
    near = search(blocks, blocks, 3)
    assert near.count() == 120
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
