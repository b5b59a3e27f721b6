"""Exact similarity join of texts on their sets of word runs, by groups of similar texts.

Texts with equal sets count as one.  Each set is dealt into parts by hash, more parts than there can
be runs in which two linked sets differ, so linked sets share a number of whole parts.  Sets that share
as many are grouped by the most common of those parts, in groups of bounded size, and a task receives
two groups whose members share parts.  There, the union of a group's runs bounds how many of them any
member can have in common with a query; only groups whose bound reaches the threshold are opened and
counted member by member.  Links leave a task as a forest, never as all pairs, and are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seriescast.llm.staging import staged
from seriescast.llm.textbatch import SpanHasher, Words, mix, slices, windows, words

GROUP = 256
GROWTH = 1.6


def run_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the ascending distinct hashes of its runs of ``size`` words.

    A text with fewer words has all of them as its only run; one without words has none.
    """
    runs, at = windows(found, size)
    cuts = np.searchsorted(at, found.first)
    for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        start, end = found.first[i], found.first[i + 1]
        if end - start >= size:
            yield np.unique(runs[low:high])
        else:
            total = 0
            for h in found.hashes[start:end].tolist():
                total = (total * 0x2545F4914F6CDD1D + h + 1) % (1 << 64)
            yield mix(np.array([total] if end > start else [], dtype=np.uint64))


def set_name(runs: np.ndarray) -> int:
    """A hash that names the whole set."""
    return int(mix(np.array([mix(runs ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]))[0].view(np.int64))


def part_keys(runs: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Keys of the set's parts, by size class: the class, how many keys a linked set must share, and the keys.

    The number of parts depends on the size class of the smaller set of a link, so a set has keys for each
    class that a smaller partner could be in.  It exceeds the runs in which the two can differ, and every
    part without such a run is shared.  Empty parts have keys only where too few others are filled.
    """
    own = mix(runs ^ np.uint64(0x14057B7EF767814F))
    level = int(np.log(len(runs)) / np.log(GROWTH)) + 1
    while level >= 0:
        low, above = int(np.ceil(GROWTH**level)), int(np.ceil(GROWTH ** (level + 1)))
        if low <= len(runs):
            differ = (above - 1) * (100 - percent) // percent
            parts = differ + 1 + differ // 5
            part = (runs >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            keys = mix(np.add.reduceat(own, starts) + mix(part[starts] + np.uint64(level << 40)))
            if len(starts) <= differ:
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts])
                keys = np.append(keys, mix(mix(empty + np.uint64(level << 40))))
            yield level, max(1, len(starts) - differ), keys
            if 100 * low <= percent * len(runs):
                break
        level -= 1


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id``, number of runs and set name of each text; a text without words has no name."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, "text"):
            sets = list(run_sets(words(batch.column("text"), hasher, lower=True), size))
            names = [set_name(runs) if len(runs) else None for runs in sets]
            columns = [batch.column("id"), pa.array([len(runs) for runs in sets], pa.int64()), pa.array(names, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_id"])

    return docs.mapInArrow(sign, "id long, n_shingles long, set_id long")


def set_parts(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per part of every text's set: set name, key, size class and number of keys to share."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, "text", 1 << 20):
            parts = [
                (set_name(runs), level, need, keys)
                for runs in run_sets(words(batch.column("text"), hasher, lower=True), size)
                if len(runs)
                for level, need, keys in part_keys(runs, percent)
            ]
            if parts:
                names, levels, needs, keys = zip(*parts)
                count = [len(k) for k in keys]
                columns = [np.repeat(np.array(x, dtype=t), count) for x, t in ((names, np.int64), (levels, np.int32), (needs, np.int32))]
                columns.append(np.concatenate(keys).view(np.int64))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["set_id", "level", "need", "key"])

    return texts.select("text").mapInArrow(deal, "set_id long, level int, need int, key long")


def packed_sets(docs: DataFrame, size: int) -> DataFrame:
    """Adds the packed runs to rows of ``id``, ``text``, ``set_id``, ``group`` and ``copies``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in slices(batches, "text"):
            runs = [r.tobytes() for r in run_sets(words(batch.column("text"), hasher, lower=True), size)]
            names = ["set_id", "group", "copies"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(runs, pa.binary())], [*names, "runs"])

    return docs.mapInArrow(pack, "set_id long, group long, copies long, runs binary")


class TokenGroup:
    """The runs of a group's members: their union in order, and for each run the members that hold it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        runs = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(runs, kind="stable")
        self.owner, self.sizes = owner[order], np.array([len(s) for s in sets])
        self.union, self.start = np.unique(runs[order], return_index=True)
        self.end = np.append(self.start[1:], len(runs))

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose similarity with ``query`` reaches ``percent``."""
        at = np.searchsorted(self.union, query)
        at = at[self.union[np.minimum(at, len(self.union) - 1)] == query]
        if 100 * len(at) < percent * len(query):  # no member can hold more of the query than the union does
            return np.empty(0, dtype=np.int64)
        width = self.end[at] - self.start[at]
        places = np.repeat(self.start[at] - np.concatenate([[0], np.cumsum(width)[:-1]]), width) + np.arange(width.sum())
        common = np.bincount(self.owner[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (self.sizes + len(query) - common))


def _links(percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Joins the members of one or two groups: for each linked set its root here and its number of links."""
        rows = rows.reset_index(drop=True)
        sets = [np.frombuffer(r, dtype=np.uint64) for r in rows["runs"]]
        groups = [g.index.to_numpy() for _, g in rows.groupby("group")]
        copies, root = rows["copies"].to_numpy(), list(range(len(rows)))
        links = np.zeros(len(rows), dtype=np.int64)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        members = groups[-1]
        target = TokenGroup([sets[i] for i in members])
        for i in groups[0]:
            near = members[target.linked(sets[i], percent)]
            if len(groups) == 1:
                near = near[near > i]
            links[i] += copies[near].sum()
            links[near] += copies[i]
            for j in near.tolist():
                a, b = sorted((top(i), top(j)))
                root[b] = a
        names, found = rows["set_id"].to_numpy(), np.flatnonzero(links)
        return pd.DataFrame({"set_id": names[found], "root": names[[top(i) for i in found]], "links": links[found]})

    return link


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of the undirected edges ``u``, ``v``.

    Edges are contracted to stars in alternating steps, each written out, until nothing changes.
    """

    def starred(pairs: DataFrame) -> DataFrame:
        both = pairs.union(pairs.select("v", "u")).where("u <> v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        return small.union(lowest.select("u", F.col("m").alias("v"))).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = staged(edges.where("u <> v").distinct(), "edges")
    now, before = state(edges), None
    while now != before:
        edges = staged(starred(edges), "edges")
        now, before = state(edges), now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, percent: int = 90
) -> DataFrame:
    """Link texts whose sets of ``size``-word runs have a Jaccard similarity of ``percent`` or more.

    A-Z count as a-z; words are separated by white space.  Returns ``id_col`` (a long, expected to be
    unique), ``n_shingles`` (size of the set), ``component_id`` (the smallest id reachable by links) and
    ``n_links`` (other texts linked directly, equal ones included), one row per input row.  Texts
    that are null or have no words link with nothing.  Other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(signatures(texts, size), "text-signatures")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    same = Window.partitionBy("key")
    spans = {"low": F.min("set_id").over(same), "high": F.max("set_id").over(same), "uses": F.count("*").over(same)}
    shared = set_parts(texts, size, percent).withColumns(spans).where("low < high").drop("low", "high").distinct()
    shared = staged(shared, "shared-parts")
    enough = shared.groupBy("set_id", "level", "need").count().where("count >= need").select("set_id", "level")
    shared = staged(shared.join(enough, ["set_id", "level"]).select("set_id", "key", "uses"), "shared-parts")

    label = shared.groupBy("set_id").agg(F.max(F.struct("uses", "key"))["key"].alias("label"))
    sizes = label.groupBy("label").agg(F.ceil(F.count("*") / GROUP).alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks"))
    grouped = staged(label.join(sizes, "label").select("set_id", F.xxhash64("label", chunk).alias("group")), "text-groups")

    places = shared.join(grouped, "set_id").select("key", "group").distinct()
    other = places.select("key", F.col("group").alias("other"))
    pairs = places.join(other, "key").where("group <= other").select("group", "other").distinct()
    pairs = pairs.select(F.xxhash64("group", "other").alias("pair"), F.explode(F.array_distinct(F.array("group", "other"))).alias("group"))

    chosen = grouped.join(sets, "set_id").select("id", "set_id", "group", "copies")
    packed = staged(packed_sets(texts.join(chosen, "id"), size), "text-sets")
    links = packed.join(pairs, "group").groupBy("pair").applyInPandas(_links(percent), "set_id long, root long, links long")
    links = staged(links, "text-links")

    roots = components(links.select(F.col("set_id").alias("u"), F.col("root").alias("v")))
    degree = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").join(degree, "set_id", "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    first = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(first, "root").select(
        "set_id", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return signed.join(named, "set_id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
