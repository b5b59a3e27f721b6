"""A manifest that proves any row of a data set: hash trees built and checked with joins.

The rows of each group are the leaves of a tree, in order.  On every level the first node of a run
works out the positions of its siblings, joins them by position, and emits the run's parent.  The tops
of the groups are the leaves of one more tree, whose top stands for the whole data set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seriescast.llm.staging import staged

STEPS = "array<struct<before: string, after: string>>"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position`` from 0 within each ``group``; rows are sorted in ranges, so a large group spreads over tasks."""
    ranges = staged(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "ordered-rows")
    sizes = ranges.groupBy(group, "part").count()
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col(group).alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    placed = ranges.withColumn("within", within).join(sizes, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return placed.withColumn("position", F.col("before") + F.col("within")).drop("part", "of", "at", "before", "within")


def parents(nodes: DataFrame, arity: int) -> DataFrame:
    """The level above: each run's first node joins the siblings at the next positions and emits their parent."""
    first = nodes.where(F.col("position") % arity == 0)
    offsets = F.explode(F.sequence(F.lit(0), F.lit(arity - 1)))
    wanted = first.select("tree", offsets.alias("slot"), F.col("position").alias("start"))
    wanted = wanted.select("tree", "start", (F.col("start") + F.col("slot")).alias("position"))
    run = wanted.join(nodes, ["tree", "position"]).groupBy("tree", "start")
    members = run.agg(F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("run"))
    members = members.select("tree", (F.col("start") / arity).cast("long").alias("position"), F.col("run.digest").alias("members"))
    return members.withColumn("digest", F.sha2(F.array_join("members", ""), 256))


def step(members: Column, slot: Column) -> Column:
    """A node's siblings within its run: the digests before and after it."""
    before, after = F.slice(members, 1, slot), F.slice(members, slot + 2, F.size(members))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


@dataclass
class Tree:
    """Hash trees over ``leaves``: ``paths`` has what the leaves of each lowest run need to reach their top."""

    leaves: DataFrame
    paths: DataFrame
    arity: int


def grow(leaves: DataFrame, arity: int) -> Tree:
    """Build one tree for each ``tree`` of ``leaves`` (``tree``, ``position``, ``digest``) and the way up from every leaf.

    ``paths`` has a row for each run of leaves: its ``members``, the ``steps`` from its parent to the top, and
    the top.  A tree with one leaf is its own top; its run has no members.
    """
    highest = leaves.agg(F.max("position")).first()[0]
    levels, count = [], 1 if highest is None else highest + 1
    below = leaves.select("tree", "position", "digest")
    while count > 1:
        # A tree whose first run has one member was done on the level below.
        done = (F.col("position") == 0) & (F.size("members") == 1)
        below = staged(parents(below, arity).where(~done), "tree-level")
        levels.append(below)
        count = -(-count // arity)
    alone = leaves.groupBy("tree").agg(F.max("position").alias("last"), F.min("digest").alias("top")).where("last = 0")
    nothing = F.array().cast("array<string>").alias("members"), F.array().cast(STEPS).alias("steps")
    single = alone.select("tree", F.lit(0).cast("long").alias("position"), *nothing, "top")
    paths = None
    for level in reversed(levels):
        if paths is None:
            paths = level.select("tree", "position", "members", nothing[1], F.col("digest").alias("top"))
            continue
        above = paths.select("tree", F.col("position").alias("parent"), F.col("members").alias("run"), F.col("steps").alias("rest"), "top")
        slot = (F.col("position") % arity).cast("int")
        joined = level.withColumn("parent", (F.col("position") / arity).cast("long")).join(above, ["tree", "parent"], "left")
        onward = F.concat(F.array(step(F.col("run"), slot)), "rest")
        reached = F.when(F.col("run").isNull(), nothing[1]).otherwise(onward).cast(STEPS)
        top = F.coalesce("top", "digest")
        paths = staged(joined.select("tree", "position", "members", reached.alias("steps"), top.alias("top")), "tree-paths")
    return Tree(leaves, single if paths is None else paths.unionByName(single), arity)


def way_up(tree: Tree, leaves: DataFrame) -> DataFrame:
    """Add ``steps`` from each leaf to its top, and ``top``, to leaves that have ``tree`` and ``position``."""
    run = tree.paths.select("tree", F.col("position").alias("parent"), "members", F.col("steps").alias("rest"), "top")
    joined = leaves.withColumn("parent", (F.col("position") / tree.arity).cast("long")).join(run, ["tree", "parent"])
    own = F.array(step(F.col("members"), (F.col("position") % tree.arity).cast("int")))
    steps = F.when(F.size("members") == 0, F.col("rest")).otherwise(F.concat(own, "rest"))
    return joined.withColumn("steps", steps).drop("parent", "members", "rest")


@dataclass
class Manifest:
    """The trees of a data set: ``leaves`` per row, ``groups`` per group with its own way to the root."""

    tree: Tree
    groups: DataFrame
    columns: list[str]
    id_col: str


def build_manifest(rows: DataFrame, columns: list[str], group_col: str, id_col: str, arity: int = 8) -> Manifest:
    """Hash every row over ``columns`` and build a tree for each value of ``group_col``, in order of ``id_col``.

    A parent is the SHA-256 of the hexadecimal digests of up to ``arity`` successive nodes.  The groups' tops,
    ordered by group (null first, then bytewise), form one more tree.  Only ids, groups and digests leave the
    scan of the rows.  A null counts as a value of its own in every column; rows with equal ids follow in
    order of their digests.  An empty table has an empty manifest.  Columns that aren't named don't count.
    """
    if arity < 2:
        raise ValueError("a parent needs at least two children")
    named = rows.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("grouping"), row_digest(columns).alias("digest"))
    placed = numbered(named, "grouping", ["id", "digest"])
    # Joins need a key that isn't null: a group's name after a mark, null as the empty text.
    tree = F.coalesce(F.concat(F.lit("="), "grouping"), F.lit(""))
    leaves = staged(placed.select("id", tree.alias("tree"), "position", "digest"), "leaves")
    trees = grow(leaves, arity)
    tops = trees.paths.where("position = 0").select(F.col("tree").alias("name"), F.lit("").alias("tree"), F.col("top").alias("digest"))
    tops = staged(numbered(tops, "tree", ["name"]), "group-tops")
    groups = way_up(grow(tops, arity), tops).select(
        F.col("name").alias("tree"), F.col("steps").alias("to_root"), F.col("top").alias("root")
    )
    return Manifest(trees, staged(groups, "groups"), columns, id_col)


def verify_rows(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Check the rows of a ``copy`` of the data set against the manifest.

    Returns for each row of the manifest its id, ``leaf``, ``subroot`` (top of its group), ``root``,
    ``proof_sha256`` (digest of all siblings from the leaf to the root), ``folded_root`` (the root that follows
    from the copy's row and these siblings) and ``verified``.  A row that the copy lacks has no folded root and
    isn't verified; rows that only the copy has are left out.  Rows that share an id are matched in order
    of their digests, as in the manifest, so an altered one can make the others of its id fail too.
    """
    given = copy.select(F.col(manifest.id_col).alias("id"), row_digest(manifest.columns).alias("given"))

    def nth(digest: str) -> Column:
        return F.row_number().over(Window.partitionBy("id").orderBy(digest))

    leaves = manifest.tree.leaves.withColumn("nth", nth("digest"))
    given = given.withColumn("again", nth("given")).withColumnRenamed("id", "other")
    same = F.col("id").eqNullSafe(F.col("other")) & (F.col("nth") == F.col("again"))
    found = way_up(manifest.tree, leaves.join(given, same, "left").drop("other", "nth", "again")).join(manifest.groups, "tree")
    steps = F.concat("steps", "to_root")
    siblings = F.array_join(F.transform(steps, lambda s: F.concat(s.before, s.after)), "")
    folded = F.aggregate(steps, F.col("given"), lambda digest, s: F.sha2(F.concat(s.before, digest, s.after), 256))
    return found.select(
        F.col("id").alias(manifest.id_col),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"),
    )
