"""Merkle manifest of a dataset: one root digest that every row can be checked against.

Rows are the leaves of a tree per source, the sources' roots those of a tree on
top. Every three neighbours (the last run may hold fewer) are hashed into one
node of the next level. The levels are built once and stored as rows: one for
every fourth level's nodes, with the digests of the levels below it and its
parent. A row is proved by climbing: a recursive query takes all leaves up from
stored node to stored node, appends the digests beside them and folds their own,
whatever the number of rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.components import small_side
from reelcast.session import cut_lineage

FAN_OUT = 3
# The tree on top of all sources; sources' trees are numbered from 0.
TOP = -1
# Up to so many source names are sent to every task.
NAMED_SOURCES = 100_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# A stored node covers so many levels, and so many digests of the lowest of them.
STRIDE = 4
SPAN = FAN_OUT ** STRIDE

# Digests are stored as bytes, half as long as their hex text, and hashed as hex text.
HASH = "unhex(sha2(lower(hex({0})), 256))"
JOIN = "aggregate({0}, X'', (all, digest) -> concat(all, digest))"
# The levels above an array of digests that belongs to a tree level with the last place ``last``.
LEVELS = f"""
aggregate(sequence(0, {STRIDE - 1}), array(digests), (levels, k) -> if(last < power({FAN_OUT}, k), levels,
    concat(levels, array(transform(sequence(0, (size(element_at(levels, -1)) - 1) div {FAN_OUT}), run ->
        {HASH.format(JOIN.format(f"slice(element_at(levels, -1), int(run * {FAN_OUT} + 1), {FAN_OUT})"))})))))
"""


def _path(at: str) -> str:
    """The digests before and after the path of place ``at`` in each level of its stored node."""
    place = f"int({at} % {SPAN} / power({FAN_OUT}, k))"
    before = JOIN.format(f"slice(levels[k], {place} - {place} % {FAN_OUT} + 1, {place} % {FAN_OUT})")
    after = JOIN.format(f"slice(levels[k], {place} + 2, {FAN_OUT - 1} - {place} % {FAN_OUT})")
    return f"transform(sequence(0, size(levels) - 2), k -> named_struct('before', {before}, 'after', {after}))"


# A null ``proof`` stays null: only the digest is folded.
CLIMB = f"""
WITH RECURSIVE climb (row, tree, step, at, folded, proof) AS (
    SELECT row, tree, step, at, folded, proof FROM {{starts}}
    UNION ALL
    SELECT row, up_tree, up_step, up_at,
           aggregate(path, folded, (digest, beside) -> {HASH.format("concat(beside.before, digest, beside.after)")}),
           aggregate(path, proof, (all, beside) -> concat(all, beside.before, beside.after))
    FROM (
        SELECT climb.row, climb.folded, climb.proof, up_tree, up_step, up_at, {_path("climb.at")} AS path
        FROM climb JOIN {{nodes}} AS node
        ON climb.tree = node.tree AND climb.step = node.step AND climb.at div {SPAN} = node.at
    )
)
SELECT row, folded, proof FROM climb WHERE tree = {{top}} AND step = {{steps}}
"""


class Manifest(NamedTuple):
    """Stored rows of a manifest.

    ``leaves`` has each row's id, place (``tree``, ``at``), digest
    ``leaf`` and the digest ``claimed`` for it; ``nodes`` has the digests of the
    ``levels`` below each stored node and its parent; ``subroots`` has the digest
    of each source's tree. ``root`` is None for an empty table; it lies ``steps``
    stored nodes above the sources' digests.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None
    steps: int


def row_digest(**changed: Column) -> Column:
    """Hex SHA-256 over the fields of a row: a dash for null, else length in bytes, colon and value.

    Fields are read from the columns of their names, or from those given instead.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with their place by ``order`` within ``group``, from 0.

    Rows are sorted in ranges, so a group of any size is spread over many tasks;
    only the number of rows per group and range is added up in one place.
    """
    ranged = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    stored = cut_lineage(ranged.withColumn("place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)))
    held = stored.groupBy(*group, "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = held.select(*group, "range", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return stored.join(shifts, [*group, "range"]).withColumn(name, F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _grow(leaves: DataFrame, crown: bool) -> tuple[DataFrame | None, DataFrame]:
    """Hash ``(tree, at, last, digest)`` upwards, where ``last`` is the tree's last place.

    Returns the stored nodes of all steps and each tree's root. The root of a
    source's tree is a leaf of the tree on top (``crown``).
    """
    step, nodes, roots = 0, [], [leaves.where("last = 0")]
    largest = leaves.agg(F.max("last")).first()[0] or 0
    while largest > 0:
        largest //= SPAN
        stored = cut_lineage(leaves.where("last > 0").groupBy("tree", F.floor(F.col("at") / SPAN).alias("at")).agg(
            F.max("last").alias("last"), F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x.digest).alias("digests")
        ).select("tree", "at", "last", F.expr(LEVELS).alias("levels")))
        top = (F.col("last") < SPAN) & F.lit(not crown)
        nodes.append(stored.select(
            "tree", F.lit(step).alias("step"), "at", F.when(top, TOP).otherwise(F.col("tree")).cast("long").alias("up_tree"),
            F.when(top, 0).otherwise(step + 1).alias("up_step"), F.when(top, F.col("tree")).otherwise(F.col("at")).alias("up_at"), "levels"))
        leaves = stored.select("tree", "at", F.floor(F.col("last") / SPAN).alias("last"), F.expr("element_at(levels, -1)[0]").alias("digest"))
        roots.append(leaves.where("last = 0"))
        step += 1
    return reduce(DataFrame.union, nodes) if nodes else None, reduce(DataFrame.union, roots).select("tree", "digest")


def build_manifest(documents: DataFrame, claimed: Column | None = None) -> Manifest:
    """Hash all rows of ``documents`` into one tree per source and one on top.

    Leaves are ordered by ``doc_id`` (null first, equal ids by digest), sources by
    their bytes, null first; every row is a leaf, repeated ones included.
    ``claimed`` is a digest to check against the manifest later, by default the
    row's own. Columns other than the hashed fields are ignored.
    """
    leaf = row_digest()
    rows = cut_lineage(documents.select("doc_id", "source", F.unhex(leaf).alias("leaf"), F.unhex(leaf if claimed is None else claimed).alias("claimed")))
    trees = _numbered(rows.select("source").distinct(), [], ["source"], "tree").withColumnRenamed("source", "name")
    # one source may hold most rows, so rows are not dealt out by source where its table fits every task
    placed = rows.join(small_side(cut_lineage(trees), NAMED_SOURCES), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    leaves = cut_lineage(_numbered(placed, ["tree"], ["doc_id", "leaf", "claimed"], "at"))
    lasts = small_side(cut_lineage(leaves.groupBy("tree").agg(F.max("at").alias("last"))))
    nodes, subroots = _grow(leaves.join(lasts, "tree").select("tree", "at", "last", F.col("leaf").alias("digest")), crown=False)
    subroots = cut_lineage(subroots)
    sources = subroots.count()
    top, root = _grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"),
                                      F.lit(sources - 1).cast("long").alias("last"), "digest"), crown=True)
    linked = [part for part in (nodes, top) if part is not None]
    empty = leaves.sparkSession.createDataFrame(
        [], "tree long, step int, at long, up_tree long, up_step int, up_at long, levels array<array<binary>>")
    found, steps = root.first(), 0
    while SPAN ** steps < sources:
        steps += 1
    return Manifest(leaves.join(lasts, "tree"), reduce(DataFrame.unionByName, linked, empty), subroots, found and found.digest.hex(), steps)


def _climbed(manifest: Manifest, starts: DataFrame) -> DataFrame:
    """``(row, folded, proof)`` of all ``starts`` at the root, stored."""
    spark = starts.sparkSession
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        return cut_lineage(spark.sql(CLIMB, starts=starts, nodes=manifest.nodes, top=TOP, steps=manifest.steps))
    finally:
        spark.conf.set(_ROW_LIMIT, before)


def prove_rows(manifest: Manifest) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root)`` for every row of the manifest.

    ``proof`` holds the digests beside the row's path up to the root, in order, as
    one text. ``folded_root`` is the root that follows from the claimed digest
    and the proof; it equals ``root`` exactly where the claim is true.
    """
    lone = F.col("last") == 0  # the only row of a source is its tree's root
    tree, at = F.when(lone, TOP).otherwise(F.col("tree")).cast("long"), F.when(lone, F.col("tree")).otherwise(F.col("at"))
    folded = _climbed(manifest, manifest.leaves.select(
        F.struct("doc_id", "leaf", "tree", tree.alias("from_tree"), at.alias("from_at")).alias("row"), tree.alias("tree"),
        F.lit(0).alias("step"), at.alias("at"), F.col("claimed").alias("folded"), F.lit(None).cast("binary").alias("proof")))
    # rows below one stored node share the proof above it, which is climbed once
    lowest = manifest.nodes.where("step = 0").select(F.struct("tree", "at").alias("row"), "up_tree", "up_step", "up_at", "levels")
    above = _climbed(manifest, lowest.select(
        "row", F.col("up_tree").alias("tree"), F.col("up_step").alias("step"), F.col("up_at").alias("at"),
        F.lit(b"").alias("folded"), F.lit(b"").alias("proof"))).select("row", "proof")
    shared = lowest.select("row", "levels").join(above, "row").select(
        F.col("row.tree").alias("from_tree"), F.col("row.at").alias("node"), "levels", F.col("proof").alias("above"))
    rows = folded.select("row.*", "folded").withColumn("node", F.floor(F.col("from_at") / SPAN))
    within = F.expr(f"aggregate({_path('from_at')}, X'', (all, beside) -> concat(all, beside.before, beside.after))")
    return rows.join(shared, ["from_tree", "node"], "left").withColumn("proof", F.coalesce(F.concat(within, "above"), F.lit(b""))).join(
        small_side(manifest.subroots.withColumnRenamed("digest", "subroot")), "tree").select(
        "doc_id", _hex(F.col("leaf")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), F.lit(manifest.root).alias("root"),
        _hex(F.col("proof")).alias("proof"), _hex(F.col("folded")).alias("folded_root"))
