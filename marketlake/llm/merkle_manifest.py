"""A manifest of hashes that proves, document by document, what a dataset held.

Each document is a leaf, the digest of its columns. In each group, such as a language, leaves are ordered and
numbered. While a group has more than one node, every two neighbours become one, the digest of their digests.
The groups' roots are joined in the same way to the root of the dataset. A document's proof is
the digests beside its way to the root; from them and the document alone anyone can compute the root again.

Every node is labelled with the interval of leaf numbers that it covers, and is stored in blocks: a block holds the nodes
of one level that share an ancestor ``LEVELS`` levels up, in one row of bounded size. Going down from the root, blocks are joined
to the ancestor whose interval contains theirs, by its number on its level. What an ancestor's interval has
besides the node's own belongs to the node's siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import number_rows, write_once

#: Levels in one block, which so has at most 2 ** LEVELS nodes.
LEVELS = 8


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as text behind its number of bytes and a colon, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _level_above(nodes: Column) -> Column:
    pairs = F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), lambda i: F.slice(nodes, 2 * i + 1, F.lit(2)))
    return F.transform(pairs, lambda p: F.struct(
        p[0]["first"].alias("first"), F.element_at(p, -1)["last"].alias("last"), digest(_joined(p)).alias("digest")))


def _blocks(nodes: DataFrame, name: str) -> DataFrame:
    """Stored blocks of nodes that have (tree, number, in_tree, first, last, digest, row), ``in_tree`` being the tree's nodes on this level.

    A block has its (tree, number, in_tree), its ``nodes``, each node's ``path`` inside the block, and the block's ``top`` node.
    """
    blocks = nodes.groupBy("tree", F.shiftright("number", LEVELS).alias("number"), "in_tree").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "digest", "row"))).alias("nodes"))
    blocks = blocks.withColumn("level_0", F.transform("nodes", lambda n: F.struct(n["first"], n["last"], n["digest"])))
    for level in range(LEVELS):  # each level is a step of its own, so that Spark computes it once
        below = F.col(f"level_{level}")
        blocks = blocks.withColumn(f"level_{level + 1}", F.when(F.col("in_tree") > 1 << level, _level_above(below)).otherwise(below))

    def beside(node: Column, place: Column, level: int) -> Column:
        """What stands before and after the node's way up, among the children of its next ancestor."""
        children = F.slice(f"level_{level}", F.shiftright(place, level + 1) * 2 + 1, F.lit(2))
        step = F.struct(_joined(F.filter(children, lambda c: c["last"] <= node["first"])).alias("before"),
                        _joined(F.filter(children, lambda c: c["first"] >= node["last"])).alias("after"))
        return F.when(F.col("in_tree") > 1 << level, F.array(step)).otherwise(F.array().cast("array<struct<before:string,after:string>>"))

    paths = F.transform("nodes", lambda node, place: F.flatten(F.array(*[beside(node, place, k) for k in range(LEVELS)])))
    return write_once(blocks.select("tree", "number", "in_tree", "nodes", paths.alias("paths"), F.col(f"level_{LEVELS}")[0].alias("top")), name)


def _to_the_roots(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, from the leaves up, and each tree's root as (tree, leaves, digest)."""
    nodes, bands = leaves, []
    while True:
        bands.append(_blocks(nodes, f"{name}-{len(bands)}"))
        nodes = bands[-1].select("tree", "number", F.ceil(F.col("in_tree") / (1 << LEVELS)).alias("in_tree"), "top.*", F.lit(None).alias("row"))
        if nodes.where("in_tree > 1").isEmpty():
            return bands, nodes.select("tree", F.col("last").alias("leaves"), "digest")


def _down_to_the_leaves(bands: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(tree, row, leaf, path) and the further columns of ``roots`` (tree, leaves, path, ...) for each leaf."""
    more = [c for c in roots.columns if c not in ("tree", "leaves", "path")]
    above = roots.select(F.col("tree").alias("of_tree"), F.lit(0).cast("long").alias("of_number"), F.lit(0).cast("long").alias("first"),
                         F.col("leaves").alias("last"), F.col("path").alias("way_up"), *more)
    for blocks in reversed(bands):
        inside = (F.col("first") <= F.col("top.first")) & (F.col("top.last") <= F.col("last"))
        met = blocks.join(above.hint("merge"), F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("number") == F.col("of_number")) & inside)
        each = met.select("tree", "number", "way_up", *more, F.posexplode(F.arrays_zip("nodes", "paths")).alias("place", "n"))
        nodes = each.select("tree", (F.shiftleft("number", LEVELS) + F.col("place")).alias("number"), "n.nodes.*",
                            F.concat("n.paths", "way_up").alias("path"), *more)
        above = nodes.select(F.col("tree").alias("of_tree"), F.col("number").alias("of_number"), "first", "last",
                             F.col("path").alias("way_up"), *more)
    return nodes.select("tree", "row", F.col("digest").alias("leaf"), "path", *more)


def _as_leaves(numbered: DataFrame, tree: str, row: Column) -> DataFrame:
    return numbered.select(F.col(tree).alias("tree"), F.col("position").alias("number"), F.col("in_group").alias("in_tree"),
                           F.col("position").alias("first"), (F.col("position") + 1).alias("last"), "digest", row.alias("row"))


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                    group_column: str = "lang", id_column: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """(id, group, leaf, path, subroot, root) of every row, and the columns ``keep``, which need an order.

    Leaves are ordered by id in their group, and groups by their text's bytes, null first in both. Rows with equal ids are ordered by
    their digests, so equal tables have equal roots however they are stored. A null value differs from an
    empty one. ``path`` has a step for each level: the digests before and after the node there. An empty table has no rows.
    """
    rows = write_once(docs.select(F.col(group_column).cast("string").alias("group"), F.col(id_column).alias("id"), row_digest(*columns).alias("digest"),
                                  F.struct(F.col(id_column).alias("id"), *[F.col(c).alias(f"kept_{c}") for c in keep]).alias("row")), "manifest-rows")
    bands, roots = _to_the_roots(_as_leaves(number_rows(rows, "group", ["id", "digest"], "manifest-leaves"), "group", F.col("row")), "manifest-nodes")
    groups = number_rows(write_once(roots.withColumn("all", F.lit("all")), "manifest-groups"), "all", ["tree"], "manifest-groups-numbered")
    upper, root = _to_the_roots(_as_leaves(groups, "all", F.struct("tree", "leaves")), "manifest-top")
    steps = F.array().cast("array<struct<before:string,after:string>>")
    tops = _down_to_the_leaves(upper, root.select("tree", "leaves", steps.alias("path"), F.col("digest").alias("root")))
    tops = write_once(tops.select("row.tree", "row.leaves", "path", F.col("leaf").alias("subroot"), "root"), "manifest-subroots")
    return _down_to_the_leaves(bands, tops).select(
        F.col("row.id").alias(id_column), F.col("tree").alias(group_column), "leaf", "path", "subroot", "root",
        *[F.col(f"row.kept_{c}").alias(c) for c in keep])


def root_from(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: digest(step["before"], node, step["after"]))


def path_digest(path: str | Column) -> Column:
    """One digest for all of a path's steps, from the leaf up."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def changed_rows(docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                 id_column: str = "doc_id") -> DataFrame:
    """Ids of rows that don't lead to the manifest's root, or that only one of the two has, with ``change``.

    ``change`` is 'changed', 'added' or 'removed'. Only the given documents are read, so a part of a dataset can be checked on its own by
    leaving out what is 'removed'. A repeated id is changed if any of its rows leads elsewhere.
    """
    now = docs.select(F.col(id_column).alias("id"), row_digest(*columns).alias("now"))
    then = manifest.select(F.col(id_column).alias("of_id"), "leaf", "path", "root")
    joined = now.join(then, F.col("id").eqNullSafe(F.col("of_id")), "full")
    change = F.when(F.col("leaf").isNull(), "added").when(F.col("now").isNull(), "removed").when(
        root_from("now", "path") != F.col("root"), "changed")
    return joined.select(F.coalesce("id", "of_id").alias(id_column), change.alias("change")).where("change is not null").distinct()
