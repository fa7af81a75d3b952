"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a
tree above them, whose root stands for the whole dataset. A row's proof holds the
digests beside its path, so that anyone with the row, its proof and the root can
tell whether the row has changed, without reading any other row.

Proofs come from pointer jumping. At first every node holds the siblings on the
step to its parent. Each self-join appends to a node's siblings those that the
node at the end of its path holds, which doubles the length of all paths. So trees
of d levels take about log2(d) joins. Nodes far up are few, which leaves only the
first joins with anything to shuffle on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qa_analytics.llm.common import stored
from qa_analytics.sources.tables import load

#: Neighbouring nodes under one parent.
ARITY = 3
#: Digests beside each step of a path, those before the path's own node and those after it.
PROOF = "array<struct<before: binary, after: binary>>"


def no_steps() -> Column:
    return F.array().cast(PROOF)


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the given values: '-' for null, else the UTF-8 length, a colon and the value."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def parent_digest(children: Column) -> Column:
    """Digest over the hexadecimal text of the children's digests, given end to end."""
    return F.unhex(F.sha2(hex_text(children), 256))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: parent_digest(F.concat(step["before"], node, step["after"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof end to end, from the leaf to the root and left to right."""
    flat = F.flatten(F.transform(proof, lambda step: F.array(step["before"], step["after"])))
    return F.aggregate(flat, F.lit(b""), lambda all_before, digest: F.concat(all_before, digest))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each leaf's position in its tree, from 0, and the tree's number of leaves.

    Leaves are sorted over all partitions, so that a tree of any size is numbered by
    many tasks. Only one row for each tree and partition is ordered in a window.
    """
    placed = stored(
        leaves.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}),
        "merkle-leaves",
    )
    tree = Window.partitionBy("tree")
    runs = (
        placed.groupBy("tree", "part")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select(
            "tree", "part",
            (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("size"),
        )
    )
    return placed.join(runs, ["tree", "part"]).select(
        "tree", "size", (F.col("at") + F.col("shift")).alias("pos"), "digest", "row"
    )


def _runs(leaves: DataFrame) -> list[DataFrame]:
    """For each level, its nodes in runs of neighbours under one parent: (tree, size, pos, nodes)."""
    levels, nodes = [], leaves
    no_row = F.lit(None).cast(leaves.schema["row"].dataType)
    while True:
        runs = stored(
            nodes.groupBy("tree", "size", F.expr(f"pos div {ARITY}").alias("pos")).agg(
                F.array_sort(F.collect_list(F.struct("pos", "digest", "row"))).alias("nodes")
            ),
            "merkle-level",
        )
        levels.append(runs)
        largest = runs.agg(F.max("size")).first()[0]
        if largest is None or largest <= ARITY:
            return levels
        nodes = runs.where(F.col("size") > ARITY).select(
            "tree", F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"), "pos",
            _over(F.col("nodes")).alias("digest"), no_row.alias("row"),
        )


def _joined(nodes: Column) -> Column:
    return F.aggregate(nodes, F.lit(b""), lambda before, node: F.concat(before, node["digest"]))


def _over(nodes: Column) -> Column:
    return parent_digest(_joined(nodes))


def _steps(runs: DataFrame, level: int) -> DataFrame:
    """Every node of a level with the siblings on the step to its parent; a lone leaf has no step."""
    step = F.struct(
        _joined(F.expr("slice(nodes, 1, k)")).alias("before"),
        _joined(F.expr(f"slice(nodes, k + 2, {ARITY})")).alias("after"),
    )
    return runs.select("tree", "size", "nodes", F.posexplode("nodes").alias("k", "node")).select(
        F.lit(level).alias("level"), "tree", "node.pos", "node.digest", "node.row",
        F.when(F.col("size") > 1, F.array(step)).otherwise(no_steps()).alias("proof"),
    )


def _proofs(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Proofs of ``leaves(tree, digest, row, *order)`` within their trees, and each tree's root."""
    levels = _runs(_numbered(leaves, order))
    top = F.when(F.col("size") == 1, F.expr("nodes[0].digest")).otherwise(_over(F.col("nodes")))
    roots, paths = None, None
    for level, runs in enumerate(levels):
        ended = runs.where(F.col("size") <= ARITY).select("tree", top.alias("digest"))
        steps = _steps(runs, level)
        roots = ended if roots is None else roots.unionByName(ended)
        paths = steps if paths is None else paths.unionByName(steps)
    reach = 1
    while reach < len(levels):
        if reach > 1:
            paths = stored(paths, "merkle-paths")
        # Only nodes that a later jump can land on keep their paths.
        landing = paths.where(F.col("level") % (2 * reach) == reach).select(
            (F.col("level") - reach).alias("level"), "tree", F.col("pos").alias("up"), F.col("proof").alias("more")
        )
        paths = (
            paths.where(F.col("level") % (2 * reach) == 0)
            .withColumn("up", F.expr(f"pos div {ARITY ** reach}L"))
            .join(landing, ["level", "tree", "up"], "left")
            .select(
                "level", "tree", "pos", "digest", "row",
                F.concat("proof", F.coalesce("more", no_steps())).alias("proof"),
            )
        )
        reach *= 2
    return paths.select("tree", "digest", "row", "proof"), roots


def inclusion_proofs(rows: DataFrame, leaf: str, group: str, *order: str) -> DataFrame:
    """``rows`` with the columns ``subroot``, ``root`` and ``proof`` added.

    ``leaf`` names the column with each row's digest. The rows of a group form a
    tree in the given order, and the groups' roots form one above, in order of the
    group's UTF-8 bytes. Nulls come first, as a group of their own and within the
    order. Rows that tie are ordered by digest, so equal rows take neighbouring
    places. A group of one row has that row's digest as its root. An empty table
    gives no rows. Existing columns named like the new ones are replaced.
    """
    keys = [f"k{i}" for i in range(len(order))]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        name.alias("tree"), F.col(leaf).alias("digest"), F.struct("*").alias("row"),
        *[F.col(c).alias(k) for c, k in zip(order, keys)],
    )
    paths, subroots = _proofs(leaves, [*keys, "digest"])
    named = subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    upper, root = _proofs(named, ["row"])
    upper = upper.join(root.withColumnRenamed("digest", "root"), "tree").select(
        F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("more")
    )
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return paths.join(upper, "tree").select(*kept, "subroot", "root", F.concat("proof", "more").alias("proof"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle manifest of the documents by source, with a check that finds altered rows.

    In every second document, by the CRC-32 of its id, the line ends are deleted
    before its proof is checked. ``verified`` is false where that changed the text.
    """
    docs = load(spark, sf_dir, "documents")

    def digest(text: Column) -> Column:
        return row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    altered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 2 == 0
    seen = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(seen).alias("seen"))
    leaves = stored(leaves, "row-digests")  # sorting reads its input twice, the texts only once
    proven = inclusion_proofs(leaves, "leaf", "source", "doc_id").withColumn("again", folded(F.col("seen"), F.col("proof")))
    return proven.select(
        "doc_id",
        *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(hex_text(siblings(F.col("proof"))), 256).alias("proof_sha256"),
        hex_text(F.col("again")).alias("folded_root"),
        (F.col("again") == F.col("root")).alias("verified"),
    )
