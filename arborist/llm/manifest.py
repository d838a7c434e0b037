"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof that it belongs to it.

Rows are leaves, ordered within their tree; as many consecutive nodes as the
fanout says are hashed into one above them, until one is left. A partition is
an aligned run of leaves, few enough for one task to hash their subtree.

The levels above are climbed by a butterfly exchange. In every round, groups
of partitions, one out of each of the neighbouring subtrees, swap
the roots that they have reached. Each of them then hashes the node above for
itself. That repeats some hashing, but every partition collects the upper part
of its proofs on the way up, and nothing has to be handed down afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arborist.llm.storage import stored
from arborist.operators.prepare import number_rows

#: A step up: how many siblings stand before the node, and all its siblings in order.
PATH = "array<struct<before: int, siblings: array<string>>>"


@dataclass(frozen=True)
class Shape:
    """Nodes under one node, and how many levels one task hashes for itself."""

    fanout: int = 16
    local_levels: int = 3

    @property
    def span(self) -> int:
        """Leaves of a partition."""
        return self.fanout**self.local_levels


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in UTF-8 bytes, a colon and the value; `-` if null."""
    texts = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""

    def above(node: Column, step: Column) -> Column:
        left = F.slice(step["siblings"], F.lit(1), step["before"])
        right = F.slice(step["siblings"], step["before"] + 1, F.size(step["siblings"]))
        return F.sha2(F.concat(F.array_join(left, ""), node, F.array_join(right, "")), 256)

    return F.aggregate(path, leaf, above)


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: step["siblings"])), ""), 256)


def local_levels(leaves: list[str], alone: bool, shape: Shape) -> list[list[str]]:
    """The nodes of one partition's subtree, level by level, its root last.

    A partition that is `alone` in its tree stops at the first single node.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= shape.local_levels:
        nodes = levels[-1]
        runs = ("".join(nodes[k : k + shape.fanout]) for k in range(0, len(nodes), shape.fanout))
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _ordered(rows: pa.Table) -> pa.Table:
    return rows.sort_by("place").combine_chunks()


def subtree_roots(leaves: DataFrame, shape: Shape) -> DataFrame:
    """The root of every partition: tree, partition, node, and partitions, how many its tree has."""

    def build(rows: pa.Table) -> pa.Table:
        rows = _ordered(rows)
        partitions = rows["partitions"][0].as_py()
        root = local_levels(rows["leaf"].to_pylist(), partitions == 1, shape)[-1][0]
        return pa.table(
            [rows["tree"][:1], rows["partition"][:1], pa.array([root]), rows["partitions"][:1]],
            names=["tree", "partition", "node", "partitions"],
        )

    parts = leaves.select("tree", "partition", "partitions", "place", "leaf").groupBy("tree", "partition")
    return parts.applyInArrow(build, "tree string, partition long, node string, partitions long")


def exchange(state: DataFrame, width: int, fanout: int) -> DataFrame:
    """One round: partitions whose subtrees span `width` of them swap roots and hash the node above.

    The last subtree of a tree may have fewer partitions than its neighbours.
    Its partitions then take part in several groups, so that none misses its root.
    """
    nodes = F.ceil(F.col("partitions") / width)
    spot, place = F.col("partition") % width, F.floor(F.col("partition") / width)
    last = F.col("partitions") - (nodes - 1) * width
    climbing = state.where(nodes > 1)
    key = ["tree", F.floor(place / fanout).alias("parent")]
    seats = F.when(place == nodes - 1, F.sequence(spot, F.lit(width - 1).cast("long"), last)).otherwise(F.array(spot))
    swapped = (
        climbing.select(*key, F.explode(seats).alias("spot"), F.struct(place.alias("place"), "node").alias("root"))
        .groupBy("tree", "parent", "spot")
        .agg(F.sort_array(F.collect_list("root"))["node"].alias("run"))
    )
    before = (F.col("place") % fanout).cast("int")
    siblings = F.concat(F.slice("run", F.lit(1), before), F.slice("run", before + 2, F.lit(fanout)))
    climbed = (
        climbing.select("*", key[1], spot.alias("spot"), place.alias("place"))
        .join(swapped, ["tree", "parent", "spot"])
        .withColumn("path", F.concat("path", F.array(F.struct(before.alias("before"), siblings.alias("siblings")))))
        .withColumn("node", F.sha2(F.array_join("run", ""), 256))
    )
    return climbed.select(state.columns).unionByName(state.where(nodes <= 1))


def climbed(leaves: DataFrame, shape: Shape) -> DataFrame:
    """The root of each partition's tree and the path that leads there: tree, partition, node, path."""
    state = subtree_roots(leaves, shape).withColumn("path", F.array().cast(PATH))
    state, width = stored(state, "subtrees"), 1
    most = state.agg(F.max("partitions")).first()[0] or 0
    while width < most:
        state, width = stored(exchange(state, width, shape.fanout), "subtrees"), width * shape.fanout
    return state.drop("partitions")


def placed_leaves(leaves: DataFrame, order: Sequence[str], shape: Shape) -> DataFrame:
    """Leaves with their place in their tree, their partition and the number of partitions of the tree."""
    placed = number_rows(leaves, "place", [*order, "leaf"], within=["tree"])
    sizes = placed.groupBy("tree").agg(F.ceil(F.count("*") / shape.span).alias("partitions"))
    return stored(placed.join(sizes, "tree").withColumn("partition", F.floor(F.col("place") / shape.span)), "leaves")


def with_paths(leaves: DataFrame, upper: DataFrame, shape: Shape) -> DataFrame:
    """Leaves with their whole path, given that from the root of their partition on.

    `upper` has one row per partition; its other columns go to all leaves of it.
    """
    kept = leaves.drop("place", "partition", "partitions", "path")
    given = upper.drop("tree", "partition", "path")
    own, others = kept.columns, given.columns
    kind = pa.list_(pa.struct([("before", pa.int32()), ("siblings", pa.list_(pa.string()))]))

    def attach(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = _ordered(rows)
        levels = local_levels(rows["leaf"].to_pylist(), rows["partitions"][0].as_py() == 1, shape)
        above = upper["path"][0].as_py()
        paths = []
        for place in range(len(rows)):
            path = []
            for nodes in levels[:-1]:
                before = place % shape.fanout
                first = place - before
                path.append({"before": before, "siblings": nodes[first:place] + nodes[place + 1 : first + shape.fanout]})
                place //= shape.fanout
            paths.append(path + above)
        same = upper.take([0] * len(rows)).select(others)
        return pa.table([*rows.select(own), *same, pa.array(paths, kind)], names=[*own, *others, "path"])

    schema = StructType([*kept.schema, *given.schema, upper.schema["path"]])
    key = ["tree", "partition"]
    return leaves.groupBy(*key).cogroup(upper.groupBy(*key)).applyInArrow(attach, schema)


def merkle_manifest(leaves: DataFrame, group: str, order: Sequence[str], shape: Shape = Shape()) -> DataFrame:
    """Add to every row the `subroot` of its group, the `root` of all, and the `path` between leaf and root.

    `leaves` has a column `leaf` of hexadecimal digests, such as `row_digest`
    gives. Rows with the same `group` form a tree, ordered by `order`, and the
    roots of these trees another one, ordered by the group's text, null first.
    Equal rows are leaves of their own; rows equal in `order` go by their
    digests. An empty table has no root. Other columns are kept, but for those
    named like the new ones.
    """
    # Null groups are a tree, too, and come before the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    row = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "path")])
    leaves = stored(leaves.select(row.alias("row"), tree.alias("tree"), "leaf"), "digests")
    leaves = placed_leaves(leaves, [f"row.{c}" for c in order], shape)
    upper = climbed(leaves, shape)
    subroots = upper.where("partition = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("node").alias("leaf"))
    groups = placed_leaves(subroots, ["of"], shape)
    top = with_paths(groups, climbed(groups, shape).withColumnRenamed("node", "root"), shape)
    top = stored(top.select(F.col("of").alias("tree"), "root", F.col("path").alias("rest")), "roots")
    whole = upper.join(top, "tree").select(
        "tree", "partition", F.concat("path", "rest").alias("path"), F.col("node").alias("subroot"), "root"
    )
    return with_paths(leaves, whole, shape).select("row.*", "subroot", "root", "path")


def documents_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents by source, checked against texts of which a fifth were altered.

    Where 5 divides the CRC of the doc_id, the text that is checked has its
    A-Z in lower case. The proof then no longer leads to the root, unless the
    text had no such letters.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    checked = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, altered).otherwise(F.col("text"))
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", row_digest([*values, F.col("text")]).alias("leaf"), row_digest([*values, checked]).alias("found")
    )
    manifest = merkle_manifest(leaves, "source", ["doc_id"]).withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
