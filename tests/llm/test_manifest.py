"""Roots and proofs against a tree hashed in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from arborist.llm.manifest import Shape, folded, merkle_manifest, row_digest, siblings_digest

SCHEMA = "source string, doc_id long, text string, path string, place int"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and per leaf its siblings from the leaf up."""
    siblings, nodes, spots = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for own, spot in zip(siblings, spots):
            own += [n for k, n in enumerate(runs[spot // fanout]) if k != spot % fanout]
        nodes, spots = [digest(r) for r in runs], [s // fanout for s in spots]
    return nodes[0], siblings


def made_up_rows():
    """Sources of many sizes, one of them missing and one empty, texts with odd characters, and a row that comes twice."""
    rows = [("hot", k * 3, f"Text {k}", "x", 1) for k in range(230)]
    rows += [(None, k, None, None, None) for k in range(28)] + [("", 5, "é", "y", 2), ("Zo", -4, "a\nb", "z", 3)]
    rows += [(f"s{k}", k, f"{k}", "", 0) for k in range(12)]
    return [*rows, rows[7]]


@pytest.mark.parametrize("shape", [Shape(3, 1), Shape()])
def test_roots_and_proofs_are_those_of_one_big_tree(spark, shape):
    rows = made_up_rows()
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[0] == s), key=lambda r: r[1]) for s in sources]
    trees = [tree([digest(map(written, r[:3])) for r in g], shape.fanout) for g in groups]
    root, tops = tree([r for r, _ in trees], shape.fanout)
    expected = [
        (r[0], r[1], subroot, root, digest(own + top), root)
        for g, (subroot, siblings), top in zip(groups, trees, tops)
        for r, own in zip(g, siblings)
    ]
    leaves = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = leaves.withColumn("leaf", row_digest([F.col(c) for c in ("source", "doc_id", "text")]))
    found = merkle_manifest(leaves, "source", ["doc_id"], shape)
    found = found.select(
        "source", "doc_id", "subroot", "root", siblings_digest(F.col("path")), folded(F.col("leaf"), F.col("path"))
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_an_altered_row_does_not_lead_to_the_root(spark):
    leaves = spark.range(40).select("id", F.lit("a").alias("source"), row_digest([F.col("id")]).alias("leaf"))
    changed = row_digest([F.when(F.col("id") == 7, -7).otherwise(F.col("id"))])
    manifest = merkle_manifest(leaves, "source", ["id"]).where(folded(changed, F.col("path")) != F.col("root"))
    assert [r.id for r in manifest.collect()] == [7]


def test_an_empty_table_and_a_single_row(spark):
    leaves = spark.range(1).select("id", F.lit("a").alias("source"), row_digest([F.col("id")]).alias("leaf"))
    assert merkle_manifest(leaves.limit(0), "source", ["id"]).collect() == []
    (row,) = merkle_manifest(leaves, "source", ["id"]).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
