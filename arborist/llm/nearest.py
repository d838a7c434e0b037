"""Exact search for the vectors with the highest inner products, by metric trees.

An inner product is no distance, but with one more coordinate that gives all
candidates the same norm, the nearest vector is the one with the highest
product. Candidates are dealt into blocks, and each block becomes an M-tree:
pages with a centre, a covering radius and the members' distances to the centre.
Queries search together: each opens its nearest page first and skips whatever
the triangle inequality already rules out, and those that open the same page
compare with its members in one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task; their numbers bound its memory.
BLOCK = 4096
PAGE, FANOUT = 512, 12
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Page:
    """A node: its centre, the radius covering all below it, and its members or children.

    `to_members` holds the distance from the centre to each member.
    """

    centre: np.ndarray
    radius: float
    members: np.ndarray | None = None
    to_members: np.ndarray | None = None
    children: list[Page] = field(default_factory=list)


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(1))


def build_tree(points: np.ndarray, members: np.ndarray) -> Page:
    """The M-tree of the given rows of `points`."""
    centre = points[members].mean(0)
    away = distances(points[members], centre)
    radius = float(away.max())
    # Copies, however many, cannot be told apart.
    if len(members) <= PAGE or (points[members] == points[members[0]]).all():
        return Page(centre, radius, members, away)
    # Pivots far from each other make compact pages.
    pivots, nearest = [int(away.argmax())], np.full(len(members), np.inf)
    owner = np.zeros(len(members), np.int64)
    for k in range(FANOUT):
        reach = distances(points[members], points[members[pivots[k]]])
        owner[reach < nearest] = k
        nearest = np.minimum(nearest, reach)
        if k + 1 < FANOUT:
            pivots.append(int(nearest.argmax()))
    children = [build_tree(points, part) for k in range(FANOUT) if len(part := members[owner == k])]
    return Page(centre, radius, children=children)


class ProductIndex:
    """An M-tree over integer vectors for the highest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        real = self.vectors.astype(float)
        norms = (real**2).sum(1)
        self.norm = float(norms.max())
        self.tree = build_tree(np.column_stack([real, np.sqrt(self.norm - norms)]), np.arange(len(ids)))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of each query's k best vectors but those with its `own` id, ties to smaller ids.

        Vectors are compared by rank: their number times the score, plus how
        many ids come after theirs. No two ranks are equal, and one matrix
        product gives them all.
        """
        n = len(self.ids)
        points = np.column_stack([queries.astype(float), np.zeros(len(queries))])
        level = (points**2).sum(1) + self.norm
        highest = n * (1 + (self.norm * float(level.max())) ** 0.5)
        # The fastest kind of number that holds every rank exactly.
        kind = np.float64 if highest < 2**52 else np.longdouble if highest < 2**62 else object
        asked = np.column_stack([queries.astype(kind), np.ones(len(queries), kind)])
        held = np.column_stack([self.vectors.astype(kind) * n, np.arange(n)[::-1].astype(kind)])
        best = np.full((len(queries), k), -np.inf, kind)
        reach = np.full(len(queries), np.inf)

        def compare(page: Page, rows: np.ndarray, away: np.ndarray) -> None:
            within = reach[rows]
            near = (page.to_members >= (away - within).min()) & (page.to_members <= (away + within).max())
            members = page.members[near]
            ranks = asked[rows] @ held[members].T
            mine = np.flatnonzero(np.isin(own[rows], self.ids[members]))
            ranks[mine] = np.where(self.ids[members] == own[rows[mine], None], -np.inf, ranks[mine])
            better = np.flatnonzero((ranks > best[rows, :1]).any(1))
            if len(better):
                rows = rows[better]
                best[rows] = np.sort(np.column_stack([best[rows], ranks[better]]), 1)[:, -k:]
                worst = best[rows, 0].astype(float) / n - 1
                reach[rows] = np.sqrt(np.maximum(0.0, level[rows] - 2 * worst)) + 1e-7 * (1 + np.sqrt(level[rows]))

        def visit(page: Page, rows: np.ndarray, away: np.ndarray) -> None:
            if page.members is not None:
                return compare(page, rows, away)
            to_children = np.column_stack([distances(points[rows], c.centre) for c in page.children])
            nearest = to_children.argmin(1)
            for first in (True, False):
                for c, child in enumerate(page.children):
                    to_child = to_children[:, c]
                    opens = ((nearest == c) == first) & (to_child - child.radius <= reach[rows])
                    if opens.any():
                        visit(child, rows[opens], to_child[opens])

        visit(self.tree, np.arange(len(queries)), distances(points, self.tree.centre))
        query, place = np.nonzero(best > -np.inf)
        ranks = best[query, place]
        scores = (ranks // n).astype(np.int64)
        return own[query], self.ids[n - 1 - (ranks % n).astype(np.int64)], scores


def whole_vectors(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k candidates of highest inner product: (query_id, rank, vec_id, score).

    Both tables have vec_id and an array<long> `vector`. A query is never
    compared with its own vec_id, nor with vectors of another length. Ties go
    to the smaller vec_id; queries with fewer candidates return them all.
    Every block of queries meets every block of candidates in one task.
    """
    blocks, query_blocks = (max(1, -(-table.count() // BLOCK)) for table in (candidates, queries))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return table.select(
            "vec_id", "vector", F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    def matrix(rows: pa.Table) -> np.ndarray:
        flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(rows), -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(asked) and len(held):
            index = ProductIndex(held["vec_id"].to_numpy(), matrix(held))
            found = index.search(asked["vec_id"].to_numpy(), matrix(asked), k)
        return pa.table(list(found), names=["query_id", "vec_id", "score"])

    cell = ("dims", "block", "query_block")
    found = (
        dealt(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*cell)
        .cogroup(dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*cell))
        .applyInArrow(search, FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(whole_vectors(F.col("embedding")))
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return top_products(vectors.where("vec_id % 50 = 0"), vectors)


#: The same matches by comparing every query with every vector.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""
