"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The planes of the trees are fitted on a bounded sample; every vector is then sent to one leaf of each tree. A query
walks all trees through one shared priority queue, which holds the branches not taken
by their distance from the plane, and so visits the most promising leaves of the whole forest.
The vectors in those leaves are ranked by their exact inner product.

Equal vectors travel as one vector with its smallest ids, which are the only
ones that can be among the nearest, so no number of copies fills a leaf.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Forest:
    """Complete binary trees; node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.depth, inner = depth, 2**depth - 1
        self.planes = random.standard_normal((trees, inner, sample.shape[1]))
        self.planes /= np.linalg.norm(self.planes, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner))
        for tree in range(trees):
            sides = sample @ self.planes[tree].T
            rows = {0: np.arange(len(sample))}
            for node in range(inner):
                here = rows.pop(node)
                side = sides[here, node]
                self.cuts[tree, node] = np.median(side) if len(here) else 0.0
                left = side <= self.cuts[tree, node]
                rows[2 * node + 1], rows[2 * node + 2] = here[left], here[~left]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(vectors), len(self.planes)), np.int64)
        for tree in range(len(self.planes)):
            sides = vectors @ self.planes[tree].T - self.cuts[tree]
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (sides[np.arange(len(vectors)), node] > 0)
            found[:, tree] = node - (2**self.depth - 1)
        return found

    def visits(self, vectors: np.ndarray, leaves: int) -> Iterator[list[tuple[int, int]]]:
        """For each query the ``leaves`` most promising (tree, leaf) pairs of the forest."""
        inner = 2**self.depth - 1
        sides = np.einsum("qd,tnd->qtn", vectors, self.planes, optimize=True) - self.cuts
        for side in sides:
            queue = [(-math.inf, tree, 0) for tree in range(len(self.planes))]
            found = []
            while queue and len(found) < leaves:
                worst, tree, node = heapq.heappop(queue)
                while node < inner:
                    margin = side[tree, node]
                    near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                    heapq.heappush(queue, (max(worst, abs(margin)), tree, far))
                    node = near
                found.append((tree, node - inner))
            yield found


def _dealt(ids: np.ndarray, shares: int) -> np.ndarray:
    """A share for each id; ids with a common factor are spread as well as others."""
    mixed = np.asarray(ids, np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)


def best_held(wanted: np.ndarray, there: np.ndarray, most: int, max_scores: int = 4_000_000) -> Iterator[np.ndarray]:
    """For each wanted vector the places of the ``most`` best ones there, and of all that are as good as the last of them.

    No more than ``max_scores`` are held at once.
    """
    step = max(1, max_scores // len(there))
    for at in range(0, len(wanted), step):
        scores = wanted[at : at + step] @ there.T
        least = np.partition(scores, -most, axis=1)[:, -most].copy()
        # Products of whole blocks round differently from single ones.
        least -= 1e-12 * np.maximum(scores.max(axis=1), -scores.min(axis=1))
        for row, bound in zip(scores, least, strict=True):
            yield np.flatnonzero(row >= bound)


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    trees: int = 8,
    leaf_rows: int = 800,
    visited_share: float = 0.13,
    max_sample: int = 20_000,
    query_rows: int = 25_000,
) -> DataFrame:
    """The ``k`` nearest other rows found for every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the inner product in double precision;
    ties go to the smaller id. All rows are indexed. The trees are fitted on at most
    ``max_sample`` vectors; they grow with the table until a leaf holds about
    ``leaf_rows`` vectors, or the sample is used up, when each leaf is searched in blocks of that size. A query visits
    ``visited_share`` of all leaves: more finds more of the true neighbours, for more work. Queries are dealt into
    shares of about ``query_rows``, and a task compares one share with one block, so its memory does not grow with the table.

    Rows take no part if the id is null, or the vector is null, zero, of another
    length than most, or holds a null, NaN or infinity. Repeated rows count once. No usable row gives no result.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        & F.exists("vector", lambda x: x != 0)
    )
    counts = F.count("*").alias("rows"), F.count_if(is_query(F.col("id"))).alias("queries")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(*counts).orderBy(F.desc("rows"), "size").first()
    length, rows, queries = sizes or (1, 0, 0)
    usable = usable.where(F.size("vector") == length)

    taken = usable.select("vector").orderBy(F.xxhash64("id")).limit(max_sample).collect()
    sample = np.array([row.vector for row in taken], float).reshape(-1, length)
    depth = max(0, min(round(math.log2(max(1, rows / leaf_rows))), int(math.log2(max(1, len(sample) / 16)))))
    blocks = max(1, math.ceil(rows / 2**depth / (4 * leaf_rows)))
    shares = max(1, math.ceil(queries / query_rows))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(sample, trees, depth))
    visited = max(1, math.ceil(visited_share * trees * 2**depth))

    same = Window.partitionBy("vector").orderBy("id")
    distinct = (
        usable.withColumn("place", F.dense_rank().over(same))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves = forest.value.leaves(np.stack(frame["vector"]))
            blocks_of = _dealt([ids[0] for ids in frame["ids"]], blocks)
            for tree in range(trees):
                for share in range(shares):
                    yield frame.assign(tree=tree, leaf=leaves[:, tree], block=blocks_of, share=share)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, 2_000_000 // length)
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                ids, held = part["id"].to_numpy(), part["vector"].to_numpy()
                own = _dealt(ids, shares)
                found = np.array(list(forest.value.visits(np.stack(held), visited)), np.int64)
                for begin in range(0, found.shape[0] * found.shape[1] * blocks, step):
                    row = np.arange(begin, min(begin + step, found.shape[0] * found.shape[1] * blocks))
                    query, nth = np.divmod(row // blocks, found.shape[1])
                    tree, leaf = found[query, nth].T
                    columns = {"id": ids[query], "vector": held[query], "tree": tree, "leaf": leaf}
                    yield pd.DataFrame({**columns, "block": row % blocks, "share": own[query]})

    place = "tree long, leaf long, block long, share long"
    stored = distinct.mapInPandas(index, f"vector array<double>, ids array<long>, {place}")
    asked = usable.where(is_query(F.col("id"))).distinct().mapInPandas(visit, f"id long, vector array<double>, {place}")

    def rank_leaf(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame(columns=["query_id", "ids", "scores"], dtype=object)
        wanted, there = np.stack(queries["vector"]), np.stack(held["vector"])
        most = min(k + 1, len(there))
        ids = held["ids"].to_numpy()
        first = np.array([own[0] for own in ids])
        rows = []
        for query, vector, places in zip(queries["id"], wanted, best_held(wanted, there, most), strict=True):
            scores = (there[places] * vector).sum(axis=1)
            best = np.lexsort((first[places], -scores))[:most]
            places, scores = places[best], scores[best]
            rows.append((query, np.concatenate(ids[places]), np.repeat(scores, [len(i) for i in ids[places]])))
        return pd.DataFrame(rows, columns=["query_id", "ids", "scores"])

    def rank_all(found: pd.DataFrame) -> pd.DataFrame:
        query = found["query_id"].iloc[0]
        ids, scores = np.concatenate(found["ids"].tolist()), np.concatenate(found["scores"].tolist())
        order = np.lexsort((ids, -scores))
        _, first = np.unique(ids[order], return_index=True)
        order = order[np.sort(first)]
        order = order[ids[order] != query][:k]
        return pd.DataFrame(
            {"query_id": query, "rank": np.arange(1, len(order) + 1), id_col: ids[order], "score": scores[order]}
        )

    keys = ("tree", "leaf", "block", "share")
    in_leaves = asked.groupBy(*keys).cogroup(stored.groupBy(*keys))
    candidates = in_leaves.applyInPandas(rank_leaf, "query_id long, ids array<long>, scores array<double>")
    return candidates.groupBy("query_id").applyInPandas(
        rank_all, f"query_id long, rank int, `{id_col}` long, score double"
    )
