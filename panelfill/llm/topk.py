"""Exact search for the largest inner products with ball trees.

The vectors are dealt into shards, each with a ball tree: a binary tree whose nodes keep the centre and
radius of their vectors. No vector of a node can score more with a query than centre times query plus
radius times the query's length, so a search opens nodes in order of that bound and stops when it falls
below the k-th best score so far. Each query is first searched in one shard; its k-th score there is
shared with the searches in all others, which drop most of their nodes at once.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfill.llm.common import shuffle_partitions, stored

LEAF_ROWS = 64
SHARD_ROWS = 20_000
QUERIES_AT_ONCE = 2_000
TREE_SCHEMA = "shard int, width int, ids binary, points binary, centres binary, radii binary"
HIT_SCHEMA = "query_id long, query_vector array<long>, vec_id long, score long"


def whole_components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL for a vector with a NULL or non-finite component."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < math.inf), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; one that is shorter than the others has zeros for what it lacks."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector
    return table


class BallTree:
    """Node i has the children 2i+1 and 2i+2; each level halves the rows that lie in the tree's order."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, centres: np.ndarray, radii: np.ndarray):
        self.ids, self.points, self.centres, self.radii = ids, points, centres, radii

    @staticmethod
    def spans(rows: int) -> list[tuple[int, int]]:
        depth = max(0, math.ceil(math.log2(max(rows, 1) / LEAF_ROWS)))
        return [(rows * i >> d, rows * (i + 1) >> d) for d in range(depth + 1) for i in range(1 << d)]

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> BallTree:
        order, spans = np.arange(len(ids)), cls.spans(len(ids))
        centres, radii = np.zeros((len(spans), points.shape[1])), np.zeros(len(spans))
        for node, (start, end) in enumerate(spans):
            own = points[order[start:end]].astype(np.float64)
            if not len(own):
                continue
            centres[node] = own.mean(axis=0)
            away = np.linalg.norm(own - centres[node], axis=1)
            radii[node] = away.max()
            if 2 * node + 2 < len(spans):  # split between the farthest vector and the one farthest from it
                first = own[away.argmax()]
                second = own[np.linalg.norm(own - first, axis=1).argmax()]
                order[start:end] = order[start:end][np.argsort(own @ (second - first), kind="stable")]
        return cls(ids[order], points[order], centres, radii)

    def search(self, query: np.ndarray, own_id: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k``, ties to smaller ids, leaving out scores below ``least``."""
        spans, length = self.spans(len(self.ids)), float(np.linalg.norm(query.astype(np.float64)))
        # The slack covers rounding in the bounds; scores themselves are whole numbers.
        bounds = self.centres @ query + self.radii * length
        bounds += 1e-9 * (np.abs(bounds) + self.radii * length) + 1e-6
        waiting, ids, scores = [(-bounds[0], 0)], np.zeros(0, np.int64), np.zeros(0, np.int64)
        while waiting and -waiting[0][0] >= least:
            _, node = heapq.heappop(waiting)
            if 2 * node + 2 < len(spans):
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            start, end = spans[node]
            found = self.points[start:end] @ query
            good = (found >= least) & (self.ids[start:end] != own_id)
            ids, scores = np.append(ids, self.ids[start:end][good]), np.append(scores, found[good])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, scores[-1])
        return ids, scores


def _tree(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    width = int(rows["vector"].map(len).max())
    tree = BallTree.build(rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"], width))
    return pd.DataFrame([{"shard": key[0], "width": width, "ids": tree.ids.tobytes(), "points": tree.points.tobytes(),
                          "centres": tree.centres.tobytes(), "radii": tree.radii.tobytes()}])


def _search(k: int):
    def run(queries: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(queries) and len(trees):
            row = trees.iloc[0]
            width = max(int(row["width"]), 0)
            ids = np.frombuffer(row["ids"], np.int64)
            tree = BallTree(ids, np.frombuffer(row["points"], np.int64).reshape(len(ids), width),
                            np.frombuffer(row["centres"]).reshape(-1, width), np.frombuffer(row["radii"]))
            for query_id, vector, least in zip(queries["query_id"], queries["query_vector"], queries["least"]):
                query = _matrix([vector[:width]], width)[0]
                found = tree.search(query, query_id, k, -math.inf if pd.isna(least) else float(least))
                hits += [(query_id, vector, i, s) for i, s in zip(*found)]
        return pd.DataFrame(hits, columns=["query_id", "query_vector", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Components are made whole by ``floor(scale * x)``. Queries are the rows where ``is_query`` holds; the
    rows with a query's own id are no candidates for it. Ties go to the smaller id. NULL vectors, those
    with a NULL or non-finite component and rows without an id take no part. Rows that repeat both id and
    vector count once; an id with several vectors is answered for each.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select(F.col(id_column).cast("long").alias("vec_id"), whole_components(vector, scale).alias("vector"),
                                 F.coalesce(is_query, F.lit(False)).alias("asked"))
                  .where("vec_id is not null and vector is not null").dropDuplicates(["vec_id", "vector"]), "vectors")
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    shards = max(math.ceil(count / SHARD_ROWS), min(shuffle_partitions(spark), math.ceil(count / (8 * LEAF_ROWS))), 1)
    blocks = max(1, math.ceil(asked / QUERIES_AT_ONCE))
    trees = stored(rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
                   .groupBy("shard").applyInPandas(_tree, TREE_SCHEMA), "ball-trees")
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = (rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"))
               .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
               .withColumn("home", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(shards)).cast("int")))

    def search(asking: DataFrame) -> DataFrame:
        return asking.groupBy("shard", "block").cogroup(trees.groupBy("shard", "block")).applyInPandas(_search(k), HIT_SCHEMA)

    first = stored(search(queries.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long"))), "first-hits")
    # A shard with fewer than k candidates gives no bound.
    bounds = (first.groupBy("query_id", "query_vector").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= k).drop("n"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("home"))
    rest = search(queries.join(bounds, ["query_id", "query_vector"], "left").withColumn("shard", F.explode(others)))
    best = Window.partitionBy("query_id", "query_vector").orderBy(F.col("score").desc(), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
