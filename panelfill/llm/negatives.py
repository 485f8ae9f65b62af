"""Mining hard negatives: rows of another label that score close to an anchor's positives.

Rows are dealt into shards. In each, they lie in buckets by length, and each bucket has the sorted values of
every coordinate of its directions. A score that counts needs a direction close enough to the anchor's, so each
coordinate must lie in a range around the anchor's own. The rows in range are intersected for the anchor's
largest coordinates, and only those that are left are multiplied out.

An anchor is searched in one shard first. The scores found there are what the other shards have to reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfill.llm.common import shuffle_partitions, stored
from panelfill.llm.topk import whole_components

BUCKET_ROWS = 2_048
SHARD_ROWS = 20_000
ANCHORS_AT_ONCE = 10_000
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 3
SHARD_SCHEMA = "shard int, ids binary, labels binary, points binary"
HIT_SCHEMA = "anchor_id long, version int, place int, vec_id long, score long"


class Bucket:
    """Rows of similar length, with the sorted values of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        lengths = np.linalg.norm(points.astype(np.float64), axis=1)
        self.longest = lengths.max()
        directions = points / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0).T.copy()

    def candidates(self, direction: np.ndarray, focus: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows whose cosine with ``direction`` may be ``least`` or more, judged by the coordinates in ``focus``."""
        if least <= 0:  # also asks for rows of length zero, which have no direction
            return slice(None)
        if least > 1 + 1e-9:
            return slice(0, 0)
        wide, chosen = math.acos(min(1.0, least)), None
        for f in focus:
            own = math.acos(max(-1.0, min(1.0, direction[f])))
            low, high = math.cos(min(math.pi, own + wide)) - 1e-9, math.cos(max(0.0, own - wide)) + 1e-9
            start, end = np.searchsorted(self.values[f], (low, high))
            if end - start < len(self.ids):
                inside = np.zeros(len(self.ids), bool)
                inside[self.order[start:end, f]] = True
                chosen = inside if chosen is None else chosen & inside
        return slice(None) if chosen is None else np.flatnonzero(chosen)


class LengthBuckets:
    """A shard's rows in buckets, longest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = np.argsort(-np.linalg.norm(points.astype(np.float64), axis=1), kind="stable")
        self.buckets = [Bucket(ids[o], labels[o], points[o]) for o in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))]

    def search(self, query: np.ndarray, own_id: int, label: int, same_label: bool, k: int,
               windows: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the best ``k`` rows in it, ties to smaller ids.

        Rows have the given label, or all have another one; those with ``own_id`` are left out.
        """
        length = float(np.linalg.norm(query.astype(np.float64)))
        direction = query / max(length, 1)
        focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        least = [low for low, _ in windows]
        for bucket in self.buckets:
            reach = length * bucket.longest
            if min(least) > reach + 1:
                break
            rows = bucket.candidates(direction, focus, min(least) / reach - 1e-9 if reach else 0)
            scores = bucket.points[rows] @ query
            fits = (scores >= min(least)) & (bucket.ids[rows] != own_id) & ((bucket.labels[rows] == label) == same_label)
            ids, scores = bucket.ids[rows][fits], scores[fits].astype(np.int64)
            for i, (_, high) in enumerate(windows):
                inside = (scores >= least[i]) & (scores <= high)
                if inside.any():
                    both = np.append(best[i][0], ids[inside]), np.append(best[i][1], scores[inside])
                    top = np.lexsort((both[0], -both[1]))[:k]
                    best[i] = both[0][top], both[1][top]
                    if len(top) == k:
                        least[i] = max(least[i], int(best[i][1][-1]))
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; zeros for what one lacks of ``width``."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector[:width]
    return table


def _shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    points = _matrix(rows["vector"], max(1, int(rows["vector"].map(len).max())))
    return pd.DataFrame([{"shard": key[0], "ids": rows["vec_id"].to_numpy(np.int64).tobytes(),
                          "labels": rows["label"].to_numpy(np.int64).tobytes(), "points": points.tobytes()}])


def _search(same_label: bool, k: int) -> Callable:
    """Searches one shard for a block of anchors, each with its windows of scores."""

    def run(anchors: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(anchors) and len(shards):
            row = shards.iloc[0]
            ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
            points = np.frombuffer(row["points"], np.int64).reshape(len(ids), -1)
            queries = _matrix(anchors["vector"], points.shape[1])
            if float(np.abs(points).max()) * float(np.abs(queries).max()) * points.shape[1] < 1 << 53:
                points, queries = points.astype(np.float64), queries.astype(np.float64)  # exact, and faster
            index = LengthBuckets(ids, labels, points)
            for anchor, version, label, windows, query in zip(anchors["anchor_id"], anchors["version"], anchors["label"], anchors["windows"], queries):
                spans = [(-math.inf if w["least"] is None else w["least"], math.inf if w["most"] is None else w["most"]) for w in windows]
                for window, found in zip(windows, index.search(query, anchor, label, same_label, k, spans)):
                    hits += [(anchor, version, window["place"], i, s) for i, s in zip(*found)]
        return pd.DataFrame(hits, columns=["anchor_id", "version", "place", "vec_id", "score"])

    return run


def _floor_percent(percent: int) -> Column:
    """So many per cent of the score, rounded down."""
    return F.expr(f"({percent} * score - pmod({percent} * score, 100)) div 100")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "version", "place").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: int = 256, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of components made whole by ``floor(scale * x)``. An anchor's positives are the
    ``positives`` best other rows of its label. Its negatives for one of them are the ``negatives`` best rows of
    other labels with ``low`` to ``high`` per cent of the positive's score. Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a NULL or non-finite component, take no part. Rows that
    repeat id, label and vector count once; an id with several of these is answered for each. An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                                 whole_components(vector, scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asked"))
                  .where("vec_id is not null and label is not null and vector is not null").dropDuplicates(["vec_id", "label", "vector"]),
                  "labelled-vectors")
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    shards = max(math.ceil(count / SHARD_ROWS), min(shuffle_partitions(spark), math.ceil(count / BUCKET_ROWS)), 1)
    blocks = max(1, math.ceil(asked / ANCHORS_AT_ONCE))
    tables = stored(rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
                    .groupBy("shard").applyInPandas(_shard, SHARD_SCHEMA), "vector-shards")
    tables = tables.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    anchors = (rows.where("asked").withColumn("version", F.row_number().over(Window.partitionBy("vec_id").orderBy("label", "vector")))
               .select(F.col("vec_id").alias("anchor_id"), "version", "label", "vector",
                       F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                       F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int").alias("home")))
    every = F.sequence(F.lit(0), F.lit(shards - 1))

    def search(asking: DataFrame, same_label: bool, k: int) -> DataFrame:
        return (asking.groupBy("shard", "block").cogroup(tables.groupBy("shard", "block"))
                .applyInPandas(_search(same_label, k), HIT_SCHEMA))

    def window(place: Column, least: Column, most: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), least.cast("long").alias("least"), most.cast("long").alias("most"))

    nothing = F.lit(None)
    near = stored(_best(search(anchors.withColumn("windows", F.array(window(F.lit(0), nothing, nothing)))
                               .withColumn("shard", F.explode(every)), True, positives), positives)
                  .select("anchor_id", "version", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score"),
                          (-_floor_percent(-low)).alias("least"), _floor_percent(high).alias("most"))
                  .where("least <= most"), "positives")

    def with_windows(bounds: DataFrame) -> DataFrame:
        return anchors.join(bounds.groupBy("anchor_id", "version").agg(F.collect_list(window(*map(F.col, ("place", "least", "most")))).alias("windows")),
                            ["anchor_id", "version"])

    place = ["anchor_id", "version", "place"]
    first = stored(search(with_windows(near).withColumn("shard", F.col("home")), False, negatives), "first-negatives")
    # What a full list of negatives has at least, the other shards have to reach.
    reached = (first.groupBy(*place).agg(F.min("score").alias("reached"), F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= negatives).drop("n"))
    rest = search(with_windows(near.join(reached, place, "left").withColumn("least", F.greatest("least", "reached")))
                  .withColumn("shard", F.explode(F.array_remove(every, F.col("home")))), False, negatives)
    return (_best(first.unionByName(rest), negatives).join(near, place)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
