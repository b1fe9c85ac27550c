"""Exact search for the highest inner products, by metric trees."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Entries of a leaf page, and children of an inner one.
PAGE = 512
FANOUT = 8
# Vectors of one tree, and queries that are searched in it by one task.
BLOCK = 20_000
# Queries that walk down a tree together.
TOGETHER = 1024
# Whole numbers below this are exact in floating point.
EXACT = 2.0**53
# Products of large vectors that are computed at once.
PAIRS = 10_000
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class MetricTree:
    """An M-tree over integer vectors, searched best first.

    Inner products become distances with one more coordinate, which gives all
    stored vectors the same length: the nearest vector then has the highest
    product.  A node keeps the distance of every child or entry from
    its own centre.  By the triangle inequality that often shows, without
    computing a distance, that a child cannot be near enough.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 3):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.reach = float(np.sqrt(squares.max(initial=0.0)))
        self.points = np.column_stack([vectors.astype(float), np.sqrt(np.maximum(0.0, self.reach**2 - squares))])
        self.repeats = len(np.unique(ids)) < len(ids)
        self.draw = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(ids)), self.points.mean(axis=0)) if len(ids) else None

    def _build(self, members: np.ndarray, center: np.ndarray) -> dict:
        away = np.linalg.norm(self.points[members] - center, axis=1)
        node = {"center": center, "radius": away.max()}
        if len(members) > PAGE:
            pivots = self.points[self.draw.choice(members, FANOUT, replace=False)]
            points = self.points[members]
            squares = (pivots**2).sum(axis=1) - 2 * points @ pivots.T
            nearest = squares.argmin(axis=1)
            groups = [members[nearest == g] for g in np.unique(nearest)]
            if len(groups) > 1:
                children = [self._build(g, self.points[g].mean(axis=0)) for g in groups]
                centers = np.stack([c["center"] for c in children])
                return node | {"children": children, "centers": centers, "radii": np.array([c["radius"] for c in children]),
                               "away": np.linalg.norm(centers - center, axis=1)}
        # Entries by distance from the centre, so that a range of them is a slice.
        order = np.lexsort((self.ids[members], away))
        return node | {"entries": members[order], "away": away[order], "vectors": self.vectors[members[order]].astype(float)}

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """The ``k`` best entries for each query, without the entry of its own id; the smaller id wins ties.

        Queries near the same child of the root are searched together, so that
        a page is read once for all that still need it.
        """
        targets = np.column_stack([queries.astype(float), np.zeros(len(queries))])
        scores, ids = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), NO_ID)
        if self.root is not None:
            centers = self.root.get("centers", self.root["center"][None])
            side = ((centers**2).sum(axis=1) - 2 * targets @ centers.T).argmin(axis=1)
            large = np.linalg.norm(targets, axis=1) * self.reach >= EXACT
            for child, apart in sorted(set(zip(side.tolist(), large.tolist()))):
                near = np.flatnonzero((side == child) & (large == apart))
                for start in range(0, len(near), TOGETHER):
                    group = near[start:start + TOGETHER]
                    scores[group], ids[group] = self._search_group(
                        own_ids[group], targets[group], k, queries[group] if apart else None)
        found = scores > NO_SCORE
        return pd.DataFrame({"query_id": np.repeat(own_ids, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})

    def _search_group(self, own_ids: np.ndarray, targets: np.ndarray, k: int,
                      whole: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Search for queries near each other; ``whole`` are their own numbers if floating point is not exact for them."""
        square = (targets**2).sum(axis=1) + self.reach**2
        # Allow for rounding, so that no candidate is lost to it.
        slack = 1e-6 * (1.0 + np.sqrt(square))
        scores, ids = np.full((len(targets), k), NO_SCORE), np.full((len(targets), k), NO_ID)
        limit = np.full(len(targets), np.inf)
        distance = np.linalg.norm(targets - self.root["center"], axis=1)
        # Nodes by the smallest distance that a query of the group may have to an entry below them.
        queue, turn = [(0.0, 0, np.arange(len(targets)), distance, distance - self.root["radius"], self.root)], 0
        while queue:
            _, _, who, distance, bound, node = heapq.heappop(queue)
            needed = bound <= limit[who]
            who, distance = who[needed], distance[needed]
            if not len(who):
                continue
            if "children" in node:
                for i, child in enumerate(node["children"]):
                    may = np.abs(distance - node["away"][i]) - node["radii"][i] <= limit[who]
                    if may.any():
                        apart = np.linalg.norm(targets[who[may]] - node["centers"][i], axis=1)
                        turn += 1
                        bound = apart - node["radii"][i]
                        heapq.heappush(queue, (float(bound.min()), turn, who[may], apart, bound, child))
                continue
            start = np.searchsorted(node["away"], (distance - limit[who]).min())
            end = np.searchsorted(node["away"], (distance + limit[who]).max(), side="right")
            # Equal vectors can make a leaf longer than a page.
            for at in range(start, end, PAGE):
                page = slice(at, min(at + PAGE, end))
                self._take_better(node["vectors"][page], node["entries"][page], who, own_ids, targets, whole, scores, ids)
            # The lowest score stands for all products below it, however far away.
            full = who[scores[who, -1] > NO_SCORE + 1]
            limit[full] = np.sqrt(np.maximum(0.0, square[full] - 2.0 * scores[full, -1])) + slack[full]
        return scores, ids

    def _take_better(self, vectors, entries, who, own_ids, targets, whole, scores, ids) -> None:
        """Let entries of a page replace worse ones among the best of the queries ``who``."""
        products = targets[who, :-1] @ vectors.T
        last = np.where(scores[who, -1] > NO_SCORE + 1, scores[who, -1].astype(float), -np.inf)
        if whole is not None:
            last -= 1e-12 * self.reach * np.linalg.norm(targets[who], axis=1)
        row, column = np.nonzero(products >= last[:, None])
        asking, entry = who[row], self.ids[entries[column]]
        score = products[row, column].astype(np.int64) if whole is None else self._exact(whole, asking, entries[column])
        # At an equal score only a smaller id is better.
        better = (entry != own_ids[asking]) & ((score > scores[asking, -1]) | (
            (score == scores[asking, -1]) & (entry < ids[asking, -1])))
        row, entry, score = row[better], entry[better], score[better]
        if not len(row):
            return
        changed, k = np.unique(row), scores.shape[1]
        owner = np.concatenate([row, np.repeat(changed, k)])
        score = np.concatenate([score, scores[who[changed]].ravel()])
        entry = np.concatenate([entry, ids[who[changed]].ravel()])
        if self.repeats:
            # Only the best vector of an id counts; places that are still free stay.
            order = np.lexsort((~score, entry, owner))
            owner, score, entry = owner[order], score[order], entry[order]
            first = np.r_[True, (owner[1:] != owner[:-1]) | (entry[1:] != entry[:-1])] | (score == NO_SCORE)
            owner, score, entry = owner[first], score[first], entry[first]
        # The complement reverses the order of whole numbers, and cannot overflow.
        order = np.lexsort((entry, ~score, owner))
        owner, score, entry = owner[order], score[order], entry[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        best = place < k
        scores[who[owner[best]], place[best]] = score[best]
        ids[who[owner[best]], place[best]] = entry[best]

    def _exact(self, whole: np.ndarray, asking: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Products of pairs of large vectors, in whole numbers of any length, held to the range of a long."""
        products = np.empty(len(asking), dtype=np.int64)
        for start in range(0, len(asking), PAIRS):
            part = slice(start, start + PAIRS)
            exact = (whole[asking[part]].astype(object) * self.vectors[entries[part]].astype(object)).sum(axis=1)
            products[part] = [min(max(int(p), NO_SCORE + 1), NO_ID) for p in exact]
        return products


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Find for each query the ``k`` rows of ``vectors`` with the highest inner product.

    Both tables have ``vec_id`` and ``vector`` (whole numbers).  Vectors are
    split into blocks, each of which becomes a tree.  Blocks of queries are
    searched in every tree, and the best of all trees are kept.  A row is not a
    candidate for the query of its own ``vec_id``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores are ranked by ``vec_id``.  Only vectors of equal length have a
    product.  Of a ``vec_id`` with several vectors the highest product counts,
    and it is listed once.  Products beyond the range of a long count as the
    nearest long.  Empty tables give no rows.
    """
    # Long vectors would blunt the bounds of a tree, and take exact but slower products; they get trees of their own.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    vectors, queries = (t.where("vec_id is not null and vector is not null").select("vec_id", "vector")
                        .distinct() for t in (vectors, queries))
    vectors = vectors.withColumn("large", square >= EXACT / 2)
    stats = vectors.agg(F.count_if(~F.col("large")).alias("usual"), F.count_if("large").alias("large")).first()
    usual, large = max(1, -(-stats.usual // BLOCK)), -(-stats.large // BLOCK)
    trees, sets = usual + large, max(1, -(-queries.count() // BLOCK))

    def block(count):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count))

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    tree = F.when(F.col("large"), usual + block(max(1, large))).otherwise(block(usual))
    length = F.size("vector").alias("length")
    stored = vectors.select(length, tree.alias("tree"), every(sets).alias("set"), "vec_id", "vector")
    asked = queries.select(length, every(trees).alias("tree"), block(sets).alias("set"), "vec_id", "vector")

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asked):
            return pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="int64")
        tree = MetricTree(stored["vec_id"].to_numpy(), np.stack(stored["vector"]))
        return tree.search(asked["vec_id"].to_numpy(), np.stack(asked["vector"]), k)

    keys = ["length", "tree", "set"]
    found = stored.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Turn each component x into floor(``scale`` * x); vectors with a null or non-finite component are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
