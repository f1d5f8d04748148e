"""Approximate nearest neighbours by collision counting.

Vectors are dealt to blocks. A block projects its vectors on random lines and
keeps each line's values as a sorted array. Around a query's own value on each
line lies a window, which widens step by step in place of new hash tables. A
vector inside enough windows is compared exactly. The search in a block ends
when the k-th distance found is within the radius that the windows stand for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384
QUERIES_AT_ONCE = 2048
LINES = 64
# Half a window's width in radii, the collisions that lead to a comparison as
# a share of the lines, and the growth of the radius from one step to the next.
REACH, COLLISIONS, GROWTH = 1.35, 0.72, 1.25


def usable_vector(vector: Column) -> Column:
    """Not null or empty, all components finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """The sorted projections of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((LINES, vectors.shape[1]))
        values = self.lines @ vectors.T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=1)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and distances of up to ``k`` neighbours for each query, without the ids in ``own``."""
        at = self.lines @ queries.T
        width = max(float(np.max(self.sorted[:, -1] - self.sorted[:, 0])), float(np.max(np.abs(at - self.sorted[:, :1]))), 1e-9)
        steps = int(np.ceil(np.log(256) / np.log(GROWTH)))
        radii = np.append(width / REACH * GROWTH ** np.arange(-steps, 0.0), np.inf)
        reach = radii * REACH
        low = np.stack([np.searchsorted(s, (v[:, None] - reach).ravel(), "left").reshape(len(v), -1) for s, v in zip(self.sorted, at)])
        high = np.stack([np.searchsorted(s, (v[:, None] + reach).ravel(), "right").reshape(len(v), -1) for s, v in zip(self.sorted, at)])
        return [self._one(queries[q], own[q], low[:, q], high[:, q], radii, k) for q in range(len(queries))]

    def _one(self, query: np.ndarray, own: int, low: np.ndarray, high: np.ndarray, radii: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        needed = int(np.ceil(COLLISIONS * LINES))
        hits = np.zeros(len(self.ids), dtype=np.int64)
        distance = np.full(len(self.ids), np.inf)
        tried = self.ids == own
        # Steps whose windows are too empty for any vector to reach the threshold k times are passed over.
        first = int(np.argmax((high - low).sum(axis=0) >= min(needed * k, LINES * len(self.ids))))
        for step in range(first, len(radii)):
            if step == first:
                parts = [self.order[line, low[line, step] : high[line, step]] for line in range(LINES)]
            else:
                parts = [self.order[line, low[line, step] : low[line, step - 1]] for line in range(LINES)]
                parts += [self.order[line, high[line, step - 1] : high[line, step]] for line in range(LINES)]
            hits += np.bincount(np.concatenate(parts), minlength=len(self.ids))
            new = np.flatnonzero((hits >= needed) & ~tried)
            tried[new] = True
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            within = self.ids[distance <= radii[step]] if step < len(radii) - 1 else self.ids
            if len(within) >= k and len(np.unique(within)) >= k:
                break
        found = np.flatnonzero(np.isfinite(distance))
        found = found[np.lexsort((self.ids[found], distance[found]))]
        _, firsts = np.unique(self.ids[found], return_index=True)
        found = found[np.sort(firsts)[:k]]
        return self.ids[found], distance[found]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` neighbours of each query, nearest first.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. A query's own id is no neighbour. Rows without an id or a usable
    vector take no part, only vectors of equal length are compared, and rows
    that share an id count as one item at its smallest distance.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(id_col).isNotNull() & usable_vector(F.col(vector_col)))
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("length"))

    rows, asked = prepared(vectors), prepared(queries)
    blocks = max(-(-rows.count() // BLOCK_ROWS), 1)
    turns = max(-(-asked.count() // QUERIES_AT_ONCE), 1)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("turn", every(turns))
    sent = asked.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int")).withColumn("block", every(blocks))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if block.num_rows and wanted.num_rows:
            def matrix(table: pa.Table) -> np.ndarray:
                return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

            own = wanted["id"].to_numpy()
            index = CollisionIndex(block["id"].to_numpy(), matrix(block))
            for query, (ids, distances) in zip(own.tolist(), index.search(matrix(wanted), own, k)):
                out[0] += [query] * len(ids)
                out[1] += ids.tolist()
                out[2] += distances.tolist()
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], names=["query_id", "vec_id", "score"])

    keys = ("length", "block", "turn")
    found = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
