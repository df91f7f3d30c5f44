"""Nearest vectors by inner product, by counting hash collisions.

Vectors are projected on random orthogonal directions, and each direction keeps
its projections in one sorted array.  A query opens a window around its own
projection in every array.  The windows widen step by step (virtual rehashing:
wider buckets without a new index), and each vector counts the windows it is in.
Once enough vectors have reached the collision threshold, their exact inner
products decide.

Vectors are dealt to blocks, and each block is indexed once, in one task.  The
queries stream past every block; the vectors themselves are never copied.

Longer vectors may have larger inner products without being closer, so every
vector gets one more component that makes all lengths equal.  Then the nearest
vectors are those of the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.llm.tables import read_table

DIRECTIONS = 64
#: Share of the windows that a vector must be in, and share of all vectors that must reach it.
COLLISIONS, CANDIDATES = 0.72, 0.1
WIDER = 1.15
#: Vectors of a block that tell how wide its first windows are.
CALIBRATED = 8
#: Numbers in the vectors of a block.
VECTOR_VALUES = 1 << 20


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors**2).sum(axis=1)
        longest = squares.max()
        extended = np.column_stack([self.vectors, np.sqrt(np.maximum(longest - squares, 0))]) / math.sqrt(longest)
        size = extended.shape[1]
        random = np.random.default_rng(size)
        turns = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-DIRECTIONS // size))]
        self.directions = np.hstack(turns)[:, :DIRECTIONS]
        projected = (extended @ self.directions).T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        #: Where each vector is in each sorted array.
        self.places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=self.places.dtype)[None], axis=1)
        self.width = 1 / math.sqrt(size)
        usual = self.vectors[:: max(1, len(ids) // CALIBRATED)]
        self.width = min(self._found(vector, self._wanted(0))[1] for vector in usual) / WIDER

    def _wanted(self, count: int) -> int:
        return min(len(self.ids), max(10 * count, int(CANDIDATES * len(self.ids))))

    def _found(self, query: np.ndarray, wanted: int) -> tuple[np.ndarray, float]:
        """Positions of the vectors that reach the collision threshold, at least ``wanted`` of them, and the windows' width."""
        centre = (np.append(query, 0) / math.sqrt((query**2).sum())) @ self.directions
        width = self.width
        while True:
            low = np.array([np.searchsorted(row, at - width) for row, at in zip(self.sorted, centre, strict=True)])
            high = np.array([np.searchsorted(row, at + width, "right") for row, at in zip(self.sorted, centre, strict=True)])
            # Below the window's start, the difference wraps around and is larger than any window.
            inside = self.places - low.astype(self.places.dtype)[:, None] < (high - low).astype(np.uint64)[:, None].astype(self.places.dtype)
            found = np.flatnonzero(inside.sum(axis=0, dtype=np.uint8) >= COLLISIONS * DIRECTIONS)
            if len(found) >= wanted:
                return found, width
            width *= WIDER

    def candidates(self, query: np.ndarray, count: int) -> np.ndarray:
        wanted = self._wanted(count)
        return np.arange(wanted) if wanted == len(self.ids) else self._found(query, wanted)[0]

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` nearest found, other than the query's own id."""
        found = self.candidates(query, count + 1)
        found = found[self.ids[found] != query_id]
        rough = self.vectors[found] @ query
        if len(found) > count:
            # Products of equal vectors may differ in the last digits here, so near ties stay in.
            least = np.partition(rough, -count)[-count]
            found = found[rough >= least - 1e-9 * max(1.0, abs(least))]
        exact = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -exact))[:count]
        return self.ids[found][best], exact[best]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("embedding").combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, vector_values: int = VECTOR_VALUES) -> DataFrame:
    """The ``count`` vectors found nearest to each query: query_id, rank (from 1), vec_id and score (inner product).

    Both tables have vec_id (a whole number) and embedding.  A query never finds
    its own vec_id, nor vectors with another number of components.  Vectors that
    are NULL, zero or hold a NULL or non-finite component take no part.  Ties go
    to the smaller vec_id.  Repeated vectors are each found; other columns are
    ignored.  ``vector_values`` bounds the numbers in a block's vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    blocks = max(1, -(-(vectors.where(usable).agg(F.sum(F.size("embedding"))).first()[0] or 0) // vector_values))

    def rows(table: DataFrame, asked: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))) if asked else own
        values = F.col("embedding").cast("array<double>").alias("embedding")
        return table.where(usable).select(F.size("embedding").alias("size"), block.alias("block"), F.lit(asked).alias("asked"), F.col("vec_id").cast("long"), values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors come before its queries."""
        held: list[pa.RecordBatch] = []
        index, place = None, None
        for batch in batches:
            kinds = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("size", "block", "asked")])
            edges = [0, *(np.flatnonzero((np.diff(kinds) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if start == end:
                    continue
                size, block, asked = kinds[:, start].tolist()
                if (size, block) != place:
                    held, index, place = [], None, (size, block)
                part = batch.slice(start, end - start)
                if not asked:
                    held.append(part)
                    continue
                if held:
                    table = pa.Table.from_batches(held)
                    index, held = CollisionIndex(table.column("vec_id").to_numpy(), _matrix(table)), []
                if index:
                    table = pa.Table.from_batches([part])
                    query_ids = table.column("vec_id").to_numpy()
                    found = [index.nearest(query_id, query, count) for query_id, query in zip(query_ids, _matrix(table), strict=True)]
                    ids, scores = (np.concatenate(side) for side in zip(*found, strict=True))
                    asked_by = np.repeat(query_ids, [len(ids) for ids, _ in found])
                    yield pa.RecordBatch.from_arrays([pa.array(asked_by), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    dealt = rows(vectors, asked=False).unionAll(rows(queries, asked=True)).repartition("size", "block").sortWithinPartitions("size", "block", "asked")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding (ids divisible by 20)."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
