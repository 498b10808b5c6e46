"""Exact top-k search by inner product, one block of rows at a time.

Each task cuts its rows into blocks of similar vectors and keeps, for every
block, the vectors side by side (its forward index) and the largest and
smallest value of each dimension. For a query these give an upper bound on any
score in the block. Blocks are visited from the highest bound down, and a query
leaves when its next bound is below its k-th best score: no skipped row can
reach the result.

Queries are sent to the rows in batches of bounded size. A task returns k rows
a query at most, and the per-task lists are merged by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.session import cut_lineage
from ledgerfold.sources.tables import read_table

BLOCK_ROWS = 256
QUERY_BATCH_BYTES = 64 << 20
TASK_ROWS = 50_000


def usable(vector: Column) -> Column:
    """No null vector, and no null, NaN or infinite component."""
    limit = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce((x < limit) & (x > -limit), F.lit(False)))


def quantised(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


class Blocks:
    """The forward indexes and bounds of one task's rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS):
        # Rows go next to the pivot they score best with, so that blocks hold alike vectors and bounds are close.
        pivots = vectors[:: max(1, len(vectors) // 64)][:64]
        order = np.lexsort((ids, (vectors @ pivots.T).argmax(axis=1))) if len(ids) else np.zeros(0, np.int64)
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.arange(0, len(ids), block_rows)
        self.ends = np.minimum(self.starts + block_rows, len(ids))
        self.most = np.maximum.reduceat(self.vectors, self.starts, axis=0) if len(ids) else vectors
        self.least = np.minimum.reduceat(self.vectors, self.starts, axis=0) if len(ids) else vectors

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, row id and score of each query's k best rows here, equal scores to the smaller id."""
        n = len(queries)
        best_score = np.full((n, k), -np.inf)
        best_id = np.full((n, k), np.iinfo(np.int64).max)
        bounds = np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        live = np.arange(n)
        for step in range(len(self.starts)):
            block = order[live, step]
            still = bounds[live, block] >= best_score[live, -1]
            live, block = live[still], block[still]
            if not len(live):
                break
            by_block = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[by_block])) + 1
            for rows in np.split(by_block, cuts):
                q, b = live[rows], block[rows[0]]
                a, z = self.starts[b], self.ends[b]
                scores = queries[q] @ self.vectors[a:z].T
                scores[query_ids[q][:, None] == self.ids[a:z]] = -np.inf
                scores = np.concatenate([best_score[q], scores], axis=1)
                ids = np.concatenate([best_id[q], np.broadcast_to(self.ids[a:z], (len(q), z - a))], axis=1)
                if scores.shape[1] > 4 * k:  # only scores from the k-th on matter; ties are kept for the sort by id
                    kth = np.partition(scores, -k, axis=1)[:, -k]
                    width = int((scores >= kth[:, None]).sum(axis=1).max())
                    some = np.argpartition(-scores, width - 1, axis=1)[:, :width]
                    scores, ids = np.take_along_axis(scores, some, 1), np.take_along_axis(ids, some, 1)
                at = np.lexsort((ids, -scores))[:, :k]
                best_score[q], best_id[q] = np.take_along_axis(scores, at, 1), np.take_along_axis(ids, at, 1)
        row, place = np.nonzero(best_score > -np.inf)
        return row, best_id[row, place], best_score[row, place]


def top_k_search(
    rows: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id and the integer ``score`` of the k best rows of every query.

    Components are turned into floor(scale * x) first. A query never finds its
    own id; equal scores go to the smaller id. Vectors that are null or hold a
    null or non-finite component, and rows without an id, take no part; of
    queries with one id one is asked; shorter
    vectors count as padded with zeros. Fewer than k other rows give fewer ranks.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("v"))

    source, asked = prepared(rows), cut_lineage(prepared(queries).dropDuplicates(["id"]))
    width, n, most = asked.agg(F.max(F.size("v")), F.count("*"), F.max(F.array_max(F.transform("v", F.abs)))).first()
    schema = "query_id long, vec_id long, score long"
    if not n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    batches = -(-n * 8 * max(width, 1) // QUERY_BATCH_BYTES)
    asked = asked.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)))
    found = None
    for number in range(batches):
        batch = asked.where(F.col("batch") == number).select("id", "v").toPandas()  # QUERY_BATCH_BYTES on average
        if batch.empty:
            continue
        sent = rows.sparkSession.sparkContext.broadcast((batch["id"].to_numpy(np.int64), padded(batch["v"].tolist(), width)))

        def search(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, vectors = sent.value

            def results(held: list[pa.RecordBatch]) -> pa.RecordBatch:
                ids = np.concatenate([b.column(0).to_numpy() for b in held])
                own = padded([v for b in held for v in b.column(1).to_numpy(zero_copy_only=False)], width)
                exact = float(np.abs(own).max(initial=0)) * float(most or 0) * max(width, 1) < 2**53
                blocks = Blocks(ids, own if exact else own.astype(np.longdouble))
                for at in range(0, len(query_ids), 1024):
                    q, i, s = blocks.top(query_ids[at : at + 1024], vectors[at : at + 1024], k)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[at + q]), pa.array(i), pa.array(s.astype(np.int64))], names=["query_id", "vec_id", "score"])

            held: list[pa.RecordBatch] = []
            for part in parts:
                held.append(part)
                if sum(b.num_rows for b in held) >= TASK_ROWS:
                    yield from results(held)
                    held = []
            if held:
                yield from results(held)

        part = source.mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id"), "score")


def padded(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.float64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v[:width]
    return out


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = read_table(spark, folder, "embeddings")
    return top_k_search(rows, rows.where(F.col("vec_id") % 20 == 0))
