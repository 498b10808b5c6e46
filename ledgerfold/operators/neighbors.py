"""Exact k nearest neighbours without comparing every pair.

Reference points are split into cells of similar size, halved again and again
at the median of their widest column. The medians come from a spread of the
points; they only decide how even the cells are, never the result. Then:

1. each query is compared with the points of its own cell, which bounds the
   distance of its k-th neighbour;
2. it is compared with those other cells whose bounding box lies within that
   distance, and the nearest points of all its cells are kept.

Identical reference points are first reduced to the k with the lowest ids,
which is all any query can use, so a heavily repeated point cannot fill a cell.
Queries of a crowded cell are dealt into several groups.

Ties at equal distance go to the lower id, as the exact definition needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.session import cut_lineage

#: Reference points in a cell, and queries compared with a cell in one group, about.
CELL_POINTS = 2000
GROUP_QUERIES = 50_000
#: Points for each cell from which the medians are taken.
MEDIAN_POINTS = 50


@dataclass
class Cell:
    """A cell, or two halves: rows with ``column`` below ``at`` are in the first one."""

    number: int = -1
    column: int = 0
    at: float = 0.0
    halves: tuple = ()
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def own(self, points: np.ndarray) -> np.ndarray:
        """The number of the cell that each point lies in."""
        if not self.halves:
            return np.full(len(points), self.number)
        first = points[:, self.column] < self.at
        found = np.empty(len(points), dtype=np.int64)
        found[first] = self.halves[0].own(points[first])
        found[~first] = self.halves[1].own(points[~first])
        return found

    def within(self, points: np.ndarray, reach: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Cells with the ``rows`` of points that have their bounding box within reach."""
        if self.low is None or not len(rows):
            return
        gap = np.maximum(0, np.maximum(self.low - points[rows], points[rows] - self.high))
        rows = rows[np.sqrt((gap ** 2).sum(axis=1)) <= reach[rows] * (1 + 1e-9)]
        if not self.halves:
            yield self.number, rows
        for half in self.halves:
            yield from half.within(points, reach, rows)

    def bound(self, boxes: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Set the bounding boxes from those of the cells that hold points."""
        if not self.halves:
            self.low, self.high = boxes.get(self.number, (None, None))
            return
        for half in self.halves:
            half.bound(boxes)
        filled = [half for half in self.halves if half.low is not None]
        if filled:
            self.low = np.min([half.low for half in filled], axis=0)
            self.high = np.max([half.high for half in filled], axis=0)


def split_cells(points: np.ndarray, most: int) -> Cell:
    """Halve the points until no cell holds more than ``most`` of them, unless they are identical."""
    numbers = iter(range(len(points) + 1))

    def split(part: np.ndarray) -> Cell:
        if len(part) > most:
            for column in np.argsort(-np.ptp(part, axis=0)):
                at = np.median(part[:, column])
                if at == part[:, column].min():  # over half of them share the least value
                    above = part[:, column][part[:, column] > at]
                    at = above.min() if len(above) else at
                first = part[:, column] < at
                if first.any():
                    return Cell(column=int(column), at=float(at), halves=(split(part[first]), split(part[~first])))
        return Cell(next(numbers))

    return split(points)


def _nearest(queries: pa.Table, points: pa.Table, cols: Sequence[str], k: int, exclude_self: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distances and row numbers of the k nearest points, which are in id order; beyond the last one the distance is infinite."""
    q = np.column_stack([queries[c].to_numpy() for c in cols])
    p = np.column_stack([points[c].to_numpy() for c in cols])
    ids, own = points["_rid"].to_numpy(), queries["_qid"].to_numpy()
    dist, row = np.full((len(q), k), np.inf), np.zeros((len(q), k), dtype=np.int64)
    step = max(1, 1_000_000 // max(len(p), 1))
    for at in range(0, len(q), step):
        part = slice(at, at + step)
        squares = sum((q[part, i, None] - p[None, :, i]) ** 2 for i in range(len(cols)))
        d = np.sqrt(squares)
        if exclude_self:
            d[own[part, None] == ids[None, :]] = np.inf
        every = np.arange(len(d))
        for n in range(min(k, len(p))):
            best = d.argmin(axis=1)  # the first of equal ones has the lowest id
            dist[part, n], row[part, n] = d[every, best], best
            d[every, best] = np.inf
    return dist, row


def knn(reference: DataFrame, queries: DataFrame, id_col: str, cols: Sequence[str], k: int = 5,
        value_col: str | None = None, exclude_self: bool = False) -> DataFrame:
    """For each query row: the k nearest reference rows as an array of
    (dist, id, value) structs in (distance, id) order.

    ``reference`` has ``id_col``, ``cols`` and optionally ``value_col``;
    ``queries`` has ``id_col`` and ``cols``. With ``exclude_self`` a query
    never matches the reference row with its own id.
    """
    cols = list(cols)
    numbers = [F.col(c).cast("double").alias(c) for c in cols]
    value = F.col(value_col) if value_col else F.lit(None).cast("double")
    ref = reference.select(F.col(id_col).alias("_rid"), *numbers, value.alias("_val"))
    # Identical points: keep the lowest ids, one more when a query may be among them.
    keep = k + (1 if exclude_self else 0)
    w = Window.partitionBy(*cols).orderBy("_rid")
    ref = cut_lineage(ref.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep).drop("_rn"))
    asked = cut_lineage(queries.select(F.col(id_col).alias("_qid"), *numbers))
    id_type, value_type = ref.schema["_rid"].dataType.simpleString(), ref.schema["_val"].dataType.simpleString()
    n_ref = ref.count()
    share = min(1.0, max(MEDIAN_POINTS / CELL_POINTS, 10_000 / max(n_ref, 1)))
    spread = np.array(ref.select(*cols).sample(share, seed=0).collect(), dtype=float).reshape(-1, len(cols))
    cells = split_cells(spread, max(1, int(CELL_POINTS * share)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in cols])
            yield batch.append_column("_cell", pa.array(cells.own(points), pa.int64()))

    columns = ", ".join(f"`{c}` double" for c in cols)
    ref = cut_lineage(ref.mapInArrow(place, f"_rid {id_type}, {columns}, _val {value_type}, _cell long"))
    boxes = ref.groupBy("_cell").agg(*[F.min(c) for c in cols], *[F.max(c) for c in cols]).collect()
    cells.bound({r[0]: (np.array(r[1:len(cols) + 1]), np.array(r[len(cols) + 1:])) for r in boxes})
    neighbor = f"array<struct<dist: double, id: {id_type}, value: {value_type}>>"

    def compare(found: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("_rid")
        dist, row = _nearest(found, points, cols, k, exclude_self)
        real = np.isfinite(dist)
        ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
        at = pa.array(row[real])
        structs = pa.StructArray.from_arrays(
            [pa.array(dist[real]), points["_rid"].combine_chunks().take(at), points["_val"].combine_chunks().take(at)], ["dist", "id", "value"])
        return pa.table({"_qid": found["_qid"], **{c: found[c] for c in cols}, "_cell": found["_cell"],
                         "neighbors": pa.ListArray.from_arrays(ends, structs)})

    def compared(placed: DataFrame) -> DataFrame:
        """The nearest points of each query in the cell that it is placed in."""
        crowd = placed.groupBy("_cell").count().select("_cell", F.ceil(F.col("count") / GROUP_QUERIES).alias("_groups"))
        dealt = placed.join(F.broadcast(crowd), "_cell").select(
            *placed.columns, F.pmod(F.xxhash64("_qid", *cols), "_groups").alias("_group"))
        copies = ref.join(F.broadcast(crowd), "_cell").select(
            F.col("_cell").alias("_in"), F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_part"), "_rid", *cols, "_val")
        return dealt.groupBy("_cell", "_group").cogroup(copies.groupBy("_in", "_part")).applyInArrow(
            compare, f"_qid {id_type}, {columns}, _cell long, neighbors {neighbor}")

    first = cut_lineage(compared(asked.mapInArrow(place, f"_qid {id_type}, {columns}, _cell long")))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in cols])
            own, reach = batch["_cell"].to_numpy(), batch["_reach"].to_numpy(zero_copy_only=False)
            for number, rows in cells.within(points, reach, np.arange(len(points))):
                rows = rows[own[rows] != number]
                if len(rows):
                    part = batch.select(["_qid", *cols]).take(pa.array(rows))
                    yield part.append_column("_cell", pa.array(np.full(len(rows), number), pa.int64()))

    reach = F.coalesce(F.get("neighbors", F.lit(k - 1))["dist"], F.lit(float("inf")))
    further = compared(cut_lineage(first.select("_qid", *cols, "_cell", reach.alias("_reach")).mapInArrow(
        others, f"_qid {id_type}, {columns}, _cell long")))
    lists = first.select("_qid", "neighbors").unionAll(further.select("_qid", "neighbors"))
    merged = lists.groupBy("_qid").agg(F.slice(F.array_sort(F.flatten(F.collect_list("neighbors"))), 1, k).alias("neighbors"))
    return merged.select(F.col("_qid").alias(id_col), "neighbors")
