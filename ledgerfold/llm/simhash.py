"""Group texts whose SimHash fingerprints differ in few bits.

Fingerprints are dealt to groups such that any two close ones meet: of four
segments of bits, one at least is equal. Within a group they are sorted by Gray
rank, which brings fingerprints with equal bits together. Blocks of neighbours
become nodes of an index, and the bits that all fingerprints below a node share
are kept there once, as a masked pattern; nodes further down hold only what they
share besides. A search carries the differences counted so far from node to node
and leaves a whole group as soon as they pass the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from ledgerfold.llm.components import connected_components
from ledgerfold.llm.words import id_and_text, text_chunks
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sinks import materialize, run_dir
from ledgerfold.sources.tables import read_table

BITS, DIFFER, SEED = 64, 3, 42
FAN = 8
#: A group of more fingerprints is dealt again by the bits not used yet.
MOST_IN_GROUP = 1 << 20
SEARCHED_AT_ONCE = 8192
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, size: int = 3) -> int:
    """Each bit tells whether more than half of the text's word runs have it set in their hash; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and only \t..\r and spaces part words
    n = len(words) - size + 1
    if n <= 1:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, HASHED_AT_ONCE):
        some = words[at : at + HASHED_AT_ONCE + size - 1]
        runs = map(b" ".join, zip(*(some[i:] for i in range(size))))
        hashes = np.frombuffer(b"".join([xxh64_digest(run, SEED) for run in runs]), dtype=np.uint8)
        ones += np.add.reduce(np.unpackbits(hashes).reshape(-1, BITS), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())  # the highest bit comes first, as in the digests


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass
class Level:
    """Nodes of one level: the bits each shares besides those of its parent, their values, its first child and last code."""

    mask: np.ndarray
    pattern: np.ndarray
    child: np.ndarray
    last: np.ndarray


def build_index(codes: np.ndarray, group: np.ndarray) -> list[Level]:
    """Levels from the codes up to one node for each group; ``codes`` stand by group and Gray rank."""
    n = len(codes)
    levels = [Level(np.full(n, ~np.uint64(0)), codes, np.arange(n + 1), np.arange(n))]
    low, high, owner = codes, codes, group
    while True:
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        if new.all() and len(levels) > 1:
            return levels[::-1]
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        first = np.flatnonzero(place % FAN == 0)
        low, high, owner = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first), owner[first]
        child = np.append(first, len(place))
        shared = ~(low ^ high)
        below = levels[-1]
        below.mask = below.mask & ~np.repeat(shared, np.diff(child))
        levels.append(Level(shared, low, child, below.last[child[1:] - 1]))


def close_pairs(levels: list[Level], codes: np.ndarray, root: np.ndarray, begin: int, end: int, differ: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of codes that differ in ``differ`` bits at most, the first between ``begin`` and ``end`` and the second behind it."""
    query, node = np.arange(begin, end), root[begin:end]
    so_far = np.zeros(end - begin, dtype=np.uint8)  # a root holds only bits that its whole group shares
    for above, level in zip(levels, levels[1:]):
        width = above.child[node + 1] - above.child[node]
        query, so_far = np.repeat(query, width), np.repeat(so_far, width)
        node = np.repeat(above.child[node] - np.cumsum(width) + width, width) + np.arange(len(query))
        so_far = so_far + np.bitwise_count((codes[query] ^ level.pattern[node]) & level.mask[node])
        near = (so_far <= differ) & (level.last[node] > query)
        query, node, so_far = query[near], node[near], so_far[near]
    return query, node


def linked_codes(codes: np.ndarray, group: np.ndarray, differ: int) -> np.ndarray:
    """For each code the place of the first one of its group that it is linked with, over any number of links."""
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    levels = build_index(codes, group)
    root = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
    first = np.arange(len(codes))
    for begin in range(0, len(codes), SEARCHED_AT_ONCE):
        a, b = close_pairs(levels, codes, root, begin, min(begin + SEARCHED_AT_ONCE, len(codes)), differ)
        while len(a):
            x, y = first[a], first[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
            while (first != first[first]).any():
                first = first[first]
    found = np.empty_like(order)
    found[order] = order[first]
    return found


def meeting_groups(codes: DataFrame, most: int = MOST_IN_GROUP) -> DataFrame:
    """``code`` and ``part``, several times each, so that any two codes that differ in three bits share a part.

    The bits are cut into four segments, one of which is equal in both codes. A part of more than
    ``most`` codes is cut again by its remaining bits, until these cannot tell more than ``most`` apart.
    """
    left, settled = BITS, None
    open_parts = codes.select("code", F.lit(0).cast("long").alias("part"), F.col("code").alias("turned"))
    while True:
        width = left // (DIFFER + 1)
        mask = (1 << left) - 1 if left < BITS else -1
        rest = F.col("turned").bitwiseAND(F.lit(mask))
        ways = []
        for i in range(DIFFER + 1):  # the i-th segment comes first
            by = i * width
            moved = rest if i == 0 else F.shiftleft(rest, by).bitwiseOR(F.shiftrightunsigned(rest, left - by)).bitwiseAND(F.lit(mask))
            ways.append(F.struct(F.lit(i).alias("way"), moved.alias("turned")))
        left -= width
        dealt = open_parts.select("code", "part", F.explode(F.array(*ways)).alias("to"))
        head = F.shiftrightunsigned("to.turned", left)
        dealt = dealt.select("code", F.xxhash64("part", "to.way", head).alias("part"), F.col("to.turned").alias("turned"))
        large = cut_lineage(dealt.groupBy("part").count().where(F.col("count") > most).select("part"))
        if (1 << left) <= most or large.isEmpty():
            done = dealt.select("code", "part")
            return done if settled is None else settled.unionAll(done)
        # Few parts are so large: at most four times the codes over ``most``.
        small = dealt.join(large, "part", "left_anti").select("code", "part")
        settled = small if settled is None else settled.unionAll(small)
        open_parts = cut_lineage(dealt.join(large, "part", "left_semi"))


def fingerprint_groups(
    docs: DataFrame, size: int = 3, id_col: str = "doc_id", text_col: str = "text", most: int = MOST_IN_GROUP,
) -> DataFrame:
    """``doc_id``, ``code`` (the fingerprint) and ``component_id`` for every row.

    Two rows are linked when their fingerprints differ in three bits at most; ``component_id`` is the
    smallest id that a row reaches over links. Texts without words, null ones included, have fingerprint 0 and are linked
    like any others. A row without an id has no component and links nothing. Rows stored twice both appear. An empty
    table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "fingerprint_groups")
    source = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            codes = np.array([fingerprint(t.as_py(), size) for t in chunk.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([chunk.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    coded = materialize(source.mapInArrow(score, f"doc_id {id_type}, code long"), f"{folder}/codes")
    holders = materialize(coded.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("doc_id")), f"{folder}/holders")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(code: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
            first = linked_codes(code.view(np.uint64), part, DIFFER) if len(code) else np.zeros(0, np.int64)
            linked = first != np.arange(len(code))
            return pa.RecordBatch.from_arrays([pa.array(code[linked]), pa.array(code[first[linked]])], names=["a", "b"])

        code, part = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            code = np.concatenate([code, batch.column(0).to_numpy()])
            part = np.concatenate([part, batch.column(1).to_numpy()])
            if len(code) >= HASHED_AT_ONCE and part[0] != part[-1]:
                whole = int(np.searchsorted(part, part[-1]))  # the last part may go on
                yield links(code[:whole], part[:whole])
                code, part = code[whole:], part[whole:]
        yield links(code, part)

    parts = meeting_groups(holders.select("code"), most)
    close = parts.repartition("part").sortWithinPartitions("part").mapInArrow(link, "a long, b long")
    groups = connected_components(close)
    named = holders.join(groups, holders["code"] == groups["id"], "left").select("code", "doc_id", F.coalesce("component", "code").alias("group"))
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    by_code = named.join(smallest, "group").select(F.col("code").alias("own"), "component_id")
    return coded.join(by_code, coded["code"] == by_code["own"], "left").select(
        "doc_id", "code", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of documents with close ones."""
    groups = fingerprint_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
