"""Exact similarity join of texts on their sets of word n-grams.

Two sets with a Jaccard similarity over the limit differ in few members, at
most d for sets of a given size. Sets are therefore banded by size, the
universe of n-grams is cut by hash into a few more than d segments for each
band, and by the pigeonhole principle two similar sets agree on a whole segment.
For small sets fewer segments with a tolerance of one member are cheaper: they
are also indexed with each member left out. ``segment_plan`` weighs the two.

Texts that only quote the same passage agree on a few segments as well. There
are therefore some more segments than needed, and each set passes over as many of
its commonest ones. Similar sets still meet: of the segments they agree on, the
rarest is among those that both keep.

Sets that share an indexed segment, directly or through others, form a cluster,
and the sets of a cluster are compared exactly, in blocks of bounded size.
Copies of a text have one set, which is handled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.components import connected_components
from ledgerfold.llm.words import id_and_text, in_small_batches, mix, shingles, text_chunks, words_of
from ledgerfold.session import cut_lineage
from ledgerfold.sources.sinks import materialize, run_dir
from ledgerfold.sources.tables import read_table

#: What one more index entry costs next to comparing two sets that only share a small segment.
COMPARISON_COST = 1000
#: One more segment for so many needed ones, to pass over the commonest.
NEEDED_PER_SPARE = 5
#: Sets that may differ in so many members or more have segments enough to pass over some, and tolerate none.
TOLERANT_BELOW = 8
BLOCK_MEMBERS = 2_000_000
#: Bits for each entry in the filter of shared index entries, and the most in all (32 MB). Every Python worker holds the filter.
BITS_PER_ENTRY, FILTER_BITS = 32, 1 << 28


@lru_cache(maxsize=None)
def segment_plan(least: int, most: int, percent: int) -> tuple[int, int, int]:
    """For sets of ``least`` to ``most`` members: segments, how many of them
    tolerate one member, and how many of a set's commonest ones it may pass over."""
    differ = 2 * most * (100 - percent) // (100 + percent)
    best = (float("inf"), 1, 0, 0)
    for tolerant in {0, *(t for t in range(1, (differ + 1) // 2 + 1) if differ < TOLERANT_BELOW)}:
        n = differ + 1 - tolerant
        spare = 0 if tolerant or n == 1 else ceil(3 * n * exp(-least / n)) + n // NEEDED_PER_SPARE
        n += spare
        if tolerant <= n:
            entries = n + tolerant * least / n
            best = min(best, (entries + COMPARISON_COST * n * exp(-least / n), n, tolerant, spare))
    return best[1:]


@lru_cache(maxsize=None)
def band_edges(percent: int, most: int = 1 << 31) -> np.ndarray:
    """Smallest size of each band. Similar sets lie in one band or in two neighbours."""
    edges = [1]
    while edges[-1] < most:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def distinct_members(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct n-grams, ordered by text and key, and each text's count of them."""
    key, doc, _ = shingles(words_of(texts), size, short_as_one=True)
    order = np.argsort(key)
    order = order[np.argsort(doc[order], kind="stable")]
    key, doc = key[order], doc[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return key[new], np.bincount(doc[new], minlength=len(texts))


def set_keys(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One key for each set; equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members, 5))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def index_entries(members: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which the sets are indexed, the number of the set of each, and
    how many keys this set may pass over in the band: twice that number, plus one in the
    second band. Odd keys stand for empty segments, which count as the commonest."""
    edges = band_edges(percent)
    found_key, found_set, found_spare = [], [], []
    place, value = mix(members, 1) >> np.uint64(32), mix(members, 2)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for ahead in (0, 1):
        band = np.searchsorted(edges, np.maximum(sizes, 1), side="right") - 1 + ahead
        bands, which = np.unique(band, return_inverse=True)
        # The lower neighbours of a band are indexed by its plan too.
        plans = np.array([segment_plan(int(edges[max(b - 1, 0)]), int(edges[b + 1]) - 1, percent) for b in bands])
        n, tolerant, spare = plans[which].T if len(which) else np.zeros((3, 0), np.int64)
        n = np.where(sizes > 0, n, 0)
        first = np.cumsum(n) - n
        segment = (place * n[owner].astype(np.uint64)) >> np.uint64(32)
        at = first[owner] + segment.astype(np.int64)
        sums = np.zeros(int(n.sum()), dtype=np.uint64)
        np.add.at(sums, at, value)
        held = np.bincount(at, minlength=len(sums))
        own = np.repeat(np.arange(len(sizes)), n)
        name = mix((band[own].astype(np.uint64) << np.uint64(32)) + (np.arange(len(sums)) - first[own]).astype(np.uint64), 3)
        empty = np.bincount(own[held == 0], minlength=len(sizes))
        kept = (held > 0) | (empty > spare)[own]
        left = 2 * np.where(empty > spare, spare, spare - empty) + ahead
        found_key.append((mix(sums ^ name) & ~np.uint64(1) | (held == 0).astype(np.uint64))[kept])
        found_set.append(own[kept])
        found_spare.append(left[own[kept]])
        less = segment < tolerant[owner].astype(np.uint64)
        found_key.append(mix((sums[at] - value)[less] ^ name[at[less]]) & ~np.uint64(1) | (held[at[less]] == 1).astype(np.uint64))
        found_set.append(owner[less])
        found_spare.append(left[owner[less]])
    return np.concatenate(found_key).view(np.int64), np.concatenate(found_set), np.concatenate(found_spare)


def entry_filter(entries: DataFrame) -> np.ndarray:
    """Bits, eight to a byte, that are set for every ``entry`` and for few other numbers."""
    size = min(FILTER_BITS, 1 << max(15, (BITS_PER_ENTRY * entries.count() - 1).bit_length()))
    place = F.shiftrightunsigned("entry", 1).bitwiseAND(F.lit(size - 1)) + 1
    parts = entries.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(size // 8, dtype=np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def in_filter(found: np.ndarray, entry: np.ndarray) -> np.ndarray:
    place = (entry.view(np.uint64) >> np.uint64(1) & np.uint64(8 * len(found) - 1)).astype(np.int64)
    return (found[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def similar_sets(members: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, over any number of exact links."""
    n, sizes = len(members), np.array([len(m) for m in members])
    root = np.arange(n)
    if n == 2:
        same = len(np.intersect1d(*members, assume_unique=True))
        return root * int(100 * same < percent * (sizes.sum() - same))
    owner = np.repeat(np.arange(n), sizes)
    _, number = np.unique(np.concatenate(members), return_inverse=True)
    order = np.argsort(number, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(number))
    begins, at = np.concatenate([[0], ends[:-1]]), np.concatenate([[0], np.cumsum(sizes)])
    for i in range(n - 1):
        own = number[at[i] : at[i + 1]]
        lengths = ends[own] - begins[own]
        where = np.arange(int(lengths.sum())) + np.repeat(begins[own] - (np.cumsum(lengths) - lengths), lengths)
        same = np.bincount(holders[where], minlength=n)
        linked = np.flatnonzero(100 * same >= percent * (sizes + sizes[i] - same))
        roots = np.unique(root[linked])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
            if not root.any():
                break
    return root


@in_small_batches
def similarity_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    A text's set is its distinct runs of ``size`` words; a shorter text is one
    run. Two texts are linked when their sets have at least ``percent`` % of
    their union in common. ``component_id`` is the smallest id that a text reaches
    over links. Texts without words (empty or null) are linked with none, and
    neither are rows without an id. Repeated rows are copies like any others.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similarity_groups")
    source = id_and_text(docs, id_col, text_col)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            members, sizes = distinct_members(chunk.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [chunk.column(0), pa.array(sizes), pa.array(set_keys(members, sizes))], names=["doc_id", "n_shingles", "key"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            members, sizes = distinct_members(chunk.column(1), size)
            keys = set_keys(members, sizes)
            once = np.zeros(len(keys), dtype=bool)
            once[np.unique(keys, return_index=True)[1]] = True
            entry, of, spare = index_entries(members[np.repeat(once, sizes)], sizes[once], percent)
            order = np.argsort(of, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry[order]), pa.array(keys[once][of[order]]), pa.array(spare[order], pa.int32())], names=["entry", "key", "spare"])

    def index_of_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in index(batches):
            yield batch.filter(pa.array(in_filter(shared_bits.value, batch.column(0).to_numpy())))

    id_type = source.schema["doc_id"].dataType.simpleString()
    sets = materialize(source.mapInArrow(profile, f"doc_id {id_type}, n_shingles long, key long"), f"{folder}/sets")
    whole = sets.where("n_shingles > 0 and doc_id is not null")

    # The index is several times as large as a text's hash but quick to make, so it is made twice rather than stored.
    # The second time only entries that seem to be shared are shuffled; the join drops the few others.
    named_texts, entry_type = source.where("doc_id is not null"), "entry long, key long, spare int"
    common = named_texts.mapInArrow(index, entry_type).groupBy("entry").agg(F.count("*").alias("held"), F.min("key").alias("first"), F.max("key").alias("last"))
    common = materialize(common.where("first != last").select("entry", "held"), f"{folder}/common")
    shared_bits = spark.sparkContext.broadcast(entry_filter(common))
    entries = named_texts.mapInArrow(index_of_shared, entry_type)
    by_use = Window.partitionBy("key", "spare").orderBy(F.expr("entry & 1").desc(), F.desc("held"), F.desc("entry"))
    kept = entries.join(common, "entry").withColumn("place", F.dense_rank().over(by_use)).where("place > shiftright(spare, 1)")
    kept = materialize(kept.select("entry", "key"), f"{folder}/kept")
    shared = kept.groupBy("entry").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first != last")
    links = kept.join(shared, "entry").where("key != first").select(F.col("key").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(links).withColumnRenamed("component", "cluster")

    holders = whole.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    placed = holders.join(clusters, holders["key"] == clusters["id"]).select("key", "doc_id", "n", "cluster")
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # A set meets its own block and every other one, in one task for each pair of blocks.
    pairs = placed.join(blocks, "cluster").select(
        "key", "doc_id", "cluster", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tasks = pairs.select("key", "doc_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = source.join(small_side(tasks), "doc_id").select("cluster", "text", "key", "i", "j")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, keys, held, found = None, [], [], []

        def close() -> None:
            if len(keys) > 1:
                root = similar_sets(held, percent)
                found.extend((keys[i], keys[r]) for i, r in enumerate(root.tolist()) if i != r)
            keys.clear()
            held.clear()

        for chunk in text_chunks(batches):
            members, sizes = distinct_members(chunk.column(1), size)
            each = np.split(members, np.cumsum(sizes)[:-1])
            names = list(zip(*(chunk.column(c).to_pylist() for c in (0, 3, 4))))
            for name, key, actual, own in zip(names, chunk.column(2).to_pylist(), set_keys(members, sizes).tolist(), each):
                if name != group:
                    close()
                    group = name
                if key == actual and key not in keys[-1:]:  # another row with the same id may hold another text
                    keys.append(key)
                    held.append(own)
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
            found.clear()
        close()
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    true_links = texts.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "key").mapInArrow(compare, "a long, b long")
    groups = connected_components(true_links)
    named = holders.join(groups, holders["key"] == groups["id"], "left").select("key", "doc_id", F.coalesce("component", "key").alias("group"))
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    by_key = named.join(smallest, "group").select("key", "component_id")
    linked = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("key"))
    return sets.select("doc_id", "n_shingles", linked.alias("own_key")).join(by_key, F.col("own_key") == by_key["key"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Store ``df``, and broadcast it to a join if it has at most ``rows`` narrow rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= rows else df


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return similarity_groups(read_table(spark, folder, "documents"), size=3, percent=90)
