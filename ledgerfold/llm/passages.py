"""Find passages that documents have in common, and remove the later copies.

A passage that is similar enough to its source has few edits, so a stretch of it
stands word for word in both. Several hash functions are applied to the runs of
a few words. Under each, a Cartesian tree over the hashes cuts a text into compact
windows: one names all the stretches whose smallest hash is the same run. Windows
of all functions that overlap are joined, and their smallest runs together make a
signature. The stretch that two passages share has the same signatures in both,
whatever stands around it, so similar passages always meet.

Each text is compared with the first document that holds the same signature, and
only passages that hold up word run by word run are reported. Where that document
turns out to be another variant, a text that is more similar shares a run with
this one which the first document lacks. The texts that hold such a run are
compared next, each time with three times as many, until the place is covered or
has no earlier holder left. A similar passage lacks few runs, so of the runs that
the first document lacks only the rarest few around a place are looked up. Where
no earlier text has them, the search ends at once. Large groups of near copies, or of
texts with one common line, are thus compared with few texts each.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.jaccard import entry_filter, in_filter, small_side
from ledgerfold.llm.words import id_and_text, in_small_batches, mix, shingles, text_chunks, words_of
from ledgerfold.sources.sinks import materialize, run_dir
from ledgerfold.sources.tables import read_table

MEMBERS_AT_ONCE = 2000
#: Hash functions that must all agree before two texts are compared.
FUNCTIONS = 3
PASSAGE = ["doc_id", "source_id", "first_word", "end_word"]


def verbatim_runs(length: int, needed: float, size: int) -> int:
    """How many word runs in a row are the same in two passages of ``length`` runs with ``needed`` in common.

    An edit inside a passage changes ``size`` - 1 runs or more, which bounds the number of edits."""
    common = ceil(needed)
    edits = (length - common) // max(size - 1, 1)
    return -(-common // (edits + 1))


def window_minima(hashes: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Positions that are the first minimum of some ``length`` hashes in a row of one text."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, dtype=np.int64)
    bits = np.uint64(n.bit_length())
    least = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= length:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n - length + 1], least[length - width :][: n - length + 1])
    start = np.flatnonzero(text[: n - length + 1] == text[length - 1 :])
    at = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def compact_windows(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``begin``, ``at`` and ``end`` of the widest stretches, of ``length`` hashes or more, whose first minimum is ``at``.

    These are the upper nodes of each text's Cartesian tree. A node's ancestors have
    wider stretches than itself, so the tree is built over these nodes alone.
    """
    at = window_minima(hashes, text, length)
    bits = np.uint64(len(hashes).bit_length())
    value, owner = (hashes[at] >> bits).tolist(), text[at]
    begin, end = np.searchsorted(text, owner), np.searchsorted(text, owner, side="right")
    left, right = [-1] * len(at), [-1] * len(at)
    path: list[int] = []
    for i, (own, new) in enumerate(zip(value, np.diff(owner, prepend=-1).tolist())):
        if new:
            path.clear()
        while path and value[path[-1]] > own:
            right[path.pop()] = i
        if path:
            left[i] = path[-1]
        path.append(i)
    before, after = np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)
    begin[before >= 0] = at[before[before >= 0]] + 1
    end[after >= 0] = at[after[after >= 0]]
    return begin, at, end


def signatures(run: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each set of overlapping compact windows of all functions, and the first of their smallest runs.

    Every stretch of ``length`` runs lies in one window of each function."""
    starts, minima = [], []
    for function in range(FUNCTIONS):
        begin, at, end = compact_windows(mix(run, 31 + function), text, length)
        starts.append(np.maximum(begin, at - length + 1))
        minima.append(at)
    start = np.unique(np.concatenate(starts))
    key, place = np.zeros(len(start), dtype=np.uint64), np.full(len(start), len(run))
    for first, at in zip(starts, minima):
        own = at[np.searchsorted(first, start, side="right") - 1] if len(at) else at
        key, place = mix(key ^ run[own], 40), np.minimum(place, own)
    return key, place


def passages(found: np.ndarray, length: int, needed: float) -> list[tuple[int, int]]:
    """Stretches covered by ``length`` word runs in a row of which ``needed`` or more are found."""
    if len(found) < length:
        return []
    sums = np.concatenate([[0], np.cumsum(found)])
    good = np.flatnonzero((sums[length:] - sums[:-length] >= needed) & found[: len(found) - length + 1] & found[length - 1 :])
    if not len(good):
        return []
    cuts = np.flatnonzero(np.diff(good) > length) + 1
    return [(int(g[0]), int(g[-1]) + length) for g in np.split(good, cuts)]


@in_small_batches
def repeated_passages(
    docs: DataFrame, words: int = 50, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``source_id``, ``first_word``, ``end_word`` of passages copied from a document with a smaller id.

    A passage has ``words`` words or more (0-based, the end excluded), begins and
    ends with a run of ``size`` words that the source holds too, and its
    runs of ``size`` words and those of the source have at least ``percent`` % of
    their union in common. Each is listed with its first source, and with others where several were compared.
    Where passages from several sources overlap, one may be listed only in the part that the others leave.
    Rows stored twice count once, and an empty table gives no passages.
    Texts that are null, empty or shorter than a passage, and rows without an
    id, give none; neither do repeats inside one document.
    """
    length = words - size + 1
    needed = 2 * length * percent / (100 + percent)
    same = verbatim_runs(length, needed, size)
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated_passages")
    source = id_and_text(docs, id_col, text_col).where("doc_id is not null and text is not null")
    source = source.withColumn("doc_id", F.col("doc_id").cast("long"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            run, text, _ = shingles(words_of(chunk.column(1)), size)
            key, at = signatures(run, text, same)
            place = at - np.searchsorted(text, text[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(chunk.column(0).to_numpy()[text[at]]), pa.array(place.astype(np.int32))], names=["key", "doc_id", "place"])

    def index_of_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in index(batches):
            yield batch.filter(pa.array(in_filter(shared_bits.value, batch.column(0).to_numpy())))

    # The signatures are made twice rather than stored. The second time only those that seem to be shared are shuffled.
    entry_type = "key long, doc_id long, place int"
    shared = materialize(first_holders(source.mapInArrow(index, entry_type)), f"{folder}/shared")
    shared_bits = spark.sparkContext.broadcast(entry_filter(shared.withColumnRenamed("key", "entry")))
    later = source.mapInArrow(index_of_shared, entry_type).join(shared, "key").where("doc_id != source_id")
    first = materialize(compared(source, later, size, length, needed, lacking=True), f"{folder}/compared")
    results = first.where("key is null").select(PASSAGE)

    lacking = first.where("key is not null").select(
        "key", "doc_id", "version", "before", "after", F.col("first_word").cast("int").alias("place"), F.col("end_word").alias("runs"))
    marked = materialize(lacking.join(first_holders(lacking), "key", "left"), f"{folder}/lacking")
    held, unheld = marked.where("source_id is not null"), marked.where("source_id is null or source_id = doc_id")
    left = materialize(uncovered(held.where("doc_id != source_id").drop("source_id"), results, size), f"{folder}/left0")
    holders = held.join(left.select("key").distinct(), "key", "left_semi").select("key", F.col("doc_id").alias("source_id")).distinct()
    holders = materialize(
        holders.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("source_id"))), f"{folder}/holders")
    own = holders.withColumnRenamed("source_id", "doc_id")
    left = materialize(rarest(left.join(own, ["key", "doc_id"]), unheld, length, needed), f"{folder}/rarest")
    tried, number = 0, 0
    while not (left := left.where(F.col("rank") > tried + 1)).isEmpty():
        number += 1
        following = holders.where((F.col("rank") > tried) & (F.col("rank") <= 3 * tried + 1)).drop("rank")
        wanted = left.join(following, "key").where("source_id < doc_id")
        more = materialize(compared(source, wanted, size, length, needed), f"{folder}/passages{number}").select(PASSAGE)
        results, tried = results.unionAll(more), 3 * tried + 1
        left = materialize(uncovered(left, more, size), f"{folder}/left{number}")
    return results.distinct() if number else results


def first_holders(entries: DataFrame) -> DataFrame:
    """Each ``key`` that several documents hold, with the smallest id among them as ``source_id``."""
    ends = entries.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
    return ends.where("source_id != last").drop("last")


def rarest(keys: DataFrame, unheld: DataFrame, length: int, needed: float) -> DataFrame:
    """The ``keys`` that must be looked up to find every similar passage.

    Of ``length`` runs in a row a similar passage lacks at most ``length`` - ``needed``. One more than
    that, whichever they are, include one that it has. The ``unheld`` runs, which no earlier
    text has, come first and then those with few earlier holders (a low ``rank``).
    """
    most = int(length - needed)
    alone = unheld.groupBy("version", "doc_id").agg(F.collect_set("place").alias("unheld"))
    own = F.sort_array(F.collect_set(F.struct("rank", "place", "key", "before", "after")))
    texts = keys.groupBy("version", "doc_id", "runs").agg(own.alias("keys")).join(alone, ["version", "doc_id"], "left")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, runs, own, alone in zip(*(column.to_pylist() for column in batch.columns)):
                rarer = np.zeros(runs, dtype=np.int64)
                rarer[alone or []] = 1
                for k in own:
                    place = k["place"]
                    start = np.arange(max(place - length + 1, 0), min(place, runs - length) + 1)
                    sums = np.concatenate([[0], np.cumsum(rarer[start[0] : start[-1] + length])]) if len(start) else start
                    near = (start <= k["before"]) | (start > k["after"] - length)
                    if ((sums[length:] - sums[:-length] <= most) & near).any():
                        rows.append((k["key"], doc_id, place, k["rank"]))
                    rarer[place] = 1
            columns = list(zip(*rows)) if rows else [()] * 4
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "doc_id", "place", "rank"])

    return texts.select("doc_id", "runs", "keys", "unheld").mapInArrow(choose, "key long, doc_id long, place int, rank int").distinct()


def uncovered(keys: DataFrame, found: DataFrame, key_words: int) -> DataFrame:
    """Rows of ``keys`` whose words lie in none of the ``found`` passages of their document."""
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    inside = F.exists("spans", lambda s: (s["first_word"] <= F.col("place")) & (s["end_word"] >= F.col("place") + key_words))
    return keys.join(spans, "doc_id", "left").where(~F.coalesce(inside, F.lit(False))).select(keys.columns)


def compared(source: DataFrame, wanted: DataFrame, size: int, length: int, needed: float, lacking: bool = False) -> DataFrame:
    """Passages around the ``wanted`` places that a document shares with the one named ``source_id``.

    With ``lacking`` also the word runs near those places that the source lacks, each with its ``key``; passages have none.
    Such a run comes with the next place ``before`` and ``after`` it and, as ``end_word``, the number of its text's runs.
    Runs of one text and source share their ``version``, as several texts may have one id."""
    pairs = wanted.groupBy("doc_id", "source_id").agg(F.collect_set("place").alias("places"))
    pairs = materialize(pairs, f"{run_dir(source.sparkSession, 'compared_passages')}/pairs")
    # A source is compared with a bounded number of documents in one task.
    blocks = pairs.groupBy("source_id").agg(F.ceil(F.count("*") / MEMBERS_AT_ONCE).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block")
    members = pairs.join(blocks, "source_id").select("doc_id", "source_id", block, "places")
    sources = blocks.select(F.col("source_id").alias("doc_id"), "source_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    needs = members.unionByName(sources.withColumn("places", F.lit(None).cast(members.schema["places"].dataType)))
    concerned = source.join(small_side(needs.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = concerned.join(needs, "doc_id").select("source_id", "text", "block", "doc_id", "places")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, runs = None, np.zeros(0, np.uint64)
        for chunk in text_chunks(batches):
            cut = words_of(chunk.column(1))
            key, text, _ = shingles(cut, size)
            ends = np.searchsorted(text, np.arange(chunk.num_rows + 1))
            rows = []
            names = zip(*(chunk.column(c).to_pylist() for c in (0, 2, 3, 4)))
            for i, (source_id, number, doc_id, places) in enumerate(names):
                own = key[ends[i] : ends[i + 1]]
                if places is None:
                    same = held == (source_id, number)  # rows with one id count together
                    held, runs = (source_id, number), np.union1d(runs, own) if same else np.unique(own)
                elif len(runs):
                    found = runs[np.minimum(np.searchsorted(runs, own), len(runs) - 1)] == own
                    rows += [
                        (doc_id, source_id, a, b + size - 1, *[None] * 4) for a, b in passages(found, length, needed)
                        if any(a <= place < b for place in places)
                    ]
                    if lacking:
                        places = np.array(places)
                        steps = np.bincount(np.maximum(places - length + 1, 0), minlength=len(own) + 1)
                        steps -= np.bincount(np.minimum(places + length, len(own)), minlength=len(own) + 1)
                        at = np.flatnonzero((np.cumsum(steps)[:-1] > 0) & ~found)
                        keys = mix(own[at] ^ np.uint64(source_id % 2**64), 41).view(np.int64)  # similar texts were compared with the same source
                        # Places beside the text stand for none.
                        around = np.concatenate([[-1], np.sort(places), [len(own) + length]])
                        next_one = np.searchsorted(around, at, side="right")
                        whole = mix(own + np.arange(len(own), dtype=np.uint64), 42).sum(keepdims=True) ^ np.uint64(source_id % 2**64)
                        version = int(whole.view(np.int64)[0])
                        rows += [
                            (doc_id, source_id, a, len(own), k, version, b, c)
                            for a, k, b, c in zip(*(x.tolist() for x in (at, keys, around[next_one - 1], around[next_one])))
                        ]
            columns = list(zip(*rows)) if rows else [()] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=[*PASSAGE, "key", "version", "before", "after"])

    return (
        texts.repartition("source_id", "block").sortWithinPartitions("source_id", "block", F.col("places").isNotNull(), "doc_id")
        .mapInArrow(compare, "doc_id long, source_id long, first_word long, end_word long, key long, version long, before long, after long")
    )


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with the ``found`` passages cut out of their texts."""
    spans = found.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("_cut"))
    joined = docs.join(spans, docs["doc_id"] == F.col("_cut_id"), "left").drop("_cut_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = batch.column(place).to_pylist()
            for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if spans and texts[i]:
                    words = words_of(pa.array([texts[i]]))
                    kept = np.ones(int(words.text_begin[-1]), dtype=bool)
                    for span in spans:
                        a, b = span["first_word"], min(span["end_word"], len(words.key))
                        if a < b:
                            kept[words.begin[a] : words.begin[b] if b < len(words.key) else len(kept)] = False
                    texts[i] = np.frombuffer(texts[i].encode(), dtype=np.uint8)[kept].tobytes().decode()
            columns = [*batch.columns[:place], pa.array(texts, batch.schema.field(place).type), *batch.columns[place + 1 : -1]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return joined.mapInArrow(cut, docs.schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that documents share with an earlier one."""
    return repeated_passages(read_table(spark, folder, "documents"))
