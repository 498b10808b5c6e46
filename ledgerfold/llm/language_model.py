"""A word-pair language model whose counts live in a log-frequency Bloom filter.

Counts of words and of pairs of words are taken over all training texts. A
count c is stored as its level, 1 + floor(log2 c): the filter gets the entry
(n-gram, 1), (n-gram, 2) and so on up to that level. Reading a count back asks
for level after level until one is missing, so the filter holds no keys and
its size has a fixed bound. It is broadcast, and each text is scored where it lies.

Words are compared by 64-bit keys. Each text ends with an end mark, a token like
any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.words import id_and_text, mix, text_chunks, words_of
from ledgerfold.sources.sinks import materialize, run_dir
from ledgerfold.sources.tables import read_table

END = np.uint64(0x5EED0FE2DD0C5EED)
PART_BITS = 1 << 20
BITS_PER_ENTRY = 10
PROBES = 3
TOKENS_AT_ONCE = 3_000_000
#: Words whose exact counts every task holds; the others are looked up by a join.
COMMON_WORDS = 1 << 18
ONE, PAIR = np.uint64(2**64 - 2), np.uint64(1)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys with an end mark after each text, the text of each, and the key of each pair with the token before."""
    words = words_of(texts)
    n = len(texts)
    at = np.arange(len(words.key)) + words.doc
    key = np.full(len(words.key) + n, END, dtype=np.uint64)
    key[at] = words.key
    doc = np.repeat(np.arange(n), words.counts + 1)
    key &= ONE
    before = np.concatenate([[END & ONE], key[:-1]])
    return key, doc, mix(before, 11) ^ key | PAIR


def ngram_counts(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every word (even keys) and pair (odd keys), summed in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

        for chunk in text_chunks(batches, column=0):
            key, _, pair = tokens_of(chunk.column(0))
            held += [key, pair]
            if sum(map(len, held)) >= TOKENS_AT_ONCE:
                yield summed()
        yield summed()

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class LogFrequencyFilter:
    """Levels of counts in parts of ``PART_BITS`` bits; all levels of an n-gram lie in one part."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.parts = bits, len(bits) * 8 // PART_BITS

    @staticmethod
    def part(keys: np.ndarray, parts: int) -> np.ndarray:
        return ((mix(keys, 21) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    @staticmethod
    def places(keys: np.ndarray, level: int) -> np.ndarray:
        """The bits of (n-gram, level) within its part, one row for each probe."""
        entry = mix(keys, 100 + level)
        return np.stack([(entry >> np.uint64(20 * i)) & np.uint64(PART_BITS - 1) for i in range(PROBES)]).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The stored level of each n-gram, 0 for one that was never stored."""
        found, level = np.zeros(len(keys), dtype=np.int64), 1
        live, base = np.arange(len(keys)), self.part(keys, self.parts) * PART_BITS
        while len(live):
            at = base + self.places(keys, level)
            there = ((self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)
            live, base, keys = live[there], base[there], keys[there]
            found[live] = level
            level += 1
        return found


def build_filter(counts: DataFrame, most_mb: int) -> LogFrequencyFilter:
    """Store all ``counts``. The size follows the number of entries up to
    ``most_mb``; a larger corpus fills the same space more, which raises the
    share of n-grams read one level too high."""
    level = F.floor(F.log2(F.col("n").cast("double"))) + 1
    entries = counts.agg(F.sum(level)).first()[0] or 0
    parts = int(min(max(1, -(-entries * BITS_PER_ENTRY // PART_BITS)), most_mb * (8 << 20) // PART_BITS))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = LogFrequencyFilter.part(batch.column(0).to_numpy().view(np.uint64), parts)
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *batch.columns], names=["part", "key", "level"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            part, key, level = (c.to_numpy() for c in batch.columns)
            for number in np.unique(part).tolist():
                own = bits.setdefault(number, np.zeros(PART_BITS, dtype=bool))
                k, most = key[part == number].view(np.uint64), level[part == number]
                for i in range(1, int(most.max()) + 1):
                    own[LogFrequencyFilter.places(k[most >= i], i)] = True
        for number, own in bits.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(own, bitorder="little").tobytes()])], names=["part", "bits"])

    rows = (
        counts.select("key", level.cast("int").alias("level")).mapInArrow(numbered, "part int, key long, level int")
        .repartition("part").sortWithinPartitions("part").mapInArrow(fill, "part int, bits binary")
    )
    bits = np.zeros(parts * PART_BITS // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():  # most_mb at most
        bits[row["part"] * PART_BITS // 8 : (row["part"] + 1) * PART_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return LogFrequencyFilter(bits)


def score_texts(
    docs: DataFrame, learn: Column, pair_share: float = 0.1, least_pair_count: int = 2, filter_mb: int = 256,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Fit on the texts whose ``doc_id`` meets ``learn`` and score every row.

    ``score`` is the log10 probability of the text: a word has its share of the
    training tokens; words not seen there together have the share of the words seen
    once, split evenly over as many unseen words as those seen once and twice suggest; and a pair seen ``least_pair_count`` times or more adds its conditional
    share with weight ``pair_share``. ``base_score`` uses exact word counts with one
    added to each. ``n_tokens`` counts the end mark, ``n_known`` the tokens seen in
    training, ``train_tokens`` all training tokens. Null and empty texts are an end
    mark alone; repeated rows are scored, and counted, each time; an empty table gives no row.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language_model")
    source = id_and_text(docs, id_col, text_col)
    counts = ngram_counts(source.where(F.coalesce(learn, F.lit(False))))
    is_word = F.col("key").bitwiseAND(F.lit(1)) == 0
    counts = materialize(counts.where(is_word | (F.col("n") >= least_pair_count)), f"{folder}/counts")
    words = counts.where(is_word)
    total, distinct, once, twice = (int(x or 0) for x in words.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    common = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toPandas().sort_values("key")
    sent = spark.sparkContext.broadcast((
        build_filter(counts, filter_mb), common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64),
    ))
    unseen = (once + 1) / (total + 2)
    each_unseen = unseen / max(1.0, once * (once - 1) / (2 * (twice + 1)))  # Chao's estimate of how many words were missed

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, common_key, common_n = sent.value
        row = TaskContext.get().partitionId() << 40

        def expected(level: np.ndarray) -> np.ndarray:
            return np.where(level > 0, np.where(level < 2, 1.0, 1.5 * 2.0 ** (level - 1.0)), 0.0)

        for chunk in text_chunks(batches):
            key, doc, pair = tokens_of(chunk.column(1))
            n = chunk.num_rows
            unique, which = np.unique(key, return_inverse=True)
            seen = expected(stored.levels(unique))
            one = np.where(seen > 0, (1 - unseen) * seen / max(total, 1), each_unseen)[which]
            before = np.concatenate([seen[which[-1:]], seen[which[:-1]]])
            before[np.concatenate([[0], np.flatnonzero(np.diff(doc)) + 1])] = seen[which[-1]]  # texts start after an end mark
            both = np.minimum(expected(stored.levels(pair)) / np.maximum(before, 1), 1)
            logs = np.log10((1 - pair_share) * one + pair_share * np.where(before > 0, both, one))
            at = np.minimum(np.searchsorted(common_key, unique.view(np.int64)), max(len(common_key) - 1, 0))
            is_common = common_key[at] == unique.view(np.int64) if len(common_key) else np.zeros(len(unique), bool)
            base = np.where(is_common, np.log10(common_n[at] + 1.0) if len(common_key) else 0, 0)[which]
            rest = np.flatnonzero(~is_common[which])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[rest], minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(n)), chunk.column(0), pa.array(np.bincount(doc, minlength=n)),
                pa.array(np.bincount(doc, is_common[which], n).astype(np.int64)), pa.array(np.bincount(doc, base, n)),
                pa.array(np.bincount(doc, logs, n)), pa.ListArray.from_arrays(offsets, pa.array(key[rest].view(np.int64))),
            ], names=["row", "doc_id", "n_tokens", "common", "base", "score", "rest"])
            row += n

    id_type = source.schema["doc_id"].dataType.simpleString()
    scored = materialize(source.mapInArrow(
        score, f"row long, doc_id {id_type}, n_tokens long, common long, base double, score double, rest array<long>"), f"{folder}/scored")
    rare = scored.select("row", F.explode("rest").alias("key")).join(words, "key").groupBy("row").agg(
        F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base"))
    return scored.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score",
    )


def held_out(doc_id: Column) -> Column:
    """A seventh of the ids, which the model never learns from."""
    return F.crc32(doc_id.cast("string")) % 7 == 2


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, with the held-out ones marked."""
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
